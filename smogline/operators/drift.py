"""How far two samples of numbers lie apart, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.sources.tables import write_parquet


def running_shares(counts: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Per distinct value, the share of its group's rows that are smaller, and the share not larger.

    ``counts`` has the keys, value and n, each value once per group. Rows are cut into
    ranges of values, and each range starts from the sum of those before it, so a large
    group is not sorted in one task. ``path`` takes the ranged table: a range stays
    the same when a lost task is run again. A group whose n are all 0 has null shares.
    """
    ranged = write_parquet(counts.repartitionByRange(*keys, "value").withColumn("part", F.spark_partition_id()), path)
    group = Window.partitionBy(*keys)
    parts = ranged.groupBy(*keys, "part").agg(F.sum("n").alias("inside"))
    before = F.sum("inside").over(group.orderBy("part")) - F.col("inside")
    parts = parts.select(*keys, "part", before.alias("before"), F.sum("inside").over(group).alias("total"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "part").orderBy("value"))
    rows = ranged.join(parts, [*keys, "part"]).withColumn("upto", upto)
    return rows.select(*keys, "value", F.try_divide(F.col("upto") - F.col("n"), "total").alias("below"), F.try_divide("upto", "total").alias("upto"))


def sample_distances(samples: DataFrame, known: DataFrame, groups: list[str], out_dir: str) -> DataFrame:
    """Largest gap between the cumulative shares of each sample and of the known values of its feature.

    ``samples`` has the groups, feature and value; ``known`` has feature and value; no value
    is null. This is the two-sample Kolmogorov-Smirnov distance. Between two values of a
    sample its own share stands still while the known share only rises, so the gap is
    largest at one of the sample's values or just below it, and no other value is looked at.
    Returns groups, feature, sent (the sample's size) and distance, null without known values.
    """
    keys = [*groups, "feature"]
    sent = write_parquet(samples.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n")), f"{out_dir}/sent")
    known = known.select("feature", "value", F.lit(1).alias("n")).unionByName(sent.select("feature", "value", F.lit(0).alias("n")))
    known = running_shares(known.groupBy("feature", "value").agg(F.sum("n").alias("n")), ["feature"], f"{out_dir}/known-ranges")
    own = running_shares(sent, keys, f"{out_dir}/sent-ranges")
    both = own.join(known.withColumnsRenamed({"below": "known_below", "upto": "known_upto"}), ["feature", "value"])
    gap = F.greatest(F.abs(F.col("below") - F.col("known_below")), F.abs(F.col("upto") - F.col("known_upto")))
    sizes = sent.groupBy(*keys).agg(F.sum("n").alias("sent"))
    return sizes.join(both.groupBy(*keys).agg(F.max(gap).alias("distance")), keys)
