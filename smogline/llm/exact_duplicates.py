"""Exact duplicates by sorting whole texts, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.sources.tables import output_dir, read_table, write_parquet


def _hot_texts(rows: DataFrame, partitions: int) -> DataFrame:
    """Texts that fill more than half a partition, at most twice as many as there are partitions."""
    counts = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    counts = write_parquet(counts.where("n > 1"), output_dir(rows.sparkSession, "copy-counts"))
    share = max(1, rows.count() // partitions)
    return counts.where(F.col("n") * 2 > share).select("hash", F.ceil(F.col("n") / share).cast("int").alias("parts"))


def exact_duplicates(documents: DataFrame, normalised: Column | None = None, keep: str = "largest", carry: tuple[str, ...] = ()) -> DataFrame:
    """Group equal texts; the row with the largest (or smallest) doc_id of each group stays.

    ``normalised`` is the text to compare, by default the text as it is. Returns
    one row per input row, dropped ones too: doc_id, text (as compared), digest
    (its SHA-256), keep_id, group_size and kept,
    and the columns in ``carry``.

    Sampled splitters deal the texts out by range and each range is sorted, so
    that equal texts become neighbours and are compared in full. A text with more
    copies than a range should hold is sorted in several parts, by id; the parts
    of these few texts are then combined.

    A null text is an empty one. Of repeated rows with one id, one stays. Null
    ids count as smaller than others when the largest stays, else as larger. An
    empty table gives an empty result; other columns are ignored.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text") if normalised is None else normalised, F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *carry)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(_hot_texts(rows.select(F.xxhash64("text").alias("hash")), partitions))
    rows = rows.withColumn("hash", F.xxhash64("text")).join(hot, "hash", "left")
    part = F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id"), F.col("parts"))).cast("int")

    largest = keep == "largest"
    equal = Window.partitionBy("head", "hash", "text", "part").orderBy(F.desc_nulls_last("doc_id") if largest else F.asc_nulls_last("doc_id"))
    compared = (
        # The splitters are samples of short keys, so that no whole texts reach the driver.
        rows.select("doc_id", "text", *carry, F.substring("text", 1, 64).alias("head"), "hash", part.alias("part"))
        .repartitionByRange(partitions, "head", "hash", "part")
        .select(
            "doc_id",
            "text",
            *carry,
            F.row_number().over(equal).alias("place"),
            F.first("doc_id").over(equal).alias("first_id"),
            F.count(F.lit(1)).over(equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
            F.sha2("text", 256).alias("digest"),
        )
    )
    best = F.max("doc_id") if largest else F.min("doc_id")
    totals = rows.where("parts is not null").groupBy(F.sha2("text", 256).alias("digest")).agg(best.alias("best"), F.count(F.lit(1)).alias("total"))
    keep_id = F.when(F.col("total").isNull(), F.col("first_id")).otherwise(F.col("best"))
    return compared.join(F.broadcast(totals), "digest", "left").select(
        "doc_id",
        "text",
        *carry,
        "digest",
        keep_id.alias("keep_id"),
        F.coalesce("total", "n").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
    )


def exact_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Which document stands for each group of documents with exactly the same text."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
