"""JSON documents for the web front end: model card, dashboard and sample predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.config import FEATURES, MODEL_DESCRIPTION, MODEL_NAME
from smogline.sources.tables import write_parquet

DOCUMENTS = ["model_info", "dashboard_data", "sample_predictions"]


def model_info_document(spark: SparkSession, accuracy: float) -> DataFrame:
    card = spark.range(1).select(
        F.struct(
            F.lit(MODEL_NAME).alias("name"),
            F.lit(float(accuracy)).alias("accuracy"),
            F.array(*[F.lit(f) for f in FEATURES]).alias("features"),
            F.lit(MODEL_DESCRIPTION).alias("description"),
        ).alias("doc")
    )
    return card.select(F.lit("model_info").alias("document"), F.to_json("doc").alias("body"))


def dashboard_document(dashboard_row: DataFrame) -> DataFrame:
    return dashboard_row.select(F.lit("dashboard_data").alias("document"), F.to_json(F.struct(*dashboard_row.columns)).alias("body"))


def samples_document(samples: DataFrame, order: list[str]) -> DataFrame:
    """All sample rows as one JSON array, ordered by the given key columns."""
    keyed = samples.select(F.struct(*order).alias("_k"), F.struct(*samples.columns).alias("_row"))
    def by_key(a, b):
        return F.when(a["_k"] < b["_k"], -1).when(a["_k"] > b["_k"], 1).otherwise(0)

    rows = keyed.agg(F.array_sort(F.collect_list(F.struct("_k", "_row")), by_key).alias("_all"))
    return rows.select(
        F.lit("sample_predictions").alias("document"),
        F.to_json(F.transform("_all", lambda x: x["_row"])).alias("body"),
    )


def without_infinities(body: Column) -> Column:
    """JSON text with null for numbers that are not finite, which to_json writes as text."""
    numbers = "|".join([*FEATURES, r"(?:avg|max|min|mean)_\w+"])
    return F.regexp_replace(body, f'"({numbers})":"(?:-?Infinity|NaN)"', '"$1":null')


def export_documents(documents: DataFrame, out_dir: str) -> DataFrame:
    """Write one JSON file per document, read them back and fail unless they match.

    Documents go from the executors to storage directly; the comparison of the
    written files with the computed documents is a join, so no document passes
    through the driver.
    """
    spark = documents.sparkSession
    docs = write_parquet(documents.withColumn("body", without_infinities(F.col("body"))), f"{out_dir}/_documents")
    if docs.where(F.try_parse_json("body").isNull()).limit(1).count():
        raise ValueError("an exported document is not valid JSON")
    for name in DOCUMENTS:
        docs.where(F.col("document") == name).select(F.col("body").alias("value")).coalesce(1).write.mode(
            "overwrite"
        ).text(f"{out_dir}/{name}.json")
    back = None
    for name in DOCUMENTS:
        part = spark.read.text(f"{out_dir}/{name}.json").select(F.lit(name).alias("document"), F.col("value").alias("body"))
        back = part if back is None else back.unionByName(part)
    keys = ["document", "body"]
    missing = docs.join(back, keys, "left_anti").limit(1).count()
    extra = back.join(docs, keys, "left_anti").limit(1).count()
    if missing or extra:
        raise ValueError("exported documents do not read back unchanged")
    return docs
