"""Reading-feed jobs: de-duplication, cleaning, labelling and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.config import FEATURES
from smogline.operators.cleaning import features_nan_as_null, impute_median, with_calendar
from smogline.operators.reports import dashboard, data_profile, label_reports, with_labels
from smogline.sources.tables import write_parquet

PREPROCESSED_COLUMNS = ["reading_id", "location", "observed_at", *FEATURES, "year", "month", "day", "hour", "dayofweek", "is_weekend"]


def dedupe_readings(readings: DataFrame, out_path: str) -> DataFrame:
    """Write one row per reading_id (re-delivered copies dropped) and return the written table."""
    return write_parquet(readings.dropDuplicates(["reading_id"]), out_path)


def preprocess(readings: DataFrame, max_collect: int = 200_000) -> tuple[DataFrame, dict]:
    """Fill features with exact whole-table medians and add calendar fields of observed_at."""
    filled, medians = impute_median(features_nan_as_null(readings), max_collect=max_collect)
    return with_calendar(filled, "observed_at").select(*PREPROCESSED_COLUMNS), medians


def preprocess_job(readings: DataFrame, out_dir: str) -> DataFrame:
    """Profile missing values, fill and add calendar fields, write the table and reports.

    The median report reuses the written profile's missing counts, so it costs no scan.
    """
    profile = write_parquet(data_profile(readings), f"{out_dir}/missing_profile")
    cleaned, medians = preprocess(readings)
    fill_report_from_profile(profile, medians).write.mode("overwrite").parquet(f"{out_dir}/median_report")
    return write_parquet(cleaned, f"{out_dir}/readings")


def fill_report_from_profile(profile: DataFrame, medians: dict) -> DataFrame:
    """The median report (as median_fill_report) built from a data profile and the medians."""
    values = F.create_map(*[x for f, m in medians.items() for x in (F.lit(f), F.lit(m).cast("double"))])
    rows = profile.where(F.col("column_name").isin(*medians)).select(
        F.col("column_name").alias("feature"),
        "row_count",
        F.col("null_count").alias("missing_count"),
        F.element_at(values, F.col("column_name")).alias("median"),
    )
    return rows.select(
        "feature",
        "row_count",
        "missing_count",
        F.when(F.col("median").isNotNull(), F.col("missing_count")).otherwise(F.lit(0).cast("bigint")).alias("filled_count"),
        "median",
    )


def label(cleaned: DataFrame) -> DataFrame:
    return with_labels(cleaned)


def label_job(readings: DataFrame, out_dir: str) -> DataFrame:
    """Write the labelled table, then report class counts and AQI statistics of the written rows.

    Both reports come from one aggregate over the written table.
    """
    cleaned, _ = preprocess(readings)
    written = write_parquet(label(cleaned), f"{out_dir}/labelled")
    counts, stats = label_reports(written)
    counts.write.mode("overwrite").parquet(f"{out_dir}/risk_counts")
    stats.write.mode("overwrite").parquet(f"{out_dir}/aqi_stats")
    return written


def dashboard_job(labelled: DataFrame, out_path: str, model_accuracy: float = 0.0) -> DataFrame:
    """Compute the dashboard and write it as one JSON document; returns the document row."""
    doc = dashboard(labelled, model_accuracy)
    doc.coalesce(1).write.mode("overwrite").json(out_path)
    return doc


def calendar_of(readings: DataFrame) -> DataFrame:
    return with_calendar(readings, "observed_at").withColumn("pm25", F.nanvl("pm25", F.lit(None).cast("double")))
