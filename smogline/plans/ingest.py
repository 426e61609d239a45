"""Ingesting landed CSV uploads into one clean readings table, and the full batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.config import FEATURES
from smogline.functions.calendar import CALENDAR_COLUMNS, calendar_columns
from smogline.operators.cleaning import impute_median
from smogline.sources import sensor_csv
from smogline.sources.synthetic import synthetic_readings
from smogline.sources.tables import spread, write_parquet

INGESTED_COLUMNS = ["file_id", "line_number", *FEATURES, "location", "timestamp", *CALENDAR_COLUMNS]


def parsed_uploads(files: DataFrame) -> DataFrame:
    """Landed CSV files parsed per file row (spread over the cores when the input is one split)."""
    return sensor_csv.parse_files(spread(sensor_csv.landed_csv(files)))


def ingest(spark: SparkSession, files: DataFrame, out_dir: str) -> tuple[DataFrame, str]:
    """Parse, report, unify timestamps, fill with medians of these rows, add calendar fields.

    Writes the per-file load report and the cleaned table. When no file yields a
    row, the synthetic readings are written instead. Returns the table and its source.
    Files are parsed once and the typed rows written once, so the median passes
    read plain columns instead of re-parsing text.
    """
    parsed = write_parquet(parsed_uploads(files), f"{out_dir}/parsed_files")
    report = write_parquet(sensor_csv.load_report(parsed), f"{out_dir}/load_report")
    total = report.agg(F.sum("row_count")).first()[0] or 0
    if total == 0:
        synthetic = synthetic_readings(spark)
        fallback = synthetic.select(
            F.lit(None).cast("bigint").alias("file_id"),
            (F.col("row_id") + 1).cast("int").alias("line_number"),
            *FEATURES,
            F.lit(None).cast("string").alias("location"),
            F.lit(None).cast("timestamp_ntz").alias("timestamp"),
        ).withColumns(calendar_columns(F.col("timestamp")))
        return write_parquet(fallback.select(*INGESTED_COLUMNS), f"{out_dir}/readings"), "synthetic"
    rows = write_parquet(sensor_csv.readings_with_timestamp(parsed), f"{out_dir}/typed_rows")
    filled, _ = impute_median(rows)
    cleaned = filled.withColumns(calendar_columns(F.col("timestamp"))).select(*INGESTED_COLUMNS)
    return write_parquet(cleaned, f"{out_dir}/readings"), "files"
