"""One readings table from the station feed and the uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.config import FEATURES
from smogline.functions.numbers import nan_to_null
from smogline.functions.stations import station_key
from smogline.sources import sensor_csv
from smogline.sources.tables import write_parquet

OBSERVATION = ["station", "observed_at", *FEATURES]


def _observations(rows: DataFrame, observed_at: str, from_feed: bool) -> DataFrame:
    station = station_key(F.col("location"))
    return rows.select(
        F.when(station != "", station).alias("station"),
        F.col(observed_at).alias("observed_at"),
        *[nan_to_null(F.col(f)).alias(f) for f in FEATURES],
        F.lit(from_feed).alias("feed"),
    ).where(F.coalesce(*FEATURES).isNotNull())


def combine_readings(readings: DataFrame, parsed_files: DataFrame, out_dir: str) -> DataFrame:
    """Write one row per observation, whichever source delivered it, and return the written table.

    Records that agree in station, time and all eight features are one observation;
    null agrees with null. Records without any feature are left out, and values are
    kept as delivered. Each uploaded row takes its time from the date columns of its
    own file. in_feed and in_uploads tell the sources; ``out_dir``/sources counts the
    observations that only the feed, only the uploads, or both hold.

    Equal records collapse inside each task before the one shuffle, so a record
    delivered many times does not fill a task.
    """
    feed = _observations(readings, "observed_at", True)
    uploads = _observations(sensor_csv.readings_with_file_timestamp(parsed_files), "timestamp", False)
    found = feed.unionByName(uploads).groupBy(*OBSERVATION)
    combined = found.agg(F.bool_or("feed").alias("in_feed"), F.bool_or(~F.col("feed")).alias("in_uploads"))
    written = write_parquet(combined, f"{out_dir}/readings")
    written.groupBy("in_feed", "in_uploads").agg(F.count(F.lit(1)).alias("observations")).write.parquet(f"{out_dir}/sources")
    return written
