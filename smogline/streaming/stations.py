"""Tables per station that a stream of readings keeps up to date.

Readings may arrive late, repeatedly and in any order. Each micro-batch writes its
changes under ``batch_id=<n>`` with overwrite, so a batch replayed after a failure
replaces its own output. Reading a table merges the changes, which gives the same
rows however the readings were divided into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smogline.functions.indices import advice_tier, aqi, aqi_category, risk_level
from smogline.functions.numbers import nan_to_null
from smogline.functions.stations import station_key
from smogline.functions.timestamps import hour_number, hour_start
from smogline.operators.validation import reading_problems
from smogline.sources.tables import path_exists

LATEST = "station string, latest struct<observed_at:timestamp_ntz,reading_id:bigint,pm25:double>"
HOURS = "station string, hour timestamp_ntz, readings bigint, total double"
WINDOW_HOURS = 24


def _start(changes: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _changes(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All written changes; none before the first batch."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per station, the reading with the latest observed_at, of equal ones the largest reading_id.

    A reading counts when it has a location, a pm25 and a time that is not after its
    arrival. On a stream, the state holds one row per station, and readings are
    combined within each task before they are shuffled.
    """
    rows = readings.select(station_key(F.col("location")).alias("station"), "observed_at", "ingested_at", "reading_id", nan_to_null(F.col("pm25")).alias("pm25"))
    counting = rows.where("station is not null and pm25 is not null and observed_at <= ingested_at")
    return counting.groupBy("station").agg(F.max(F.struct("observed_at", "reading_id", "pm25")).alias("latest"))


def start_station_status(readings: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write every station whose latest reading changed, batch by batch, under ``folder``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return _start(latest_readings(readings), write, checkpoint, available_now)


def station_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every station's current reading with its risk level, AQI, band and advice tier."""
    latest = _changes(spark, folder, LATEST).groupBy("station").agg(F.max("latest").alias("latest"))
    pm25 = F.col("latest.pm25")
    risk, index = risk_level(pm25), aqi(pm25)
    return latest.select(
        "station",
        F.col("latest.reading_id").alias("reading_id"),
        F.col("latest.observed_at").alias("observed_at"),
        pm25.alias("pm25"),
        risk.alias("risk_level"),
        index.alias("aqi"),
        aqi_category(index).alias("aqi_category"),
        advice_tier(risk, index).alias("advice_tier"),
    )


def hourly_sums(readings: DataFrame) -> DataFrame:
    """Number and sum of pm25 readings per station and hour of observation."""
    return readings.groupBy("station", hour_start(F.col("observed_at")).alias("hour")).agg(F.count(F.lit(1)).alias("readings"), F.sum("pm25").alias("total"))


def counting_readings(readings: DataFrame) -> DataFrame:
    """Valid readings with a location, a time and a pm25, each reading_id once.

    On a stream, the state remembers every reading_id, since a copy may come at any time.
    """
    rows = readings.where(F.size(reading_problems()) == 0).select(
        "reading_id", station_key(F.col("location")).alias("station"), "observed_at", nan_to_null(F.col("pm25")).alias("pm25")
    )
    return rows.where("station is not null and observed_at is not null and pm25 is not null").dropDuplicates(["reading_id"])


def start_rolling_means(readings: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add the new readings of every batch to the hourly sums under ``folder``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        hourly_sums(batch).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return _start(counting_readings(readings), write, checkpoint, available_now)


def rolling_means(sums: DataFrame) -> DataFrame:
    """Mean pm25 of the 24 hours before every full hour, from hourly sums that may come in parts.

    An hour counts towards the 24 full hours that follow its start. Each hour with
    readings takes along the sums of the day up to it, and gives the means until the
    station's next such hour; no hour is copied into all the days that it counts in.
    """
    merged = sums.groupBy("station", "hour").agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"))
    station = Window.partitionBy("station").orderBy("place")
    day = F.collect_list(F.struct("place", "readings", "total")).over(station.rangeBetween(1 - WINDOW_HOURS, 0)).alias("day")
    until = F.coalesce(F.least(F.lead("place").over(station) - F.col("place"), F.lit(WINDOW_HOURS)), F.lit(WINDOW_HOURS)).cast("int").alias("until")
    days = merged.withColumn("place", hour_number(F.col("hour"))).select("station", "hour", "place", day, until)
    each = days.select("*", F.explode(F.sequence(F.lit(1), F.col("until"))).alias("ahead"))
    inside = F.filter("day", lambda x: x["place"] >= F.col("place") + F.col("ahead") - WINDOW_HOURS)
    ends = each.select("station", F.timestamp_add("HOUR", F.col("ahead"), F.col("hour")).alias("hour_end"), inside.alias("inside"))
    readings = F.aggregate("inside", F.lit(0).cast("bigint"), lambda n, x: n + x["readings"])
    total = F.aggregate("inside", F.lit(0.0), lambda n, x: n + x["total"])
    means = ends.select("station", "hour_end", readings.alias("readings"), (total / readings).alias("mean_pm25"))
    return means.select("*", risk_level(F.round("mean_pm25", 6)).alias("risk_level"))


def current_rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    """The 24-hour means as of the last finished batch."""
    return rolling_means(_changes(spark, folder, HOURS))
