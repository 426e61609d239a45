"""Hourly series per station without missing hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.config import FEATURES
from smogline.functions.numbers import nan_to_null
from smogline.functions.stations import station_key
from smogline.functions.timestamps import hour_number, hour_start
from smogline.operators.validation import reading_problems

LONGEST_GAP_HOURS = 6


def hourly_series(readings: DataFrame) -> DataFrame:
    """One row per station and hour from its first reading to its last, with the mean of each feature.

    Only valid readings with a location and a time count, each reading_id once. Hours
    without a value lie on the straight line between the nearest hours with one, if
    these are at most 6 hours apart, and are NULL otherwise.

    Readings are averaged before the hours of a station come together, and empty
    hours are added last, so a window holds only the hours in which a station has readings.
    """
    valid = readings.where((F.size(reading_problems()) == 0) & F.col("location").isNotNull() & F.col("observed_at").isNotNull())
    rows = valid.dropDuplicates(["reading_id"]).select(station_key(F.col("location")).alias("station"), hour_start(F.col("observed_at")).alias("hour"), *FEATURES)
    hours = rows.groupBy("station", "hour").agg(F.count(F.lit(1)).alias("readings"), *[F.avg(nan_to_null(F.col(f))).alias(f) for f in FEATURES])

    # The nearest value up to each hour and the nearest after it; those too far apart to be joined are not looked for.
    station = Window.partitionBy("station").orderBy("place")
    sides = {"before": (F.last, station.rangeBetween(-LONGEST_GAP_HOURS, 0)), "after": (F.first, station.rangeBetween(1, LONGEST_GAP_HOURS))}
    found = []
    for side, (nearest, window) in sides.items():
        for f in FEATURES:
            found.append(nearest(f, ignorenulls=True).over(window).alias(f"{side}_{f}"))
            found.append(nearest(F.when(F.col(f).isNotNull(), F.col("place")), ignorenulls=True).over(window).alias(f"{side}_{f}_place"))
    gap = F.coalesce(F.lead("place").over(station) - F.col("place"), F.lit(1)).alias("gap")
    hours = hours.withColumn("place", hour_number(F.col("hour"))).select("*", gap, *found)

    # Each hour brings the empty ones up to the station's next hour.
    grid = hours.select("*", F.explode(F.sequence(F.lit(0), F.col("gap").cast("int") - 1)).alias("ahead"))
    return grid.select(
        "station",
        F.timestamp_add("HOUR", F.col("ahead"), F.col("hour")).alias("hour"),
        F.when(F.col("ahead") == 0, F.col("readings")).otherwise(0).alias("readings"),
        *[_interpolated(f).alias(f) for f in FEATURES],
    )


def _interpolated(feature: str) -> Column:
    before, after = F.col(f"before_{feature}"), F.col(f"after_{feature}")
    start = F.col(f"before_{feature}_place")
    length = F.col(f"after_{feature}_place") - start
    line = before + (after - before) * ((F.col("place") + F.col("ahead") - start) / length)
    return F.when((F.col("ahead") == 0) & F.col(feature).isNotNull(), F.col(feature)).when(length <= LONGEST_GAP_HOURS, line)
