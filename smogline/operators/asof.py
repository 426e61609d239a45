"""What a station measured last before a point in time, for each feature by itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.timestamps import hour_start

_PLACE = ["station", "hour"]


def last_measured(asked: DataFrame, readings: DataFrame, features: list[str]) -> DataFrame:
    """Add ``last_<feature>`` to rows with columns ``station`` and ``asked_at``.

    It is the value of the station's latest reading observed at or before
    ``asked_at`` that has this feature, of equally late ones the largest
    reading_id; NULL if there is none or the station is NULL. ``readings`` has
    station, observed_at, reading_id and the features, with NULL for missing values.

    Rows and readings are sorted together within each station's single hours, so
    that a busy station is spread over many tasks. What is known when an hour begins
    comes from a second table with one row per station and hour.
    """
    known = F.coalesce(*[F.col(f) for f in features]).isNotNull()
    events = readings.where(known & F.col("station").isNotNull() & F.col("observed_at").isNotNull()).select(
        "station", F.col("observed_at").alias("_at"), F.lit(0).alias("_asks"), F.col("reading_id").alias("_id"), *[F.col(f).alias(f"last_{f}") for f in features]
    )
    asks = asked.select("*", F.col("asked_at").alias("_at"), F.lit(1).alias("_asks"))
    every = events.unionByName(asks, allowMissingColumns=True).withColumn("hour", hour_start(F.col("_at")))

    def latest(feature: str) -> Column:
        value = F.col(f"last_{feature}")
        return F.max(F.when(value.isNotNull(), F.struct("_at", "_id", value.alias("value"))))["value"]

    hours = every.groupBy(*_PLACE).agg(*[latest(f).alias(f"_end_{f}") for f in features])
    earlier = Window.partitionBy("station").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    begins = hours.select(*_PLACE, *[F.last(f"_end_{f}", ignorenulls=True).over(earlier).alias(f"_begin_{f}") for f in features])

    so_far = Window.partitionBy(*_PLACE).orderBy("_at", "_asks", "_id").rowsBetween(Window.unboundedPreceding, 0)
    within = every.withColumns({f"last_{f}": F.last(f"last_{f}", ignorenulls=True).over(so_far) for f in features}).where("_asks = 1")
    same = within["station"].eqNullSafe(begins["station"]) & within["hour"].eqNullSafe(begins["hour"])
    found = within.join(begins, same, "left")
    has_station = within["station"].isNotNull()
    values = [F.when(has_station, F.coalesce(f"last_{f}", f"_begin_{f}")).alias(f"last_{f}") for f in features]
    return found.select(*[within[c] for c in asked.columns], *values)
