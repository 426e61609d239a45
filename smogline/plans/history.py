"""The dashboard day by day, from stored partial aggregates that merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.numbers import nan_to_null
from smogline.operators.reports import dashboard_row, distributions, totals, with_labels
from smogline.plans.export import without_infinities
from smogline.sources.tables import path_exists

GRAIN = ["day", "location", "year", "month"]


def partial_aggregates(readings: DataFrame) -> DataFrame:
    """Totals per day of arrival, location and month of observation."""
    keyed = with_labels(readings).withColumns({"day": F.to_date("ingested_at"), "year": F.year("observed_at"), "month": F.month("observed_at")})
    return keyed.groupBy(*GRAIN).agg(F.sum(nan_to_null(F.col("pm25"))).alias("total"), *totals())


def _merge(column: str) -> Column:
    return {"max_pm25": F.max, "min_pm25": F.min}.get(column, F.sum)(column)


def _merged(partials: DataFrame, *keys: str) -> DataFrame:
    merged = partials.groupBy(*keys).agg(*[_merge(c).alias(c) for c in partials.columns if c not in GRAIN])
    return merged.withColumn("avg_pm25", F.try_divide("total", "_n"))


def take_in_new_days(readings: DataFrame, folder: str) -> DataFrame:
    """Add the days that arrived since the last call to the aggregates under ``folder``, and return all of them.

    The latest stored day is read again, as more of it may have arrived; earlier
    days are not. Each day's aggregates are replaced as a whole, so a repeated call changes nothing.
    """
    spark = readings.sparkSession
    path = f"{folder}/days"
    new = readings.where("ingested_at is not null")
    if path_exists(spark, path):
        last = spark.read.parquet(path).agg(F.max("day")).first()[0]
        new = new.where(F.col("ingested_at") >= F.lit(last).cast("timestamp_ntz"))
    partials = partial_aggregates(new).repartition("day")
    partials.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return spark.read.schema(partials.schema).parquet(path)


def history(partials: DataFrame) -> DataFrame:
    """How the dashboard's summary and shares stood at the end of every day on which readings arrived."""
    days = _merged(partials, "day").drop("avg_pm25")
    # One row per calendar day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rows = days.select("day", *[_merge(c).over(so_far).alias(c) for c in days.columns if c != "day"])
    shares = distributions()
    return rows.select(
        "day", "total_samples", F.try_divide("total", "_n").alias("avg_pm25"), "max_pm25", "min_pm25", F.col("_r_High").alias("high_risk_days"), *shares
    )


def current_dashboard(partials: DataFrame) -> DataFrame:
    """The full dashboard of all readings taken in, as in ``reports.dashboard``."""
    months = _merged(partials.where("year is not null"), "year", "month").withColumn("period", F.format_string("%04d-%02d", "year", "month"))
    places = _merged(partials.where("location is not null"), "location").withColumnRenamed("_n", "count_pm25")
    return dashboard_row(months, places, _merged(partials))


def update_dashboard(readings: DataFrame, folder: str) -> DataFrame:
    """Take in new days, write the current dashboard as a JSON document and return the history."""
    partials = take_in_new_days(readings, folder)
    document = current_dashboard(partials)
    body = without_infinities(F.to_json(F.struct(*document.columns)))
    document.select(body.alias("value")).coalesce(1).write.mode("overwrite").text(f"{folder}/dashboard.json")
    return history(partials)
