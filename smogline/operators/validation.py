"""Checks of single readings for impossible values and clock faults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.config import FEATURES
from smogline.functions.numbers import nan_to_null
from smogline.sources.tables import write_parquet

ABSOLUTE_ZERO = -273.15


def reading_problems() -> Column:
    """Names of the checks that a reading fails, in a fixed order; missing values are no problem by themselves."""
    found = []
    for name in FEATURES:
        value = nan_to_null(F.col(name))
        lowest = ABSOLUTE_ZERO if name == "temperature" else 0.0
        found.append(F.when((value < lowest) | (value == float("inf")), f"{name}_impossible"))
    found.append(F.when(F.coalesce(*[nan_to_null(F.col(name)) for name in FEATURES]).isNull(), "nothing_measured"))
    found.append(F.when(F.col("observed_at") < F.expr("TIMESTAMP_NTZ '1971-01-01 00:00:00'"), "clock_reset"))
    found.append(F.when(F.col("observed_at") > F.col("ingested_at"), "clock_ahead"))
    return F.array_compact(F.array(*found))


def validate(readings: DataFrame, folder: str) -> DataFrame:
    """Split distinct readings into the tables ``valid`` and ``quarantine`` under ``folder``.

    The table ``problems`` there counts the readings per problem. Returns every
    reading's id, whether it is valid, and its problems.
    """
    checked = readings.dropDuplicates(["reading_id"]).withColumn("problems", reading_problems())
    checked = write_parquet(checked, f"{folder}/checked")
    write_parquet(checked.where(F.size("problems") == 0).drop("problems"), f"{folder}/valid")
    bad = write_parquet(checked.where(F.size("problems") > 0), f"{folder}/quarantine")
    write_parquet(bad.select(F.explode("problems").alias("problem")).groupBy("problem").agg(F.count("*").alias("readings")), f"{folder}/problems")
    return checked.select("reading_id", (F.size("problems") == 0).alias("is_valid"), "problems")
