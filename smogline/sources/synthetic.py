"""Seeded synthetic readings, generated in parallel from row keys.

Values depend only on (seed, column, key), so any partitioning and any rerun
give the same rows. ``synthetic_readings`` numbers rows 0..n-1 (the fallback
when no upload loads); ``synthetic_twins`` draws one synthetic reading per key
of an existing table, for privacy-safe stand-ins of the same size and keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.config import FEATURES, SEED, SYNTHETIC_DRAWS, SYNTHETIC_ROWS
from smogline.functions.draws import keyed_draw
from smogline.functions.indices import risk_level


def _draws(key: Column, seed: int) -> list[Column]:
    return [keyed_draw(*SYNTHETIC_DRAWS[f], seed, f, key).alias(f) for f in FEATURES]


def synthetic_readings(spark: SparkSession, n: int = SYNTHETIC_ROWS, seed: int = SEED) -> DataFrame:
    """n readings with the eight features and risk_level."""
    rows = spark.range(n).select(F.col("id").alias("row_id"), *_draws(F.col("id"), seed))
    return rows.withColumn("risk_level", risk_level(F.col("pm25")))


def synthetic_twins(keys: DataFrame, key_col: str, seed: int = SEED) -> DataFrame:
    """One synthetic reading per distinct key, keyed by that key."""
    rows = keys.select(key_col).distinct().select(key_col, *_draws(F.col(key_col), seed))
    return rows.withColumn("risk_level", risk_level(F.col("pm25")))
