"""Cleaning of reading tables: NaN handling, copies, median filling, backfill, projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.config import BACKFILL_DRAWS, FEATURES, SEED
from smogline.functions.calendar import calendar_columns
from smogline.functions.draws import keyed_draw
from smogline.functions.numbers import nan_to_null
from smogline.operators.medians import exact_medians


def present_features(df: DataFrame) -> list[str]:
    return [f for f in FEATURES if f in df.columns]


def features_nan_as_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in the feature columns (or the given double columns)."""
    cols = present_features(df) if columns is None else columns
    return df.withColumns({c: nan_to_null(F.col(c)) for c in cols})




def feature_medians(
    df: DataFrame, columns: list[str] | None = None, max_collect: int = 200_000
) -> dict[str, float | None]:
    """Exact median per feature over its non-null, non-NaN values. Empty input raises."""
    cols = present_features(df) if columns is None else columns
    clean = features_nan_as_null(df.select(*cols), cols)
    medians = exact_medians(clean, cols, max_collect=max_collect)
    if not cols:
        if df.limit(1).count() == 0:
            raise ValueError("input has no rows")
    elif all(m is None for m in medians.values()) and df.limit(1).count() == 0:
        raise ValueError("input has no rows")
    return medians


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace NULL (and NaN) in each column by its given value; None leaves it NULL."""
    return df.withColumns(
        {
            c: F.coalesce(nan_to_null(F.col(c)), F.lit(v).cast("double")) if v is not None else nan_to_null(F.col(c))
            for c, v in values.items()
        }
    )


def impute_median(df: DataFrame, max_collect: int = 200_000) -> tuple[DataFrame, dict[str, float | None]]:
    """Fill missing features with the exact whole-table median. Returns the medians too."""
    medians = feature_medians(df, max_collect=max_collect)
    return fill_with(df, medians), medians


def approx_feature_medians(df: DataFrame, accuracy: int = 10_000) -> dict[str, float | None]:
    """One-pass approximate medians; the rank error is at most n / accuracy."""
    cols = present_features(df)
    row = df.agg(
        *[F.percentile_approx(nan_to_null(F.col(c)), 0.5, accuracy).alias(c) for c in cols]
    ).first()
    return {c: row[c] for c in cols}


def median_fill_report(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Per feature: stored rows, missing values, how many the median filled, the median."""
    cols = list(medians)
    agg = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(nan_to_null(F.col(c)).isNull()).alias(f"m_{i}") for i, c in enumerate(cols)],
    )
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"m_{i}").alias("missing_count"),
            F.lit(medians[c]).cast("double").alias("median"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select("row_count", F.inline(F.array(*entries))).select(
        "feature",
        "row_count",
        "missing_count",
        F.when(F.col("median").isNotNull(), F.col("missing_count")).otherwise(F.lit(0).cast("bigint")).alias(
            "filled_count"
        ),
        "median",
    )


def with_calendar(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumns(calendar_columns(F.col(ts_col)))


def backfill_features(df: DataFrame, key: Column, seed: int = SEED) -> DataFrame:
    """Add wholly absent feature columns: pm10 as 2 * pm25, others as keyed seeded draws."""
    added = {}
    for f in FEATURES:
        if f in df.columns:
            continue
        if f == "pm10" and "pm25" in df.columns:
            added[f] = F.col("pm25") * 2.0
        elif f in BACKFILL_DRAWS:
            kind, mu, sigma = BACKFILL_DRAWS[f]
            added[f] = keyed_draw(kind, mu, sigma, seed, f, key)
        else:
            raise ValueError(f"cannot backfill feature {f!r}")
    return df.withColumns(added)


def feature_array(df: DataFrame) -> Column:
    """The eight features in model order as array<double>; NaN and NULL become NULL."""
    return F.array(*[nan_to_null(F.col(f).cast("double")) for f in FEATURES])
