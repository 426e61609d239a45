"""Risk level, PM2.5 air quality index, AQI band, advice tier and rule scoring.

Every function tests for NULL first, so a missing reading never falls into a band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from smogline.config import (
    CLASSES,
    RISK_LOW_MAX,
    RISK_MODERATE_MAX,
    RULE_CONFIDENCE,
    RULE_PROBABILITIES,
)

# AQI segments: (pm25 upper bound inclusive, pm25 start, AQI start, slope).
# Each slope is one double division, as the index is defined.
AQI_SEGMENTS = [
    (12.0, 0.0, 0.0, 50 / 12),
    (35.4, 12.1, 51.0, 49 / 23.3),
    (55.4, 35.5, 101.0, 49 / 19.9),
    (150.4, 55.5, 151.0, 49 / 94.9),
]
AQI_TOP = (150.5, 201.0, 99 / 49.5)

# AQI band names by inclusive upper bound; above the last bound is "Very Unhealthy".
AQI_BANDS = [
    (50.0, "Good"),
    (100.0, "Moderate"),
    (150.0, "Unhealthy for Sensitive Groups"),
    (200.0, "Unhealthy"),
]
AQI_TOP_BAND = "Very Unhealthy"
AQI_CATEGORIES = [name for _, name in AQI_BANDS] + [AQI_TOP_BAND]


def risk_level(pm25: Column) -> Column:
    return (
        F.when(pm25.isNull(), F.lit(None).cast("string"))
        .when(pm25 <= RISK_LOW_MAX, "Low")
        .when(pm25 <= RISK_MODERATE_MAX, "Moderate")
        .otherwise("High")
    )


def aqi(pm25: Column) -> Column:
    """Five-segment linear index of pm25; unclamped, so it jumps at each breakpoint."""
    expr = F.when(pm25.isNull(), F.lit(None).cast("double"))
    for upper, start, base, slope in AQI_SEGMENTS:
        if start == 0.0:
            expr = expr.when(pm25 <= upper, pm25 * F.lit(slope))
        else:
            expr = expr.when(pm25 <= upper, F.lit(base) + (pm25 - F.lit(start)) * F.lit(slope))
    start, base, slope = AQI_TOP
    return expr.otherwise(F.lit(base) + (pm25 - F.lit(start)) * F.lit(slope))


def aqi_category(aqi_value: Column) -> Column:
    expr = F.when(aqi_value.isNull(), F.lit(None).cast("string"))
    for upper, name in AQI_BANDS:
        expr = expr.when(aqi_value <= upper, name)
    return expr.otherwise(AQI_TOP_BAND)


def advice_tier(risk: Column, aqi_value: Column) -> Column:
    """First tier that holds: 1 if Low or AQI <= 50, 2 if Moderate or AQI <= 100, else 3."""
    return (
        F.when(risk.isNull() | aqi_value.isNull(), F.lit(None).cast("int"))
        .when((risk == "Low") | (aqi_value <= 50), 1)
        .when((risk == "Moderate") | (aqi_value <= 100), 2)
        .otherwise(3)
    )


def label_code(risk: Column) -> Column:
    """Alphabetical class code: High 0.0, Low 1.0, Moderate 2.0."""
    expr = F.when(risk.isNull(), F.lit(None).cast("double"))
    for code, name in enumerate(CLASSES):
        expr = expr.when(risk == name, float(code))
    return expr


def label_name(code: Column) -> Column:
    """Class name of a code; NULL stays NULL."""
    expr = F.lit(None).cast("string")
    for i, name in enumerate(CLASSES):
        expr = F.when(code == float(i), F.lit(name)).otherwise(expr)
    return expr


def _by_risk(risk: Column, values: dict[str, Column]) -> Column:
    expr = F.when(risk.isNull(), F.lit(None))
    for name in ("Low", "Moderate", "High"):
        expr = expr.when(risk == name, values[name])
    return expr


def rule_confidence(risk: Column) -> Column:
    return _by_risk(risk, {k: F.lit(v) for k, v in RULE_CONFIDENCE.items()}).cast("double")


def rule_probabilities(risk: Column) -> Column:
    maps = {
        name: F.create_map(*[x for k, v in probs.items() for x in (F.lit(k), F.lit(float(v)))])
        for name, probs in RULE_PROBABILITIES.items()
    }
    return _by_risk(risk, maps)
