"""Scored responses for requests, shared by batch and stream.

Every parsed request goes through one projection: accepted rows get the full
response, refused rows get ``success = false``, their error and NULL elsewhere.
There is no filter-and-union, so the parsed input is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.config import FEATURES, REQUEST_DEFAULTS, RULE_MODEL_ACCURACY
from smogline.functions.indices import aqi, aqi_category, risk_level, rule_confidence, rule_probabilities
from smogline.operators.advice import AUDIENCES, with_advice

RESPONSE_COLUMNS = [
    "request_id",
    "success",
    "error",
    "prediction",
    "confidence",
    "probabilities",
    "aqi",
    "aqi_category",
    "parameters",
    "location",
    "responded_at",
    "model_info",
    "recommendations",
]


def parameters_struct() -> Column:
    return F.struct(*[F.col(f).cast("double").alias(f) for f in FEATURES])


def model_info_struct(kind: str, accuracy: float | None) -> Column:
    return F.struct(
        F.lit(kind).alias("type"),
        F.lit(accuracy).cast("double").alias("accuracy"),
        F.array(*[F.lit(f) for f in FEATURES]).alias("features_used"),
    )


def scoring_inputs(parsed: DataFrame) -> DataFrame:
    """Features with defaults for absent keys; refused rows get defaults too, to be masked later."""
    return parsed.withColumns({f: F.coalesce(F.col(f), F.lit(REQUEST_DEFAULTS[f])) for f in FEATURES})


def rule_scored(inputs: DataFrame) -> DataFrame:
    """prediction, confidence and probabilities of the fixed-threshold scorer on pm25."""
    risk = risk_level(F.col("pm25"))
    return inputs.withColumns(
        {
            "prediction": risk,
            "confidence": rule_confidence(risk),
            "probabilities": rule_probabilities(risk),
            "model_info": model_info_struct("Rule-Based", RULE_MODEL_ACCURACY),
        }
    )


def finish_response(scored: DataFrame, messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """AQI (rounded half-even to one decimal), band and advice from the predicted class.

    Rows whose ``error`` is set keep only request_id, success = false and error.
    ``clock`` gives responded_at (the local time of scoring by default).
    """
    raw_aqi = aqi(F.col("pm25"))
    with_index = scored.withColumns({"_aqi": raw_aqi, "aqi_category": aqi_category(raw_aqi)})
    advised = with_advice(with_index, messages, "prediction", "_aqi")
    ok = F.col("error").isNull()

    def keep(c: Column, name: str) -> Column:
        return F.when(ok, c).alias(name)

    return advised.select(
        "request_id",
        ok.alias("success"),
        F.col("error"),
        keep(F.col("prediction"), "prediction"),
        keep(F.col("confidence").cast("double"), "confidence"),
        keep(F.col("probabilities"), "probabilities"),
        keep(F.bround(F.col("_aqi"), 1), "aqi"),
        keep(F.col("aqi_category"), "aqi_category"),
        keep(parameters_struct(), "parameters"),
        keep(F.col("location"), "location"),
        keep(F.localtimestamp() if clock is None else clock.cast("timestamp_ntz"), "responded_at"),
        keep(F.col("model_info"), "model_info"),
        keep(F.struct(*[F.col(a).alias(a) for a in AUDIENCES]), "recommendations"),
        *[c for c in ("payload", "received_at") if c in advised.columns],
    )
