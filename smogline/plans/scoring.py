"""Batch scoring of stored requests: one response per distinct request, rejects quarantined."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.config import FEATURES, REQUEST_DEFAULTS
from smogline.functions.indices import aqi, risk_level
from smogline.functions.stations import station_key
from smogline.ml.scoring import model_scored
from smogline.operators.asof import last_measured
from smogline.operators.cleaning import features_nan_as_null
from smogline.operators.responses import RESPONSE_COLUMNS, finish_response, rule_scored, scoring_inputs
from smogline.sources import requests as req


def respond(
    parsed: DataFrame,
    messages: DataFrame,
    model: PipelineModel | None = None,
    model_accuracy: float | None = None,
    clock: Column | None = None,
) -> DataFrame:
    """Response rows for parsed requests (accepted and refused), plus payload and received_at.

    ``clock`` fixes responded_at (for example in tests); by default it is the scoring time.
    """
    inputs = scoring_inputs(parsed)
    if model is None:
        scored = rule_scored(inputs)
    else:
        scored = model_scored(inputs, model, model_accuracy)
    return finish_response(scored, messages, clock)


def score_batch(
    requests: DataFrame,
    messages: DataFrame,
    out_dir: str,
    model: PipelineModel | None = None,
    model_accuracy: float | None = None,
) -> DataFrame:
    """Score each distinct request once; write the responses and the quarantine table.

    Requests are parsed and scored once and written once, partitioned by
    ``success``; the raw payload is kept only for refused requests. The
    responses are that table's response columns, and the quarantine table is
    written from the ``success=false`` partition alone.
    """
    scored = respond(req.distinct_parsed_requests(requests), messages, model, model_accuracy).withColumn(
        "payload", F.when(F.col("error").isNotNull(), F.col("payload"))
    )
    scored.write.mode("overwrite").partitionBy("success").parquet(f"{out_dir}/responses")
    written = requests.sparkSession.read.schema(scored.schema).parquet(f"{out_dir}/responses")
    written.where(~F.col("success")).select("request_id", "received_at", "payload", "error").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    return written.select(*RESPONSE_COLUMNS)


def score_from_feed(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Score accepted requests on the rule path, absent inputs taken from their station's last readings.

    A request's station is its location, if that is a text. Inputs that neither the
    request nor an earlier reading gives take the service defaults. ``from_station``
    lists the inputs that readings gave.
    """
    parsed = req.distinct_parsed_requests(requests).where("error is null")
    asked = parsed.select(
        "request_id",
        F.col("received_at").alias("asked_at"),
        F.when(F.col("location_present"), station_key(F.col("location"))).alias("station"),
        *[F.when(F.col(f"{f}_present"), F.col(f)).alias(f) for f in FEATURES],
    )
    feed = features_nan_as_null(readings).withColumn("station", station_key(F.col("location")))
    found = last_measured(asked, feed, FEATURES)
    taken = [F.when(F.col(f).isNull() & F.col(f"last_{f}").isNotNull(), F.lit(f)) for f in FEATURES]
    inputs = [F.coalesce(f, f"last_{f}", F.lit(REQUEST_DEFAULTS[f])).alias(f) for f in FEATURES]
    filled = found.select("request_id", *inputs, F.array_compact(F.array(*taken)).alias("from_station"))
    return filled.withColumns({"prediction": risk_level(F.col("pm25")), "aqi": aqi(F.col("pm25"))})
