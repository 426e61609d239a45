"""Scoring stays one narrow stage inside the JVM: no shuffle and no Python evaluation."""

from pyspark.sql import functions as F

from smogline.plans import queries as q
from smogline.plans.scoring import respond
from smogline.sources import requests as req
from smogline.streaming import jobs as streams


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _without_broadcast_sides(plan):
    """The plan text minus the subtrees that build broadcast tables (small lookups)."""
    kept, skip_deeper_than = [], None
    for line in plan.split("\n"):
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_deeper_than is not None and depth > skip_deeper_than:
            continue
        skip_deeper_than = None
        if "BroadcastExchange" in line:
            skip_deeper_than = depth
            continue
        kept.append(line)
    return "\n".join(kept)


def _narrow(plan):
    return "hashpartitioning" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan


def test_rule_scoring_plan(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/score_requests.parquet")
    messages = spark.read.parquet(f"{sf001}/advice_messages.parquet")
    plan = _without_broadcast_sides(_plan(respond(req.parsed_requests(requests), messages)))
    assert _narrow(plan) and "Exchange" not in plan


def test_model_scoring_plan(spark, sf001):
    trained = q.trained_model(spark, sf001)
    requests = spark.read.parquet(f"{sf001}/score_requests.parquet")
    messages = spark.read.parquet(f"{sf001}/advice_messages.parquet")
    plan = _without_broadcast_sides(_plan(respond(req.parsed_requests(requests), messages, trained.model, trained.test_accuracy)))
    assert _narrow(plan) and "Exchange" not in plan


def test_reading_labels_plan(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/air_readings.parquet")
    plan = _plan(streams.scored_readings(readings))
    assert _narrow(plan) and "Exchange" not in plan


def test_reports_prune_columns(spark, sf001):
    plan = _plan(q.location_stats(spark, sf001))
    assert "ReadSchema: struct<location:string,pm25:double>" in plan or "location:string,pm25:double" in plan
    assert _narrow(_plan(q.risk_level_query(spark, sf001).where(F.col("pm25") > 0)))
