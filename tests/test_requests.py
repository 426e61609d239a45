import pytest
from pyspark.sql import functions as F

from smogline.config import FEATURES
from smogline.operators.responses import RESPONSE_COLUMNS
from smogline.plans.scoring import respond
from smogline.sources import requests as req

# Payloads made up for the test, including deliberately broken ones.
ACCEPTED = {
    "{}": ("Moderate", 90.0, 78.1, 2),
    '{"pm25": 25}': ("Moderate", 90.0, 78.1, 2),
    '{"pm25": "25"}': ("Moderate", 90.0, 78.1, 2),
    '{"other": 1, "PM25": 400}': ("Moderate", 90.0, 78.1, 2),
    '{"pm25": 12}': ("Low", 95.0, 50.0, 1),
    '  {"pm25": " 55.4 ", "location": "site_1"}\n': ("High", 85.0, 150.0, 3),
}
REJECTED = ['{"pm25": null}', '{"pm25": "abc"}', "{bad", "[1]", "null", "[]", "", '{"pm25": "nan"}', '{"pm25": true}',
            '{"pm25": 1e400}', '{"pm25": NaN}', '{"pm25": [1]}', '{"a": 1} trailing', "42"]


@pytest.fixture(scope="module")
def messages(spark, sf001):
    return spark.read.parquet(f"{sf001}/advice_messages.parquet")


def _requests(spark, payloads):
    rows = [(i, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "request_id bigint, payload string").withColumn(
        "received_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    )


def test_accept_and_reject(spark, messages):
    payloads = list(ACCEPTED) + REJECTED
    out = respond(req.parsed_requests(_requests(spark, payloads)), messages).select(*RESPONSE_COLUMNS).collect()
    by_id = {r["request_id"]: r for r in out}
    for i, p in enumerate(payloads):
        row = by_id[i]
        if p in ACCEPTED:
            prediction, confidence, index, tier = ACCEPTED[p]
            assert row["success"] and row["error"] is None, p
            assert (row["prediction"], row["confidence"], row["aqi"]) == (prediction, confidence, index), p
            assert len(row["recommendations"]["general"]) > 0
            if tier == 1:
                assert row["recommendations"]["sensitive_groups"] == []
        else:
            assert row["success"] is False and row["error"], p
            assert row["prediction"] is None and row["parameters"] is None, p


def test_defaults_and_location(spark):
    payloads = ["{}", '{"location": 42}', '{"location": null}', '{"location": " Café "}']
    parsed = req.parsed_requests(_requests(spark, payloads)).orderBy("request_id").collect()
    assert parsed[0]["location"] == "Metro Manila"
    assert parsed[1]["location"] is None and parsed[2]["location"] is None
    assert parsed[3]["location"] == " Café "
    assert [parsed[0][f] for f in FEATURES] == [25.0, 50.0, 30.0, 10.0, 1.5, 40.0, 28.0, 65.0]


def test_batch_writes_responses_and_quarantine(spark, sf001, messages, tmp_path):
    from smogline.plans import queries as q
    from smogline.plans.scoring import score_batch

    requests = spark.read.parquet(f"{sf001}/score_requests.parquet")
    responses = score_batch(requests, messages, str(tmp_path))
    assert responses.columns == RESPONSE_COLUMNS
    assert responses.count() == requests.select("request_id").distinct().count()
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    rejects = q.reject_requests(spark, sf001)
    assert sorted(map(tuple, quarantine.select("request_id", "payload", "error").collect())) == sorted(
        map(tuple, rejects.select("request_id", "payload", "error").collect())
    )


def test_fixed_clock_makes_responses_repeatable(spark, messages):
    clock = F.lit("2024-05-01 08:00:00")
    parsed = req.parsed_requests(_requests(spark, list(ACCEPTED)))
    first = respond(parsed, messages, clock=clock).select(*RESPONSE_COLUMNS)
    second = respond(parsed, messages, clock=clock).select(*RESPONSE_COLUMNS)
    rows = first.collect()
    assert all(r["responded_at"].isoformat() == "2024-05-01T08:00:00" for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, second.collect()))


def test_payloads_that_strain_the_parser(spark):
    """Payloads made up for the test: an end mark inside, a very long text, deep nesting."""
    long_name = "y" * 21_000_000
    payloads = [
        '{"pm25": 5},"end"],{"x":1}',
        '{"pm25": 5}, {"x": 1}',
        f'{{"pm25": 5, "location": "{long_name}"}}',
        '{"pm25": 5, "x": ' + "[" * 1100 + "]" * 1100 + "}",
        '{"pm25": ' + "[" * 1990 + "]" * 1990 + "}",
        '{"pm25": ' + "[" * 50_000 + "]" * 50_000 + "}",
    ]
    parsed = req.parsed_requests(_requests(spark, payloads)).select("request_id", "pm25", F.length("location").alias("n"), F.col("error").isNull().alias("ok"))
    rows = {r.request_id: (r.ok, r.n) for r in parsed.collect()}
    assert [rows[k][0] for k in range(6)] == [False, False, True, True, False, False]
    assert rows[2][1] == len(long_name)
