import random
import statistics

import pytest
from pyspark.sql import functions as F

from smogline.functions.calendar import calendar_columns
from smogline.functions.headers import canonical_header
from smogline.operators.cleaning import feature_medians, impute_median
from smogline.operators.medians import exact_medians, halve_bracket


def test_even_count_median_is_mean_of_middle(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "pm25 double")
    filled, medians = impute_median(df)
    assert medians["pm25"] == 2.5
    assert sorted(r[0] for r in filled.collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_nan_is_missing(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),)], "pm25 double")
    assert feature_medians(df)["pm25"] == 1.5


def test_all_null_column_stays_null_and_empty_input_fails(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0)], "pm25 double, pm10 double")
    assert feature_medians(df) == {"pm25": None, "pm10": 2.0}
    with pytest.raises(ValueError):
        feature_medians(spark.createDataFrame([], "pm25 double"))


@pytest.mark.parametrize("max_collect", [3, 50, 1_000_000])
def test_exact_medians_match_brute_force(spark, max_collect):
    rng = random.Random(7)
    values = [round(rng.lognormvariate(2.5, 0.8), 1) for _ in range(2001)] + [12.0] * 300 + [-999.0] * 5
    other = [rng.choice([1.0, 2.0, 2.0, 3.0]) for _ in range(len(values) - 1)] + [None]
    df = spark.createDataFrame(list(zip(values, other)), "a double, b double").repartition(7)
    got = exact_medians(df, ["a", "b"], max_collect=max_collect)
    assert got["a"] == statistics.median(values)
    assert got["b"] == statistics.median([v for v in other if v is not None])


def test_calendar_fields(spark):
    df = spark.createDataFrame([("2024-01-06 13:45:00",), ("2024-01-08 07:30:00",), (None,)], "s string")
    ts = F.col("s").cast("timestamp_ntz")
    rows = df.select(*[c.alias(n) for n, c in calendar_columns(ts).items()]).collect()
    assert tuple(rows[0]) == (2024, 1, 6, 13, 5, 1)
    assert rows[1]["dayofweek"] == 0 and rows[1]["is_weekend"] == 0
    assert rows[2]["year"] is None and rows[2]["is_weekend"] == 0


HEADERS = {
    "PM2.5": "pm25",
    "pm2_5": "pm25",
    "PM-25": "pm25",
    "PM2.5 (µg/m3)": "pm25",
    "PM10 (μg/m3)": "pm10",
    "PM 2.5": "pm_2_5",
    " NO2 ": "no2",
    "Date Time": "date_time",
    "station": "station",
    "LOCATION ": "location",
}


def test_canonical_headers_and_idempotence(spark):
    df = spark.createDataFrame([(k,) for k in HEADERS], "raw string")
    rows = df.select("raw", canonical_header(F.col("raw")).alias("c")).withColumn("cc", canonical_header(F.col("c"))).collect()
    for r in rows:
        assert r["c"] == HEADERS[r["raw"]]
        assert r["cc"] == r["c"]


@pytest.mark.parametrize("middle", [[0.0, 1e-300], [5.0] * 40, [-1e308, -2.0, 3.0]])
def test_brackets_that_a_sketch_cannot_narrow_are_halved(spark, middle):
    values = [-1e308, *[-k / 7 - 2 for k in range(60)], *middle, *[k / 7 + 6 for k in range(60)], 1e308]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    # With an accuracy of 2 every bracket spans all values.
    assert exact_medians(df, ["a"], max_collect=3, accuracy=2)["a"] == statistics.median(values)
    s = {"n": len(values), "lo": min(values), "hi": max(values), "below": 0, "inside": len(values)}
    found = halve_bracket(df, "a", s, 3)
    assert s["inside"] <= 3 if found is None else found == statistics.median(values)


def test_median_report_from_profile_matches_direct_report(spark, sf001):
    from smogline.operators.cleaning import features_nan_as_null, median_fill_report
    from smogline.operators.reports import data_profile
    from smogline.plans.readings import fill_report_from_profile

    raw = spark.read.parquet(f"{sf001}/air_readings.parquet")
    _, medians = impute_median(features_nan_as_null(raw))
    direct = sorted(tuple(r) for r in median_fill_report(raw, medians).collect())
    derived = sorted(tuple(r) for r in fill_report_from_profile(data_profile(raw), medians).collect())
    assert direct == derived


def test_timestamp_layouts_and_real_times(spark):
    from smogline.functions.timestamps import parse_timestamp

    cases = {
        "2024-01-06 13:45:00": "2024-01-06T13:45:00",
        " 2024-01-06T13:45:07 ": "2024-01-06T13:45:07",
        "2024-01-06": "2024-01-06T00:00:00",
        "08/30/2023 00:36": "2023-08-30T00:36:00",
        "2023-02-30": None,
        "2023-01-01 24:00:00": None,
        "2023-01-01 10:00:60": None,
        "13:45:00": None,
        "30/08/2023 00:36": None,
        "NaN": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_timestamp(F.col("s")).alias("t")).collect()}
    assert {k: (v.isoformat() if v else None) for k, v in got.items()} == cases


def test_label_reports_equal_the_report_queries(spark, sf001):
    from smogline.operators import reports
    from smogline.plans.readings import label, preprocess

    cleaned, _ = preprocess(spark.read.parquet(f"{sf001}/air_readings.parquet"))
    labelled = label(cleaned)
    counts, stats = reports.label_reports(labelled)
    assert [tuple(r) for r in counts.collect()] == [tuple(r) for r in reports.risk_counts(labelled).collect()]
    assert tuple(stats.first()) == tuple(reports.aqi_stats(labelled).first())
