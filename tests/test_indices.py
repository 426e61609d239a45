import pytest
from pyspark.sql import functions as F

from smogline.functions.indices import advice_tier, aqi, aqi_category, label_code, label_name, risk_level

# Breakpoint cases: pm25, risk, aqi, category.
CASES = [
    (-1.0, "Low", -4.1667, "Good"),
    (0.0, "Low", 0.0, "Good"),
    (12.0, "Low", 50.0, "Good"),
    (12.01, "Moderate", 50.8107, "Moderate"),
    (12.1, "Moderate", 51.0, "Moderate"),
    (25.0, "Moderate", 78.1288, "Moderate"),
    (35.4, "Moderate", 100.0, "Moderate"),
    (35.41, "High", 100.7784, "Unhealthy for Sensitive Groups"),
    (55.4, "High", 150.0, "Unhealthy for Sensitive Groups"),
    (55.41, "High", 150.9535, "Unhealthy"),
    (150.4, "High", 200.0, "Unhealthy"),
    (150.41, "High", 200.82, "Very Unhealthy"),
    (500.0, "High", 900.0, "Very Unhealthy"),
]


def test_thresholds(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES] + [(None,)], "pm25 double")
    a = aqi(F.col("pm25"))
    rows = df.select("pm25", risk_level(F.col("pm25")).alias("r"), a.alias("a"), aqi_category(a).alias("c")).collect()
    got = {r["pm25"]: r for r in rows}
    for pm25, risk, index, category in CASES:
        row = got[pm25]
        assert row["r"] == risk
        assert row["a"] == pytest.approx(index, abs=1e-4)
        assert row["c"] == category
    assert got[None]["r"] is None and got[None]["a"] is None and got[None]["c"] is None


def test_advice_tier_milder_signal_wins(spark):
    cases = [("Low", 180.0, 1), ("High", 40.0, 1), ("Moderate", 180.0, 2), ("High", 100.0, 2), ("High", 100.1, 3)]
    df = spark.createDataFrame(cases, "risk string, aqi double, expected int")
    rows = df.select(advice_tier(F.col("risk"), F.col("aqi")).alias("t"), "expected").collect()
    assert all(r["t"] == r["expected"] for r in rows)


def test_label_codes_round_trip(spark):
    df = spark.createDataFrame([("High",), ("Low",), ("Moderate",), (None,)], "risk string")
    rows = df.select("risk", label_code(F.col("risk")).alias("code")).withColumn("back", label_name(F.col("code"))).collect()
    assert {r["risk"]: r["code"] for r in rows} == {"High": 0.0, "Low": 1.0, "Moderate": 2.0, None: None}
    assert all(r["back"] == r["risk"] for r in rows)
