"""Trained estimates and forecasts: their laws on the stored tables, and small inputs made up for the test."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from smogline.config import FEATURES
from smogline.functions.indices import risk_level
from smogline.ml.estimation import INPUTS, estimate_pm25
from smogline.ml.forecast import daily_means, forecast_risk, with_history
from smogline.plans import queries


def test_estimates_beat_the_median_and_repeat(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/air_readings.parquet")
    found = estimate_pm25(readings, str(tmp_path / "a"))
    error = spark.read.parquet(str(tmp_path / "a" / "report")).first()
    assert error.estimate_error < error.median_error / 2
    assert found.count() == readings.select("reading_id").distinct().count()
    assert found.where("estimate is null or (is_train and pm25 is null) or pm25_filled is null").count() == 0
    known, trained = found.agg(F.count("pm25"), F.count_if("is_train")).first()
    assert trained <= 0.8 * known
    inputs = readings.dropDuplicates(["reading_id"]).select("reading_id", *[F.nanvl(f, F.lit(None)).alias(f) for f in INPUTS])
    assert inputs.join(found, "reading_id").groupBy(*INPUTS).agg(F.count_distinct("estimate").alias("n")).where("n > 1").count() == 0
    again = estimate_pm25(readings.repartition(5), str(tmp_path / "b"))
    assert again.exceptAll(found).count() == 0


def test_estimates_need_a_known_value(spark, tmp_path):
    schema = "reading_id long, " + ", ".join(f"{f} double" for f in FEATURES)
    rows = [(k, None, *[1.0 * k] * 7) for k in range(5)]
    with pytest.raises(ValueError):
        estimate_pm25(spark.createDataFrame(rows, schema), str(tmp_path / "none"))
    one = estimate_pm25(spark.createDataFrame([*rows, (9, 20.0, *[None] * 7)], schema), str(tmp_path / "one"))
    assert [round(r.estimate, 1) for r in one.collect()] == [20.0] * 6


def test_forecast_beats_persistence(spark, sf001):
    rows = queries.forecast_station_risk(spark, sf001)
    test = rows.where("is_test")
    right = test.agg(F.count_if(F.col("forecast") == F.col("actual")), F.count_if(F.col("persistence") == F.col("actual"))).first()
    assert test.count() >= 1000 and right[0] >= right[1]
    assert rows.where("forecast is null or persistence is null").count() == 0
    first_test, last_train = test.agg(F.min("day")).first()[0], rows.where("not is_test").agg(F.max("day")).first()[0]
    assert last_train < first_test
    n = rows.count()
    assert rows.where(F.col("day") <= last_train).count() >= 0.8 * n > rows.where(F.col("day") < last_train).count()


def test_history_holds_earlier_days_only(spark):
    start = dt.date(2023, 1, 1)
    means = {0: 10.0, 1: 20.0, 3: 40.0, 4: 8.0, 30: 5.0}
    days = spark.createDataFrame([("s", start + dt.timedelta(days=k), m, 2) for k, m in means.items()], "station string, day date, mean double, readings long")
    rows = {(r.day - start).days: r for r in with_history(days).collect()}
    assert sorted(rows) == [1, 4, 31]
    assert (rows[4].yesterday, rows[4].day_before, rows[4].week, rows[4].week_readings) == (40.0, 40.0, pytest.approx(70 / 3), 6.0)
    assert rows[31]["mean"] is None and (rows[31].yesterday, rows[31].week, rows[31].month) == (5.0, 5.0, pytest.approx(73 / 4))


def test_daily_levels_equal_a_plain_mean(spark, odd, tmp_path):
    sums = collections.defaultdict(dict)
    for r in spark.read.parquet(f"{odd}/air_readings.parquet").collect():
        if None not in (r.location, r.pm25, r.observed_at) and r.pm25 == r.pm25 and r.observed_at <= r.ingested_at:
            sums[r.location.strip(" ").lower(), r.observed_at.date()][r.reading_id] = r.pm25
    want = {key: sum(found.values()) / len(found) for key, found in sums.items()}
    readings = spark.read.parquet(f"{odd}/air_readings.parquet")
    assert {(r.station, r.day): r["mean"] for r in daily_means(readings).collect()} == {k: pytest.approx(v, abs=1e-6) for k, v in want.items()}
    rows = forecast_risk(readings, str(tmp_path / "forecast"))
    eve = dt.timedelta(days=1)
    assert {(r.station, r.day) for r in rows.collect()} == {(s, d) for s, d in want if (s, d - eve) in want}
    level = daily_means(readings).select("station", "day", risk_level(F.col("mean")).alias("level"))
    assert rows.join(level, ["station", "day"]).where("actual != level").count() == 0
