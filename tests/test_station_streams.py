"""Streamed station tables against plain computations, in other orders, with late and repeated rows and restarts."""

import collections
import datetime as dt
import math

import pytest

from smogline.streaming import jobs, stations

SCHEMA = (
    "reading_id long, location string, observed_at timestamp_ntz, ingested_at timestamp_ntz, "
    "pm25 double, pm10 double, no2 double, so2 double, co double, o3 double, temperature double, humidity double"
)
START = dt.datetime(2023, 3, 12, 0, 0)


def _rows():
    rows = []
    for k in range(120):
        location = [" ST-a", "st-a", "", None, "st-b "][k % 5]
        observed = START + dt.timedelta(minutes=37 * (k * 7 % 50))
        pm25 = [5.0 + k, None, math.nan, -999.0, 20.0][k % 7 % 5]
        rows.append((k, location, observed, observed + dt.timedelta(hours=k % 3), pm25, *[1.0] * 7))
    ahead = (900, "st-a", START + dt.timedelta(days=900), START, 7.0, *[1.0] * 7)
    return rows + rows[10:40] + [ahead, (901, "st-c", None, START, 7.0, *[1.0] * 7)]


def _stream(spark, tmp_path, start, rows, parts):
    """Land the rows in several files and stop the stream once on the way."""
    folder = tmp_path / "air_readings.parquet"
    size = -(-len(rows) // parts)
    for k in range(parts):
        spark.createDataFrame(rows[k * size : (k + 1) * size], SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))
        if k in (parts // 2, parts - 1):
            readings = jobs.table_stream(spark, str(tmp_path), "air_readings", SCHEMA, max_files=1)
            start(readings, str(tmp_path / "table"), str(tmp_path / "checkpoint")).awaitTermination()
    return str(tmp_path / "table")


@pytest.mark.parametrize("backwards", [False, True])
def test_status_shows_the_latest_reading(spark, tmp_path, backwards):
    rows = _rows()[:: -1 if backwards else 1]
    table = _stream(spark, tmp_path, stations.start_station_status, rows, 4)
    want = {}
    for reading_id, location, observed, ingested, pm25, *_ in rows:
        if location is None or observed is None or observed > ingested or pm25 is None or math.isnan(pm25):
            continue
        station = location.strip(" ").lower()
        want[station] = max(want.get(station, (dt.datetime.min,)), (observed, reading_id, pm25))
    status = stations.station_status(spark, table)
    assert {r.station: (r.observed_at, r.reading_id, r.pm25) for r in status.collect()} == want
    assert len(want) == 3 and status.where("pm25 > 35.4 and (risk_level != 'High' or advice_tier != 3)").count() == 0


@pytest.mark.parametrize("backwards", [False, True])
def test_rolling_means_count_every_reading_once(spark, tmp_path, backwards):
    rows = _rows()[:: -1 if backwards else 1]
    table = _stream(spark, tmp_path, stations.start_rolling_means, rows, 4)
    want = collections.defaultdict(dict)
    for reading_id, location, observed, ingested, pm25, *_ in rows:
        if location is None or observed is None or observed > ingested or pm25 is None or math.isnan(pm25) or pm25 < 0:
            continue
        hour = observed.replace(minute=0)
        for ahead in range(1, 25):
            want[location.strip(" ").lower(), hour + dt.timedelta(hours=ahead)][reading_id] = pm25
    got = {(r.station, r.hour_end): (r.readings, r.mean_pm25) for r in stations.current_rolling_means(spark, table).collect()}
    assert got == {key: (len(found), pytest.approx(sum(found.values()) / len(found))) for key, found in want.items()}


def test_tables_are_empty_before_the_first_batch(spark, tmp_path):
    assert stations.station_status(spark, str(tmp_path / "none")).count() == 0
    assert stations.current_rolling_means(spark, str(tmp_path / "none")).count() == 0


def test_the_24_means_of_an_hour_are_neither_sorted_nor_moved(spark):
    sums = spark.createDataFrame([("a", START, 1, 2.0), ("a", START, 1, 4.0), ("a", START + dt.timedelta(hours=30), 1, 7.0)], stations.HOURS)
    means = stations.rolling_means(sums)
    plan = means._jdf.queryExecution().executedPlan().toString()
    after_copying = plan[: plan.index("Generate explode")]
    assert "Exchange" not in after_copying and "Sort" not in after_copying and "Aggregate" not in after_copying
    assert {(r.readings, r.mean_pm25) for r in means.collect()} == {(2, 3.0), (1, 7.0)} and means.count() == 48
