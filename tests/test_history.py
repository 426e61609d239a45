"""The dashboard kept day by day against full runs over the readings that had arrived."""

import json

import pytest
from pyspark.sql import functions as F

from smogline.operators import reports
from smogline.plans.history import update_dashboard
from smogline.plans.readings import calendar_of


def _full(readings):
    return reports.dashboard(reports.with_labels(calendar_of(readings)), 0.0).first().asDict(recursive=True)


def _near(value):
    """The same document with numbers compared by a tolerance."""
    if isinstance(value, dict):
        return {k: _near(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_near(v) for v in value]
    return pytest.approx(value) if isinstance(value, float) else value


def test_days_taken_in_one_after_another_equal_full_runs(spark, odd, tmp_path):
    readings = spark.read.parquet(f"{odd}/air_readings.parquet").cache()
    folder = str(tmp_path / "dashboard")
    noon = F.lit("2023-08-15 12:00:00").cast("timestamp_ntz")
    early = readings.where(F.col("ingested_at") < noon)
    first = update_dashboard(early, folder).collect()
    # Readings that have been taken in may be gone; only the day that was cut in half is read again.
    rest = readings.where(F.to_date("ingested_at") >= F.to_date(noon))
    rows = {r.day: r for r in update_dashboard(rest, folder).collect()}
    assert len(rows) == readings.select(F.to_date("ingested_at")).distinct().count()
    assert all(rows[r.day] == r for r in first[:-1]) and rows[first[-1].day].total_samples > first[-1].total_samples

    for day in (max(rows), sorted(rows)[100]):
        want, row = _full(readings.where(F.to_date("ingested_at") <= day)), rows[day].asDict()
        assert row["risk_distribution"] == _near(want["risk_distribution"]) and row["aqi_distribution"] == _near(want["aqi_distribution"])
        assert {k: row[k] for k in want["summary"] if k != "model_accuracy"} == _near({k: v for k, v in want["summary"].items() if k != "model_accuracy"})
    document = json.loads(spark.read.text(f"{folder}/dashboard.json").first()[0])
    full = _full(readings)
    assert document["summary"] == _near(full["summary"]) and document["location_stats"] == _near(full["location_stats"])
    assert [m for m in document["monthly_trends"]] == _near(full["monthly_trends"])
    again = {r.day: r for r in update_dashboard(rest, folder).collect()}
    assert {d: r.total_samples for d, r in again.items()} == {d: r.total_samples for d, r in rows.items()}
