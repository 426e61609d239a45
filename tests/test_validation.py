import math

from smogline.config import FEATURES
from smogline.operators.validation import validate
from smogline.plans import queries as q


def problems(row):
    values = {f: None if row[f] is None or math.isnan(row[f]) else row[f] for f in FEATURES}
    out = [f"{f}_impossible" for f, v in values.items() if v is not None and (math.isinf(v) or v < (-273.15 if f == "temperature" else 0))]
    out += ["nothing_measured"] * all(v is None for v in values.values())
    if row.observed_at:
        out += ["clock_reset"] * (row.observed_at.year < 1971) + ["clock_ahead"] * (row.observed_at > row.ingested_at)
    return out


def test_every_reading_is_valid_or_in_quarantine(spark, odd, tmp_path):
    readings = spark.read.parquet(f"{odd}/air_readings.parquet")
    want = {r.reading_id: problems(r) for r in readings.collect()}
    rows = validate(readings, str(tmp_path)).collect()
    assert len(rows) == len(want) and {r.reading_id: r.problems for r in rows} == want
    assert all(r.is_valid == (not r.problems) for r in rows)
    valid, bad = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("valid", "quarantine"))
    assert valid.columns == readings.columns
    assert {r.reading_id for r in valid.collect()} == {k for k, v in want.items() if not v}
    assert {r.reading_id for r in bad.collect()} == {k for k, v in want.items() if v}
    counts = {r.problem: r.readings for r in spark.read.parquet(f"{tmp_path}/problems").collect()}
    assert sum(counts.values()) == sum(map(len, want.values()))


def test_infinite_values_are_impossible(spark, odd, tmp_path):
    one = spark.read.parquet(f"{odd}/air_readings.parquet").where("observed_at < ingested_at and year(observed_at) > 1971").limit(1)
    one = one.selectExpr("reading_id", "observed_at", "ingested_at", "double('-inf') pm25", "double('inf') pm10", "double('nan') no2", "-0.0D so2", "0D co", "0D o3", "-273.15D temperature", "1D humidity")
    assert validate(one, str(tmp_path)).first().problems == ["pm25_impossible", "pm10_impossible"]


def test_query_covers_all_readings(spark, odd):
    assert q.validate_readings(spark, odd).count() == spark.read.parquet(f"{odd}/air_readings.parquet").select("reading_id").distinct().count()
