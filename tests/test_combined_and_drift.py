"""Both sources as one table, and distances between samples, against plain Python."""

import bisect
import datetime as dt
import math
import random

import pytest

from smogline.config import FEATURES
from smogline.operators.drift import sample_distances
from smogline.plans import queries as q
from smogline.plans.combined import OBSERVATION, combine_readings
from smogline.plans.ingest import parsed_uploads
from smogline.sources.sensor_csv import LANDING_FOLDER, readings_with_file_timestamp


def _distance(sent, known):
    if not sent or not known:
        return None
    sent, known = sorted(sent), sorted(known)
    share = lambda values, x: bisect.bisect_right(values, x) / len(values)
    return max(abs(share(sent, x) - share(known, x)) for x in {*sent, *known})


def test_distances_of_samples(spark, tmp_path):
    draw = random.Random(5)
    known = [("a", float(draw.randrange(40))) for _ in range(900)] + [("b", 2.0), ("b", 3.0)]
    sent = [(k % 3, "a", draw.choice([7.0, draw.randrange(60) / 2])) for k in range(300)]
    sent += [(0, "b", 1.0), (0, "b", 2.0), (1, "b", 2.0), (1, "b", 3.0), (2, "b", -999.0), (0, "c", 1.0)]
    samples = spark.createDataFrame(sent, "month int, feature string, value double")
    rows = sample_distances(samples, spark.createDataFrame(known, "feature string, value double"), ["month"], str(tmp_path)).collect()
    got = {(r.month, r.feature): (r.sent, r.distance) for r in rows}
    assert got.keys() == {(m, f) for m, f, _ in sent}
    for (month, feature), (n, distance) in got.items():
        values = [v for m, f, v in sent if (m, f) == (month, feature)]
        want = _distance(values, [v for f, v in known if f == feature])
        assert n == len(values) and distance == (want if want is None else pytest.approx(want))
    assert got[0, "b"] == (2, 0.5) and got[1, "b"] == (2, 0.0) and got[2, "b"] == (1, 1.0)


def test_request_feature_drift(spark, odd):
    readings = {r.reading_id: r for r in spark.read.parquet(f"{odd}/air_readings.parquet").collect()}.values()
    months = {}
    for r in q._parsed(spark, odd).where("error is null").collect():
        months.setdefault((r.received_at.year, r.received_at.month), []).append(r)
    rows = q.request_feature_drift(spark, odd).collect()
    assert len(rows) == 8 * len(months)
    for row in rows:
        f = row.feature
        sent = [r[f] for r in months[row.year, row.month] if r[f"{f}_present"]]
        want = _distance(sent, [r[f] for r in readings if r[f] is not None and not math.isnan(r[f])])
        assert row.sent == len(sent)
        assert row.distance == (want if want is None else pytest.approx(want))


def test_records_of_both_sources_are_one_observation(spark, tmp_path):
    noon = dt.datetime(2024, 3, 1, 12)
    reading = lambda place, at, *values: (place, at, *values, *[None] * (8 - len(values)))
    feed = [reading(" Oslo ", noon, 5.0), reading("oslo", noon, 5.0, math.nan), reading("", noon, 1.0), reading("oslo", noon), reading(None, None, -999.0)]
    feed = spark.createDataFrame(feed, f"location string, observed_at timestamp_ntz, {', '.join(f'{f} double' for f in FEATURES)}")
    texts = [
        "location,datetime,pm25\nOSLO,2024-03-01 12:00:00,5\nOSLO,2024-03-01 12:00:00,5.0\nOSLO,2024-03-01 12:00:00,6\nOSLO,2024-03-01 12:00:00,\n",
        "date,time,pm25,location\n2024-03-01,12:00:00,6,oslo\n",
    ]
    schema = "file_id long, folder string, file_name string, landed_at timestamp_ntz, content string"
    files = spark.createDataFrame([(k, LANDING_FOLDER, f"{k}.csv", noon, text) for k, text in enumerate(texts)], schema)
    rows = combine_readings(feed, parsed_uploads(files), str(tmp_path)).collect()
    got = {(r.station, r.observed_at, r.pm25): (r.in_feed, r.in_uploads) for r in rows}
    assert len(rows) == len(got)
    assert got == {("oslo", noon, 5.0): (True, True), ("oslo", noon, 6.0): (False, True), (None, noon, 1.0): (True, False), (None, None, -999.0): (True, False)}
    counts = {(r.in_feed, r.in_uploads): r.observations for r in spark.read.parquet(f"{tmp_path}/sources").collect()}
    assert counts == {(True, True): 1, (False, True): 1, (True, False): 2}


def test_combined_readings_hold_every_record_once(spark, odd):
    value = lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v
    place = lambda text: (text or "").strip(" ").lower() or None
    want = {}
    for r in spark.read.parquet(f"{odd}/air_readings.parquet").collect():
        want.setdefault((place(r.location), r.observed_at, *[value(r[f]) for f in FEATURES]), set()).add("feed")
    for r in readings_with_file_timestamp(parsed_uploads(spark.read.parquet(f"{odd}/sensor_files.parquet"))).collect():
        want.setdefault((place(r.location), r.timestamp, *[value(r[f]) for f in FEATURES]), set()).add("uploads")
    want = {k: v for k, v in want.items() if any(x is not None for x in k[2:])}
    rows = q.combine_feed_and_uploads(spark, odd).collect()
    assert len(rows) == len(want)
    assert {tuple(r[c] for c in OBSERVATION): {n for n, held in (("feed", r.in_feed), ("uploads", r.in_uploads)) if held} for r in rows} == want
