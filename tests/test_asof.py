"""Last measured values against a plain search; scored requests against the stored tables."""

import bisect
import datetime as dt
import math
import random

from smogline.config import FEATURES, REQUEST_DEFAULTS
from smogline.operators.asof import last_measured
from smogline.plans import queries

START = dt.datetime(2023, 5, 1)


def test_last_measured_equals_a_plain_search(spark):
    draw = random.Random(3)
    time = lambda: START + dt.timedelta(minutes=30 * draw.randrange(200))
    value = lambda: draw.choice([None, round(draw.random(), 3)])
    readings = [(k, draw.choice(["a", "a", "a", "b", "", None]), draw.choice([time(), time(), None]), value(), value()) for k in range(400)]
    asked = [(k, draw.choice(["a", "a", "b", "", "c", None]), time()) for k in range(300)] + [(300, "a", None), (301, "a", START - dt.timedelta(days=9))]

    def search(station, at, column):
        found = [(r[2], r[0], r[column]) for r in readings if None not in (at, r[2], r[column], station) and r[1] == station and r[2] <= at]
        return max(found)[2] if found else None

    feed = spark.createDataFrame(readings, "reading_id long, station string, observed_at timestamp_ntz, x double, y double")
    rows = last_measured(spark.createDataFrame(asked, "k long, station string, asked_at timestamp_ntz"), feed, ["x", "y"]).collect()
    assert {r.k: (r.last_x, r.last_y) for r in rows} == {k: (search(s, t, 3), search(s, t, 4)) for k, s, t in asked}
    assert len(rows) == len(asked)


def test_requests_take_absent_inputs_from_their_station(spark, odd):
    known = {}
    for r in spark.read.parquet(f"{odd}/air_readings.parquet").where("location is not null and observed_at is not null").collect():
        for f in FEATURES:
            if r[f] is not None and not math.isnan(r[f]):
                known.setdefault((r.location.strip(" ").lower(), f), []).append((r.observed_at, r.reading_id, r[f]))
    for values in known.values():
        values.sort()
    parsed = {r.request_id: r for r in queries._parsed(spark, odd).where("error is null").collect()}
    rows = queries.score_requests_from_feed(spark, odd).collect()
    assert len(rows) == len(parsed)
    taken = 0
    for row in rows:
        request, want, names = parsed[row.request_id], [], []
        for f in FEATURES:
            station = request.location.strip(" ").lower() if request.location_present and request.location is not None else None
            values = known.get((station, f), [])
            place = bisect.bisect_right(values, (request.received_at, math.inf))
            if request[f"{f}_present"]:
                want.append(request[f])
            elif place:
                want.append(values[place - 1][2])
                names.append(f)
            else:
                want.append(REQUEST_DEFAULTS[f])
        assert ([row[f] for f in FEATURES], row.from_station) == (want, names)
        taken += len(names)
    assert taken > 100
