"""Hourly series against plain interpolation on the stored tables."""

import collections
import datetime as dt
import math

from smogline.config import FEATURES
from smogline.operators.series import hourly_series

HOUR = dt.timedelta(hours=1)


def _plain(readings):
    kept = {}
    for r in readings:
        values = [None if r[f] is None or math.isnan(r[f]) else r[f] for f in FEATURES]
        lowest = [-273.15 if f == "temperature" else 0.0 for f in FEATURES]
        impossible = any(v is not None and (v < low or v == math.inf) for v, low in zip(values, lowest))
        if r.location is None or r.observed_at is None or impossible or all(v is None for v in values):
            continue
        if dt.datetime(1971, 1, 1) <= r.observed_at <= r.ingested_at:
            kept[r.reading_id] = (r.location.strip(" ").lower(), r.observed_at.replace(minute=0, second=0, microsecond=0), values)
    hours = collections.defaultdict(lambda: collections.defaultdict(list))
    for station, hour, values in kept.values():
        hours[station][hour].append(values)
    for station, found in hours.items():
        first, last = min(found), max(found)
        grid = [first + HOUR * k for k in range(int((last - first) / HOUR) + 1)]
        columns = []
        for k in range(len(FEATURES)):
            known = {h: [v[k] for v in rows if v[k] is not None] for h, rows in found.items()}
            known = {h: sum(v) / len(v) for h, v in known.items() if v}
            filled, marks = dict(known), sorted(known)
            for a, b in zip(marks, marks[1:]):
                steps = int((b - a) / HOUR)
                for s in range(1, steps if steps <= 6 else 0):
                    filled[a + HOUR * s] = known[a] + (known[b] - known[a]) * s / steps
            columns.append(filled)
        for hour in grid:
            yield (station, hour), [len(found.get(hour, [])), *[c.get(hour) for c in columns]]


def test_series_equals_plain_interpolation(spark, odd):
    readings = spark.read.parquet(f"{odd}/air_readings.parquet").where("reading_id % 3 = 0 and location rlike '[0-4]$|^ *$'")
    want = dict(_plain(readings.collect()))
    rows = hourly_series(readings.repartition(3)).collect()
    assert len(rows) == len(want)
    for r in rows:
        for got, value in zip([r.readings, *[r[f] for f in FEATURES]], want[r.station, r.hour], strict=True):
            assert got == value or math.isclose(got, value, rel_tol=1e-9)


def test_empty_hours_are_neither_sorted_nor_moved(spark, odd):
    plan = hourly_series(spark.read.parquet(f"{odd}/air_readings.parquet"))._jdf.queryExecution().executedPlan().toString()
    after_filling = plan[: plan.index("Generate explode")]
    assert "Sort" not in after_filling and "Exchange" not in after_filling and "Window" not in after_filling
