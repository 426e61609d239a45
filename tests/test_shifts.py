"""Periods of shifted sensors: planted shifts, steady series, and a search over all cuts."""

import datetime as dt
import itertools

import numpy as np
import pytest

from smogline.operators.shifts import cut_periods, sensor_shifts

SCHEMA = (
    "reading_id long, location string, observed_at timestamp_ntz, ingested_at timestamp_ntz, "
    "pm25 double, pm10 double, no2 double, so2 double, co double, o3 double, temperature double, humidity double"
)


def _cost(values, cuts):
    price = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(len(values))
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip(cuts, cuts[1:]))


@pytest.mark.parametrize("seed", range(6))
def test_cuts_cost_least_of_all(seed):
    draw = np.random.default_rng(seed)
    values = np.concatenate([draw.normal(level, 0.3, 11) for level in draw.choice([0.0, 0.5, 1.5], 3)])
    n = len(values)
    every = [[0, *inner, n] for k in range(4) for inner in itertools.combinations(range(7, n - 6), k)]
    every = [cuts for cuts in every if min(np.diff(cuts)) >= 7]
    assert cut_periods(values) == min(every, key=lambda cuts: (round(_cost(values, cuts), 9), len(cuts), cuts))


def test_equal_values_stay_one_period():
    assert cut_periods(np.full(50, 0.1)) == [0, 50]
    assert cut_periods(np.array([0.0] * 6 + [9.0] * 7)) == [0, 13]


def test_planted_shifts_are_found(spark):
    """Made up for the test: one of nine stations reads twice as high for 30 days."""
    draw = np.random.default_rng(1)
    rows = []
    for day in range(90):
        season = 20 + 10 * np.sin(day / 9)
        for station in range(9):
            factor = 2.0 if station == 4 and 40 <= day < 70 else 1.0
            for hour in range(3):
                at = dt.datetime(2023, 1, 1, hour) + dt.timedelta(days=day)
                rows.append((len(rows), f" ST-{station}", at, at, float(season * factor * draw.uniform(0.95, 1.05)), *[1.0] * 7))
    rows += rows[:50] + [(10**6, "st-4", dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 3), -999.0, *[1.0] * 7)]
    found = {}
    for r in sensor_shifts(spark.createDataFrame(rows, SCHEMA)).collect():
        found.setdefault(r.station, []).append((r.first_day, r.last_day, r.days, round(r.ratio, 1), r.is_usual))
    start = dt.date(2023, 1, 1)
    day = lambda k: start + dt.timedelta(days=k)
    assert sorted(found.pop("st-4")) == [(day(0), day(39), 40, 1.0, True), (day(40), day(69), 30, 2.0, False), (day(70), day(89), 20, 1.0, False)]
    assert all(periods == [(day(0), day(89), 90, 1.0, True)] for periods in found.values()) and len(found) == 8
