"""Periods in which a station reads lastingly higher or lower than it usually does."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions.numbers import nan_to_null
from smogline.functions.stations import station_key
from smogline.operators.validation import reading_problems

SHORTEST = 7
PERIODS = "station string, first_day date, last_day date, days int, ratio double, is_usual boolean"


def daily_offsets(readings: DataFrame) -> DataFrame:
    """Per station and day, the logarithm of its median pm25 less the median of all stations' logarithms that day.

    Weather and season move all stations alike and so drop out. Valid readings with
    a location, a time and a pm25 above 0 count, each reading_id once.
    """
    pm25 = nan_to_null(F.col("pm25"))
    valid = readings.where((F.size(reading_problems()) == 0) & F.col("location").isNotNull() & F.col("observed_at").isNotNull() & (pm25 > 0))
    rows = valid.dropDuplicates(["reading_id"]).select(station_key(F.col("location")).alias("station"), F.to_date("observed_at").alias("day"), pm25.alias("pm25"))
    levels = rows.groupBy("station", "day").agg(F.ln(F.median("pm25")).alias("level"))
    usual = levels.groupBy("day").agg(F.median("level").alias("usual"))
    return levels.join(usual, "day").select("station", "day", (F.col("level") - F.col("usual")).alias("offset"))


def cut_periods(offsets: np.ndarray) -> list[int]:
    """Starts of the periods, and the end, that explain a series at the least total cost.

    A period costs the squared differences from its mean and a fixed price, which
    grows with the noise between neighbouring values. Of equal costs, the fewest periods
    win, then the earliest cuts.
    """
    n = len(offsets)
    if n < 2 * SHORTEST:
        return [0, n]
    values = offsets - offsets.mean()
    price = 1.5 * np.mean(np.diff(values) ** 2) * np.log(n)
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values, values**2))
    equal = 1e-9 * (squares[-1] + price) + 1e-15
    cost, periods, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0.0
    # Backwards, so that the earliest cut is chosen first.
    for start in range(n - SHORTEST, -1, -1):
        ends = np.arange(start + SHORTEST, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(spread, 0.0) + price + cost[ends]
        best = ends[total <= total.min() + equal]
        cut[start] = best[np.argmin(periods[best])]
        cost[start] = total[cut[start] - start - SHORTEST]
        periods[start] = periods[cut[start]] + 1
    found = [0]
    while found[-1] < n:
        found.append(int(cut[found[-1]]))
    return found


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    offsets = days["offset"].to_numpy()
    cuts = cut_periods(offsets)
    spans = list(zip(cuts, cuts[1:]))
    lengths = [stop - start for start, stop in spans]
    usual = lengths.index(max(lengths))
    return pd.DataFrame(
        {
            "station": days["station"][0],
            "first_day": [days["day"][start] for start, _ in spans],
            "last_day": [days["day"][stop - 1] for _, stop in spans],
            "days": lengths,
            "ratio": [float(np.exp(offsets[start:stop].mean())) for start, stop in spans],
            "is_usual": [k == usual for k in range(len(spans))],
        }
    )


def sensor_shifts(readings: DataFrame) -> DataFrame:
    """Periods of each station's pm25 level against all stations; one period if nothing shifted.

    A group holds one row per day of a station, so it stays small however many readings there are.
    """
    return daily_offsets(readings).groupBy("station").applyInPandas(_periods, PERIODS)
