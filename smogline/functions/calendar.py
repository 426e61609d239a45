"""Calendar fields of a wall-clock timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ["year", "month", "day", "hour", "dayofweek", "is_weekend"]


def calendar_columns(ts: Column) -> dict[str, Column]:
    """year, month, day, hour, dayofweek (Monday 0 .. Sunday 6) and is_weekend (0 for NULL)."""
    dow = F.weekday(ts)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "dayofweek": dow,
        "is_weekend": F.when(dow.isin(5, 6), 1).otherwise(0),
    }
