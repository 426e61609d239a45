"""One name per station, however its code was typed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def station_key(location: Column) -> Column:
    """Location in lower case without surrounding spaces; NULL stays NULL and empty text stays empty."""
    return F.lower(F.trim(location))
