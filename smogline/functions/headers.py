"""Canonical names for raw CSV header fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters mapped in one pass: both micro signs become 'u'; space, '-', '/' and '.'
# become '_'; '(' and ')' are deleted (they have no replacement character).
_FROM = "µμ -/.()"
_TO = "uu____"

# Whole names that carry a unit suffix, mapped to the bare feature name.
UNIT_SUFFIXED = {"pm25_ug_m3": "pm25", "pm10_ug_m3": "pm10"}


def canonical_header(raw: Column) -> Column:
    """Lower-case and trim, map separators, unify PM2.5 spellings, drop unit suffixes."""
    name = F.translate(F.lower(F.trim(raw)), _FROM, _TO)
    name = F.replace(F.replace(name, F.lit("pm2_5"), F.lit("pm25")), F.lit("pm_25"), F.lit("pm25"))
    expr = name
    for suffixed, bare in UNIT_SUFFIXED.items():
        expr = F.when(name == suffixed, F.lit(bare)).otherwise(expr)
    return expr
