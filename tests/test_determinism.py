"""Results do not change with the number of shuffle partitions, but for the last digits of means."""

import pytest

from smogline.plans import queries as q

QUERIES = [
    q.monthly_trends,
    q.location_stats,
    q.station_stats,
    q.summary,
    q.aqi_stats,
    q.risk_distribution,
    q.median_fill_report,
    q.stratified_split,
    q.classification_report,
    q.dashboard,
]


def _rounded(value):
    """The value with every float cut to 10 significant digits."""
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return {k: _rounded(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_rounded(v) for v in value]
    return value


@pytest.mark.parametrize("query", QUERIES, ids=lambda f: f.__name__)
def test_same_result_for_any_partitioning(spark, sf001, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(str(_rounded(r.asDict(recursive=True))) for r in query(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
