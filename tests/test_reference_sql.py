import math

import duckdb
import pytest

from smogline.plans import queries as q

QUERIES = {
    "parse_requests": q.parse_requests,
    "apply_defaults": q.apply_defaults,
    "requests_by_channel": q.requests_by_channel,
    "risk_level": q.risk_level_query,
    "aqi": q.aqi_query,
    "aqi_category": q.aqi_category_query,
    "calendar_features": q.calendar_features,
    "label_encode": q.label_encode,
    "monthly_trends": q.monthly_trends,
    "location_stats": q.location_stats,
    "station_stats": q.station_stats,
    "daily_station_summary": q.daily_station_summary,
    "high_risk_days": q.high_risk_days,
    "late_arrivals": q.late_arrivals,
    "summary": q.summary,
    "risk_counts": q.risk_counts,
    "risk_distribution": q.risk_distribution,
    "aqi_distribution": q.aqi_distribution,
    "aqi_stats": q.aqi_stats,
    "accuracy": q.accuracy,
    "confusion_matrix": q.confusion_matrix,
    "classification_report": q.classification_report,
    "data_profile": q.data_profile,
    "median_fill_report": q.median_fill_report,
    "impute_median": q.impute_median_query,
    "class_weights": q.class_weights,
    "dedupe_readings": q.dedupe_readings,
    "preprocess_readings": q.preprocess_readings,
    "label_readings": q.label_readings,
    "preview": q.preview,
}


def _norm(row, columns):
    """The row with NaN as text and means, whose last digits depend on the order of summation, to 10 digits."""

    def value(name, v):
        if not isinstance(v, float):
            return v
        return "NaN" if math.isnan(v) else float(f"{v:.10g}") if name.startswith(("avg_", "mean_")) else v

    return tuple(map(value, columns, row))


def _rows(df):
    return [_norm(r, df.columns) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ["air_readings", "sensor_files", "score_requests", "advice_messages"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_dashboard_parts_equal_their_queries(spark, folder):
    doc = q.dashboard(spark, folder).first()
    for part in ("monthly_trends", "location_stats"):
        assert [_norm(r, r.__fields__) for r in doc[part]] == _rows(getattr(q, part)(spark, folder))
    assert doc["risk_distribution"] == {r["risk_level"]: r["percent"] for r in q.risk_distribution(spark, folder).collect()}
    assert doc["aqi_distribution"] == {r["aqi_category"]: r["percent"] for r in q.aqi_distribution(spark, folder).collect()}
    assert _norm(doc["summary"], doc["summary"].__fields__) == _rows(q.summary(spark, folder))[0]


DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "BOOLEAN": "boolean",
              "TIMESTAMP": "timestamp_ntz", "DATE": "date"}
