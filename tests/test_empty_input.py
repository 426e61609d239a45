import pytest

from smogline.plans import queries as q


@pytest.fixture(scope="module")
def empty_dir(spark, sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ["air_readings", "score_requests", "advice_messages", "sensor_files"]:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        keep = df if name == "advice_messages" else df.limit(0)
        keep.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "name",
    ["risk_counts", "risk_distribution", "aqi_distribution", "monthly_trends", "location_stats", "daily_station_summary"],
)
def test_grouped_reports_are_empty(spark, empty_dir, name):
    assert getattr(q, name)(spark, empty_dir).count() == 0


def test_global_reports_have_null_statistics(spark, empty_dir):
    stats = q.aqi_stats(spark, empty_dir).first()
    assert stats["value_count"] == 0 and stats["mean_aqi"] is None
    head = q.summary(spark, empty_dir).first()
    assert head["total_samples"] == 0 and head["avg_pm25"] is None
    acc = q.accuracy(spark, empty_dir).first()
    assert acc["n_rows"] == 0 and acc["accuracy"] is None
    assert sum(r["count"] for r in q.confusion_matrix(spark, empty_dir).collect()) == 0
    assert len(q.classification_report(spark, empty_dir).collect()) == 5
    doc = q.dashboard(spark, empty_dir).first()
    assert doc["monthly_trends"] == [] and doc["risk_distribution"] == {} and doc["summary"]["total_samples"] == 0


@pytest.mark.parametrize("name", ["data_profile", "impute_median_query", "preprocess_readings"])
def test_cleaning_jobs_fail_on_empty_input(spark, empty_dir, name):
    with pytest.raises(Exception):
        getattr(q, name)(spark, empty_dir).collect()


def test_scoring_and_uploads_on_empty_tables(spark, empty_dir):
    assert q.score_requests_batch(spark, empty_dir).count() == 0
    assert q.csv_scan(spark, empty_dir).count() == 0
    assert q.file_load_report(spark, empty_dir).count() == 0
