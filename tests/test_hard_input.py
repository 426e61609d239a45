"""Input that is valid but unusual. All rows here are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from smogline.operators import reports
from smogline.operators.advice import with_advice
from smogline.plans.export import without_infinities
from smogline.sources import requests, sensor_csv
from smogline.sources.tables import table_state
from smogline.streaming.jobs import table_stream


def _files(spark, *contents):
    rows = [(i, "landing", f"{i}.csv", c) for i, c in enumerate(contents)]
    return sensor_csv.parse_files(spark.createDataFrame(rows, "file_id long, folder string, file_name string, content string"))


def test_long_and_broken_quoted_fields(spark):
    parsed = _files(spark, 'location,pm25\n"' + "x" * 500_000 + '",1\n', 'location,pm25\n"north\nside",2\n', " \t\r\n\n", 'location,pm25\n"open,3\n')
    report = {r.file_id: (r.loaded, r.row_count) for r in sensor_csv.load_report(parsed).collect()}
    assert report == {0: (True, 1), 1: (True, 1), 2: (False, 0), 3: (False, 0)}
    rows = {r.file_id: r for r in sensor_csv.scan(parsed).collect()}
    assert len(rows[0].location) == 500_000 and rows[1].location == "north\nside" and rows[1].pm25 == 2.0


def test_any_header_can_be_stacked(spark):
    parsed = _files(spark, "Line Number,file_id,a`b,pm25\n7,8,9,10\n")
    rows = sensor_csv.raw_rows(parsed, sensor_csv.column_names(parsed)).collect()
    assert len(rows) == 1 and sorted(map(str, rows[0])) == ["0", "1", "10", "7", "8", "9"]


@pytest.mark.parametrize(
    ("payload", "pm25"),
    [
        ('{"pm25": 5}', 5.0),
        (' {"pm25": 5}\n', 5.0),
        ('{"pm25": 5, "pm25": 9}', 9.0),
        ('{"pm25": 5} {"pm25": 9}', None),
        ('{"pm25": 5}}', None),
        ('{"pm25": 5}, {"pm25": 9}', None),
        ('{"pm25": 5}, "end", {"pm25": 9}', None),
    ],
)
def test_one_json_object_per_request(spark, payload, pm25):
    parsed = requests.parse_payloads(spark.createDataFrame([(1, payload)], "request_id long, payload string")).first()
    assert (parsed.is_object, parsed.pm25) == (pm25 is not None, pm25)


def test_means_of_extreme_readings(spark):
    rows = [("a", 1.0), ("a", math.inf), ("b", 1e-10), ("b", 3e-10), ("c", 1e30)]
    means = reports.location_stats(spark.createDataFrame(rows, "location string, pm25 double"))
    means = {r.location: r.avg_pm25 for r in means.collect()}
    assert means["a"] == math.inf and means["b"] == pytest.approx(2e-10) and means["c"] == 1e30


def test_tier_without_messages_has_empty_lists(spark):
    messages = spark.createDataFrame([(3, "general", 1, "Stay inside")], "tier int, audience string, position int, message string")
    row = with_advice(spark.createDataFrame([("Low", 10.0)], "risk string, index double"), messages, "risk", "index").first()
    assert (row.general, row.sensitive_groups, row.actions) == ([], [], [])


def test_profile_of_nothing_is_an_error(spark):
    with pytest.raises(ValueError):
        reports.data_profile(spark.createDataFrame([], "a int"))


def test_table_state_follows_the_files(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(3).write.parquet(path)
    before = table_state(spark, path)
    assert before == table_state(spark, path)
    spark.range(4).write.mode("overwrite").parquet(path)
    assert before != table_state(spark, path)


def test_stream_leaves_other_tables_alone(spark, tmp_path):
    for name, n in (("readings", 3), ("readings_backup", 5)):
        spark.range(n).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    stream = table_stream(spark, str(tmp_path), "readings", spark.range(1).schema)
    out = str(tmp_path / "out")
    stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start(out).awaitTermination()
    assert spark.read.parquet(out).agg(F.count("*")).first()[0] == 3


def test_exported_numbers_are_finite(spark):
    body = '{"location":"Infinity","avg_pm25":"Infinity","pm25":"-Infinity","max_pm25":1.5}'
    row = spark.createDataFrame([(body,)], "body string").select(without_infinities(F.col("body"))).first()
    assert row[0] == '{"location":"Infinity","avg_pm25":null,"pm25":null,"max_pm25":1.5}'
