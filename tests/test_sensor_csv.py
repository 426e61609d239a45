import csv
import io

from smogline.sources import sensor_csv

# Uploaded files made up for the test; some are deliberately malformed.
FILES = {
    1: "﻿PM2.5,station,Location,Datetime\r\n1.5,a,\"Harbor Rd, Gate 2\",2024-01-06 13:45:00\r\n,b,,08/30/2023 00:36\r\n",
    2: 'no2 ,pm10,location\n3,4,"say ""hi"""\n\n5,,x',
    3: "",
    4: "pm25,location\n1,a,extra\n",
    5: 'pm25,location\n1,a\n2,"open',
    6: "pm25,datetime\n",
    7: "pm25,date,time\nNaN,2024-02-30,10:00:00\n-999,2024-01-08,07:30:00\n",
}


def _files(spark):
    rows = [(k, "landing", f"f{k}.csv", v) for k, v in FILES.items()] + [(8, "landing/archive", "f8.csv", "pm25\n1\n"), (9, "landing", "f9.json", "pm25\n1\n")]
    return spark.createDataFrame(rows, "file_id bigint, folder string, file_name string, content string")


def _expected_fields(text):
    lines = [line for line in text.lstrip("﻿").replace("\r\n", "\n").split("\n") if line.strip()]
    return list(csv.reader(io.StringIO("\n".join(lines))))


def test_load_report(spark):
    parsed = sensor_csv.parse_files(sensor_csv.landed_csv(_files(spark)))
    report = {r["file_id"]: r for r in sensor_csv.load_report(parsed).collect()}
    assert set(report) == set(FILES)
    assert {k for k, r in report.items() if not r["loaded"]} == {3, 4, 5}
    assert report[6]["loaded"] and report[6]["row_count"] == 0 and report[6]["column_count"] == 2
    assert report[2]["row_count"] == 2 and report[2]["column_count"] == 3


def test_fields_match_python_csv(spark):
    parsed = sensor_csv.parse_files(sensor_csv.landed_csv(_files(spark))).where("readable").collect()
    for r in parsed:
        expected = _expected_fields(FILES[r["file_id"]])
        assert r["header_raw"] == expected[0]
        assert [list(x) for x in r["rows"]] == expected[1:]


def test_scan_by_name_and_timestamps(spark):
    parsed = sensor_csv.parse_files(sensor_csv.landed_csv(_files(spark)))
    rows = {(r["file_id"], r["line_number"]): r for r in sensor_csv.readings_with_timestamp(parsed).collect()}
    assert rows[(1, 1)]["pm25"] == 1.5 and rows[(1, 1)]["location"] == "Harbor Rd, Gate 2"
    assert rows[(1, 1)]["timestamp"].isoformat() == "2024-01-06T13:45:00"
    assert rows[(1, 2)]["pm25"] is None and rows[(1, 2)]["location"] is None
    assert rows[(1, 2)]["timestamp"].isoformat() == "2023-08-30T00:36:00"
    assert rows[(2, 1)]["no2"] == 3.0 and rows[(2, 1)]["location"] == 'say "hi"'
    assert rows[(2, 2)]["pm10"] is None
    # datetime exists in the union, so files without it get no timestamp
    assert rows[(7, 2)]["timestamp"] is None and rows[(7, 1)]["pm25"] is None and rows[(7, 2)]["pm25"] == -999.0
    profile = {r["column_name"]: r for r in sensor_csv.date_time_profile(parsed).collect()}
    assert profile["date"]["bad_count"] == 1 and not profile["date"]["parsed"]
    assert profile["time"]["value_count"] == 2 and not profile["time"]["parsed"]
    assert profile["datetime"]["parsed"]


def test_header_only_date_column_is_listed(spark):
    rows = [(1, "landing", "a.csv", "pm25,date\n"), (2, "landing", "b.csv", "pm25,datetime\n1,2024-01-01\n")]
    files = spark.createDataFrame(rows, "file_id bigint, folder string, file_name string, content string")
    parsed = sensor_csv.parse_files(sensor_csv.landed_csv(files))
    profile = {r["column_name"]: r for r in sensor_csv.date_time_profile(parsed).collect()}
    assert profile["date"]["value_count"] == 0 and profile["date"]["parsed"]
    assert profile["datetime"]["value_count"] == 1 and profile["datetime"]["bad_count"] == 0


def test_ingest_falls_back_to_synthetic_rows(spark, tmp_path):
    from smogline.plans.ingest import ingest

    # Made-up uploads of which none yields a data line.
    rows = [(1, "landing", "a.csv", ""), (2, "landing", "b.csv", "pm25,location\n"), (3, "landing/archive", "c.csv", "pm25\n1\n")]
    files = spark.createDataFrame(rows, "file_id bigint, folder string, file_name string, content string")
    table, source = ingest(spark, files, str(tmp_path / "run"))
    assert source == "synthetic" and table.count() == 1000
    assert table.where("pm25 IS NULL OR humidity IS NULL").count() == 0


def test_full_run_backfills_absent_features_only_when_asked(spark, tmp_path):
    import pytest

    from smogline.plans.full_run import run

    # Made-up uploads that never carry no2 or humidity.
    lines = "\n".join(f"{(i % 60) + 0.5},{i % 40},st-{i % 3}" for i in range(400))
    files = spark.createDataFrame(
        [(1, "landing", "a.csv", "pm25,so2,location\n" + lines)], "file_id bigint, folder string, file_name string, content string"
    )
    with pytest.raises(ValueError):
        run(spark, files, str(tmp_path / "strict"))
    row = run(spark, files, str(tmp_path / "filled"), backfill=True).first()
    assert row["source"] == "files" and row["n_rows"] == 400 and row["test_accuracy"] >= 0.9


def test_repeated_canonical_header_takes_first_filled_field(spark):
    # Made-up upload whose header spells pm25 twice.
    rows = [(1, "landing", "a.csv", "PM2.5,pm2_5,location\n,7.5,x\n3,4,y\n")]
    files = spark.createDataFrame(rows, "file_id bigint, folder string, file_name string, content string")
    parsed = sensor_csv.parse_files(sensor_csv.landed_csv(files))
    got = {r["line_number"]: r["pm25"] for r in sensor_csv.scan(parsed).collect()}
    assert got == {1: 7.5, 2: 3.0}


def test_private_use_characters_come_back_unchanged(spark):
    """Made up for the test: the mark for quoted line feeds stands in the file itself."""
    text = 'pm25,"loc\n1"\n1,"a\nb1"\n2,0\n'
    files = spark.createDataFrame([(1, "landing", "f.csv", text)], "file_id long, folder string, file_name string, content string")
    row = sensor_csv.parse_files(files).first()
    assert row.header_raw == ["pm25", "loc\n1"] and row.rows == [["1", "a\nb1"], ["2", "0"]]
