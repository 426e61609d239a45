from pyspark.sql import functions as F

from smogline.operators.cleaning import with_calendar
from smogline.operators.responses import RESPONSE_COLUMNS
from smogline.plans.ingest import INGESTED_COLUMNS
from smogline.plans.scoring import score_batch
from smogline.streaming import jobs as streams

COMPARED = [c for c in RESPONSE_COLUMNS if c != "responded_at"]


def _split_into_files(spark, source, folder, name, parts):
    df = spark.read.parquet(source)
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns[:1]), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def _land(spark, part_dirs, landing, name, upto):
    import glob
    import os
    import shutil

    os.makedirs(f"{landing}/{name}.parquet", exist_ok=True)
    for i, d in enumerate(part_dirs[:upto]):
        for f in glob.glob(f"{d}/*.parquet"):
            shutil.copy(f, f"{landing}/{name}.parquet/{i:03d}.parquet")


def test_stream_predict_equals_batch_across_restart(spark, sf001, tmp_path):
    parts = _split_into_files(spark, f"{sf001}/score_requests.parquet", str(tmp_path / "parts"), "score_requests", 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    messages = spark.read.parquet(f"{sf001}/advice_messages.parquet")
    schema = spark.read.parquet(f"{sf001}/score_requests.parquet").schema
    out = tmp_path / "out"
    for upto in (2, 4):
        _land(spark, parts, str(landing), "score_requests", upto)
        stream = streams.table_stream(spark, str(landing), "score_requests", schema, max_files=1)
        q = streams.start_request_scoring(stream, messages, f"{out}/responses", f"{out}/quarantine", f"{out}/checkpoint")
        q.awaitTermination()
    streamed = spark.read.parquet(f"{out}/responses").select(*COMPARED)
    assert streamed.count() == spark.read.parquet(f"{sf001}/score_requests.parquet").count()
    batch = score_batch(spark.read.parquet(f"{sf001}/score_requests.parquet"), messages, str(tmp_path / "batch")).select(*COMPARED)
    distinct = streamed.dropDuplicates(["request_id"]).select(F.to_json(F.struct(*COMPARED)).alias("j"))
    batch = batch.select(F.to_json(F.struct(*COMPARED)).alias("j"))
    assert distinct.exceptAll(batch).count() == 0 and batch.exceptAll(distinct).count() == 0


def test_stream_readings_no_loss_or_repeat(spark, sf001, tmp_path):
    parts = _split_into_files(spark, f"{sf001}/air_readings.parquet", str(tmp_path / "parts"), "air_readings", 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = spark.read.parquet(f"{sf001}/air_readings.parquet").schema
    for upto in (1, 3):
        _land(spark, parts, str(landing), "air_readings", upto)
        stream = streams.table_stream(spark, str(landing), "air_readings", schema)
        streams.start_reading_scores(stream, str(tmp_path / "sink"), str(tmp_path / "ckpt")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "sink"))
    want = streams.scored_readings(spark.read.parquet(f"{sf001}/air_readings.parquet"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_ingest_no_file_lost_or_repeated(spark, sf001, tmp_path):
    from smogline.sources import sensor_csv

    parts = _split_into_files(spark, f"{sf001}/sensor_files.parquet", str(tmp_path / "parts"), "sensor_files", 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = spark.read.parquet(f"{sf001}/sensor_files.parquet").schema
    out = tmp_path / "out"
    for upto in (1, 3):
        _land(spark, parts, str(landing), "sensor_files", upto)
        stream = streams.table_stream(spark, str(landing), "sensor_files", schema, max_files=1)
        streams.start_file_ingest(stream, f"{out}/readings", f"{out}/report", f"{out}/checkpoint").awaitTermination()
    got = spark.read.parquet(f"{out}/readings").drop("batch_id")
    files = spark.read.parquet(f"{sf001}/sensor_files.parquet")
    want = with_calendar(sensor_csv.readings_with_file_timestamp(sensor_csv.parse_files(sensor_csv.landed_csv(files))), "timestamp")
    assert set(INGESTED_COLUMNS) == set(got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    report = spark.read.parquet(f"{out}/report")
    assert report.count() == report.select("file_id").distinct().count() == sensor_csv.landed_csv(files).count()


def test_stream_reads_a_table_stored_as_a_directory(spark, sf001, tmp_path):
    folder = tmp_path / "tables"
    spark.read.parquet(f"{sf001}/air_readings.parquet").repartition(3).write.parquet(str(folder / "air_readings.parquet"))
    schema = spark.read.parquet(f"{sf001}/air_readings.parquet").schema
    stream = streams.table_stream(spark, str(folder), "air_readings", schema)
    streams.start_reading_scores(stream, str(tmp_path / "sink"), str(tmp_path / "ckpt")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "sink")).count() == spark.read.parquet(f"{sf001}/air_readings.parquet").count()


def test_responses_are_not_cached(spark, sf001, tmp_path, monkeypatch):
    requests = spark.read.parquet(f"{sf001}/score_requests.parquet")
    messages = spark.read.parquet(f"{sf001}/advice_messages.parquet")
    monkeypatch.setattr(type(requests), "persist", None)
    stream = streams.table_stream(spark, sf001, "score_requests", requests.schema)
    streams.start_request_scoring(stream, messages, f"{tmp_path}/responses", f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint").awaitTermination()
    responses, refused = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("responses", "quarantine"))
    assert responses.count() == requests.count()
    assert refused.count() == responses.where("not success").count() > 0
    assert refused.select("request_id", "payload").exceptAll(requests.select("request_id", "payload")).count() == 0
