"""Streaming jobs over tables that keep receiving Parquet files.

Each job reads its source folder as a file stream in arrival order, applies the
same stateless transforms as the batch job, and records progress in a
checkpoint. Single-sink jobs use the file sink, which commits each micro-batch
exactly once. Jobs with a second (quarantine) sink write each micro-batch under
``batch_id=<n>`` in both sinks with overwrite, so a batch replayed after a
failure replaces its own earlier output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smogline.functions.indices import advice_tier, aqi, aqi_category, risk_level
from smogline.functions.numbers import nan_to_null
from smogline.operators.cleaning import with_calendar
from smogline.operators.responses import RESPONSE_COLUMNS
from smogline.plans.scoring import respond
from smogline.sources import requests as req
from smogline.sources import sensor_csv
from smogline.sources.tables import is_directory, write_parquet

# Files per micro-batch when none is given, so that a large backlog is worked off
# in bounded batches rather than one huge first batch.
DEFAULT_FILES_PER_TRIGGER = 1000

SCORED_READING_COLUMNS = ["reading_id", "location", "observed_at", "pm25", "risk_level", "aqi", "aqi_category", "advice_tier"]


def table_stream(
    spark: SparkSession, folder: str, name: str, schema, max_files: int = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """The table ``name`` under ``folder`` as a stream of its files, oldest first.

    A table stored as a directory ``<name>.parquet/`` streams that directory;
    otherwise the single file of that name is read. Other tables in ``folder`` are not.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .option("latestFirst", "false")
    )
    directory = f"{folder.rstrip('/')}/{name}.parquet"
    if is_directory(spark, directory):
        return reader.parquet(directory)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def scored_readings(readings: DataFrame) -> DataFrame:
    """Risk level, AQI, band and advice tier of each reading as delivered (no filling)."""
    p = nan_to_null(F.col("pm25"))
    risk, index = risk_level(p), aqi(p)
    return readings.select(
        "reading_id",
        "location",
        "observed_at",
        p.alias("pm25"),
        risk.alias("risk_level"),
        index.alias("aqi"),
        aqi_category(index).alias("aqi_category"),
        advice_tier(risk, index).alias("advice_tier"),
    )


def start_reading_scores(readings: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = scored_readings(readings).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def _request_batch_writer(messages: DataFrame, responses: str, quarantine: str, model: PipelineModel | None, accuracy: float | None):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Scored once and written once; a response with its advice is far larger than its request, so none is cached.
        scored = respond(req.parsed_requests(batch), messages, model, accuracy)
        scored = scored.withColumn("payload", F.when(F.col("error").isNotNull(), F.col("payload")))
        written = write_parquet(scored, f"{responses}/batch_id={batch_id}")
        refused = written.where(F.col("error").isNotNull()).select("request_id", "received_at", "payload", "error")
        refused.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    return write_batch


def start_request_scoring(
    requests: DataFrame,
    messages: DataFrame,
    responses: str,
    quarantine: str,
    checkpoint: str,
    model: PipelineModel | None = None,
    model_accuracy: float | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer each arriving request (rule path, or the given model loaded once)."""
    writer = requests.writeStream.foreachBatch(
        _request_batch_writer(messages, responses, quarantine, model, model_accuracy)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_file_ingest(files: DataFrame, readings_sink: str, report_sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse each newly landed CSV upload into readings; per-file load status alongside.

    The timestamp source is chosen per file (datetime, else date + time, else date,
    else timestamp), since the set of columns of future files is unknown. Calendar
    fields are those of that timestamp. Features
    are not filled, because medians need the whole table.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = sensor_csv.parse_files(sensor_csv.landed_csv(batch)).persist()
        try:
            sensor_csv.load_report(parsed).write.mode("overwrite").parquet(f"{report_sink}/batch_id={batch_id}")
            readings = with_calendar(sensor_csv.readings_with_file_timestamp(parsed), "timestamp")
            readings.write.mode("overwrite").parquet(f"{readings_sink}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
