"""Forecasts of each station's risk level one day ahead."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.config import SEED
from smogline.functions.indices import label_name, risk_level
from smogline.functions.numbers import nan_to_null
from smogline.functions.stations import station_key
from smogline.ml.training import label_column
from smogline.sources.tables import write_parquet

TRAIN_SHARE = 0.8
INPUTS = ["yesterday", "day_before", "week", "month", "so_far", "week_readings"]


def daily_means(readings: DataFrame) -> DataFrame:
    """Mean pm25, rounded to 6 decimals, per station and day; each reading_id counts once.

    Left out are readings without a location, time or pm25, and those of fast clocks.
    """
    rows = readings.dropDuplicates(["reading_id"]).select(
        station_key(F.col("location")).alias("station"), F.to_date("observed_at").alias("day"), nan_to_null(F.col("pm25")).alias("pm25"), "observed_at", "ingested_at"
    )
    counting = rows.where("station is not null and pm25 is not null and observed_at <= ingested_at")
    return counting.groupBy("station", "day").agg(F.round(F.avg("pm25"), 6).alias("mean"), F.count(F.lit(1)).alias("readings"))


def with_history(days: DataFrame) -> DataFrame:
    """Rows of ``daily_means`` and the day after each station's last, with what was known before the day.

    Only days whose eve has a mean are kept. Windows span one station's days, never its readings.
    """
    last = days.groupBy("station").agg(F.date_add(F.max("day"), 1).alias("day"))
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    every = days.unionByName(last, allowMissingColumns=True).withColumn("_n", number)

    def before(days_back: int) -> Window:
        return Window.partitionBy("station").orderBy("_n").rangeBetween(-days_back, -1)

    def on(day: int) -> Column:
        return F.max("mean").over(Window.partitionBy("station").orderBy("_n").rangeBetween(-day, -day))

    known = every.select(
        "station",
        "day",
        "mean",
        on(1).alias("yesterday"),
        on(2).alias("day_before"),
        F.avg("mean").over(before(7)).alias("week"),
        F.avg("mean").over(before(30)).alias("month"),
        F.avg("mean").over(before(100_000)).alias("so_far"),
        F.sum("readings").over(before(7)).cast("double").alias("week_readings"),
    )
    return known.where("yesterday is not null").withColumn("day_before", F.coalesce("day_before", "yesterday"))


def forecast_risk(readings: DataFrame, folder: str) -> DataFrame:
    """Forecast the risk level of every station's days from the days before, tested on the last fifth.

    Under ``folder`` are written the model, its test accuracy beside that of
    repeating the eve's level, and every station's forecast for the day after its
    last one.
    """
    rows = with_history(daily_means(readings)).repartition("station").sortWithinPartitions("station", "day")
    rows = write_parquet(rows, f"{folder}/days")
    past = rows.where("mean is not null")
    if not past.limit(1).count():
        raise ValueError("no station has readings on two days in a row")
    # One row per calendar day.
    per_day = past.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    share = F.sum("n").over(Window.orderBy("day")) / F.sum("n").over(Window.partitionBy())
    last_train_day = per_day.select("day", share.alias("share")).where(F.col("share") >= TRAIN_SHARE).agg(F.min("day")).first()[0]

    rows = VectorAssembler(inputCols=INPUTS, outputCol="inputs").transform(rows)
    known = rows.where("mean is not null").select("inputs", "day", label_column(risk_level(F.col("mean"))))
    tree = DecisionTreeClassifier(featuresCol="inputs", labelCol="label", predictionCol="found", maxDepth=6, maxBins=128, minInstancesPerNode=50, seed=SEED)
    model = tree.fit(known.where(F.col("day") <= last_train_day))
    PipelineModel([model]).write().overwrite().save(f"{folder}/model")

    scored = write_parquet(
        model.transform(rows).select(
            "station",
            "day",
            risk_level(F.col("mean")).alias("actual"),
            risk_level(F.col("yesterday")).alias("persistence"),
            label_name(F.col("found")).alias("forecast"),
            (F.col("day") > F.lit(last_train_day)).alias("is_test"),
        ),
        f"{folder}/scored",
    )
    tested = scored.where("actual is not null and is_test")
    right = [F.avg((F.col(c) == F.col("actual")).cast("int")).alias(f"{c}_accuracy") for c in ("forecast", "persistence")]
    tested.agg(F.count(F.lit(1)).alias("days"), *right).write.mode("overwrite").parquet(f"{folder}/report")
    scored.where("actual is null").select("station", "day", "forecast").write.mode("overwrite").parquet(f"{folder}/next_day")
    return scored.where("actual is not null")
