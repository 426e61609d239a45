"""Estimates of missing PM2.5 from the other features, by a regression tree."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.config import FEATURES, SEED
from smogline.functions.indices import risk_level
from smogline.operators.cleaning import features_nan_as_null
from smogline.operators.medians import exact_medians
from smogline.sources.tables import write_parquet

INPUTS = [f for f in FEATURES if f != "pm25"]
# Below every reading, so that the tree can split missing values off.
MISSING = -1e6
HELD_OUT_PERCENT = 30
# The tree learns whole thousandths of ln(1 + pm25): spikes weigh little, and sums are exact in any order.
UNITS = 1000


def _target(pm25: Column) -> Column:
    return F.round(F.ln(1 + F.least(F.greatest(pm25, F.lit(0.0)), F.lit(1e6))) * UNITS)


def _inputs(rows: DataFrame) -> DataFrame:
    filled = rows.withColumns({f"_{f}": F.coalesce(f, F.lit(MISSING)) for f in INPUTS})
    return VectorAssembler(inputCols=[f"_{f}" for f in INPUTS], outputCol="_inputs").transform(filled).drop(*[f"_{f}" for f in INPUTS])


def estimate_pm25(readings: DataFrame, folder: str) -> DataFrame:
    """Estimate every distinct reading's pm25 from its other features, known or not.

    Three tenths of the readings with a pm25 are held out by a hash of their id; impossible
    values are not learned either. If nothing is left to learn from, all known
    values are used. Under ``folder`` are written the readings, the model, and a
    report of the median error on the held-out readings beside that of the median.
    Fails when no reading has a pm25.
    """
    rows = features_nan_as_null(readings).select("reading_id", *FEATURES).dropDuplicates(["reading_id"])
    held_out = F.pmod(F.xxhash64(F.lit(SEED), "reading_id"), F.lit(100)) < HELD_OUT_PERCENT
    rows = rows.withColumn("is_train", F.col("pm25").isNotNull() & (F.col("pm25") >= 0) & ~held_out)
    # Sorted, so that a rerun samples the same candidate splits.
    rows = write_parquet(rows.repartition("reading_id").sortWithinPartitions("reading_id"), f"{folder}/readings")
    known, learned = rows.agg(F.count("pm25"), F.count_if("is_train")).first()
    if known == 0:
        raise ValueError("no reading has a pm25 value to learn from")
    if learned == 0:
        rows = rows.withColumn("is_train", F.col("pm25").isNotNull())

    tree = DecisionTreeRegressor(featuresCol="_inputs", labelCol="_target", predictionCol="_found", maxDepth=10, maxBins=256, minInstancesPerNode=20, seed=SEED)
    model = tree.fit(_inputs(rows.where("is_train")).select("_inputs", _target(F.col("pm25")).alias("_target")))
    PipelineModel([model]).write().overwrite().save(f"{folder}/model")
    estimated = model.transform(_inputs(rows)).withColumn("estimate", F.exp(F.col("_found") / UNITS) - 1)
    filled = F.coalesce("pm25", "estimate")
    result = write_parquet(
        estimated.select("reading_id", "pm25", "estimate", "is_train", filled.alias("pm25_filled"), risk_level(filled).alias("risk_level")), f"{folder}/estimates"
    )
    _report(result).write.mode("overwrite").parquet(f"{folder}/report")
    return result


def _report(result: DataFrame) -> DataFrame:
    """Median absolute error on held-out readings, of the estimates and of the training median."""
    median = exact_medians(result.where("is_train"), ["pm25"])["pm25"]
    held_out = result.where("pm25 is not null and not is_train")
    errors = held_out.select(F.abs(F.col("estimate") - F.col("pm25")).alias("of_estimate"), F.abs(F.lit(median) - F.col("pm25")).alias("of_median"))
    found = exact_medians(errors, errors.columns)
    return result.sparkSession.createDataFrame([(found["of_estimate"], found["of_median"])], "estimate_error double, median_error double")
