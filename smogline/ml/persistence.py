"""Saving and loading the fitted pipeline with a one-row model card."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from smogline.config import CLASSES, FEATURES, MODEL_DESCRIPTION, MODEL_NAME, RULE_DESCRIPTION, RULE_MODEL_ACCURACY, RULE_MODEL_NAME
from smogline.sources.tables import path_exists

CARD_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("classes", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
        T.StructField("importances", T.ArrayType(T.DoubleType())),
        T.StructField("scaling", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))),
    ]
)


def save_model(spark: SparkSession, model: PipelineModel, path: str, card: dict) -> None:
    """Write the pipeline (scaling, tree, class order) and its card next to it."""
    model.write().overwrite().save(f"{path}/pipeline")
    spark.createDataFrame([card], CARD_SCHEMA).coalesce(1).write.mode("overwrite").json(f"{path}/card")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict] | None:
    """The saved model and card; None when the path holds no model (score by rules).

    A path that holds a damaged model raises, so scoring never switches silently.
    """
    if not path_exists(spark, f"{path}/pipeline"):
        return None
    model = PipelineModel.load(f"{path}/pipeline")
    card = spark.read.schema(CARD_SCHEMA).json(f"{path}/card").first()
    if card is None:
        raise ValueError(f"model card missing under {path}")
    return model, card.asDict(recursive=True)


def model_card(accuracy: float, importances: list[float], scaling: dict[str, tuple[float, float]]) -> dict:
    return {
        "name": MODEL_NAME,
        "accuracy": float(accuracy),
        "features": list(FEATURES),
        "classes": list(CLASSES),
        "description": MODEL_DESCRIPTION,
        "importances": [float(x) for x in importances],
        "scaling": {f: [float(m), float(s)] for f, (m, s) in scaling.items()},
    }


def serving_info(spark: SparkSession, card: dict | None) -> DataFrame:
    """The card that scoring reports: accuracy in percent (2 places) or the rule-based card."""
    if card is None:
        row = (RULE_MODEL_NAME, RULE_MODEL_ACCURACY, list(FEATURES), ["Low", "Moderate", "High"], RULE_DESCRIPTION)
    else:
        row = (card["name"], round(card["accuracy"] * 100.0, 2), list(card["features"]), list(card["classes"]), card["description"])
    schema = "name string, accuracy double, features array<string>, classes array<string>, description string"
    return spark.createDataFrame([row], schema)
