"""Scoring with a fitted pipeline: class name, per-class percentages and confidence."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.config import CLASSES, FEATURES
from smogline.functions.indices import label_name
from smogline.ml.training import SCALED
from smogline.operators.responses import model_info_struct

_OUTPUTS = ["features", "rawPrediction", "probability", "prediction", *SCALED]


def predict(df: DataFrame, model: PipelineModel, prefix: str = "") -> DataFrame:
    """Add ``<prefix>prediction`` (class name) and ``<prefix>fractions`` (array in class order).

    The pipeline's own working columns are dropped again, so the input columns
    pass through unchanged and the function can be applied twice.
    """
    clash = [c for c in _OUTPUTS if c in df.columns]
    if clash:
        raise ValueError(f"input already has pipeline columns {clash}")
    scored = model.transform(df)
    out = scored.withColumns(
        {
            "_class_name": label_name(F.col("prediction")),
            "_fractions": vector_to_array(F.col("probability")),
        }
    ).drop(*_OUTPUTS)
    return out.withColumnsRenamed({"_class_name": f"{prefix}prediction", "_fractions": f"{prefix}fractions"})


def percent_map(fractions: F.Column) -> F.Column:
    """Percentages keyed by lower-case class name."""
    pairs = []
    for i, c in enumerate(CLASSES):
        pairs += [F.lit(c.lower()), F.element_at(fractions, i + 1) * 100.0]
    return F.create_map(*pairs)


def model_scored(inputs: DataFrame, model: PipelineModel, model_accuracy: float | None) -> DataFrame:
    """Response fields from the model: prediction, percentages, confidence (2 places), model_info."""
    scored = predict(inputs, model, "_m_")
    acc = None if model_accuracy is None else round(model_accuracy * 100.0, 2)
    return scored.withColumns(
        {
            "prediction": F.col("_m_prediction"),
            "probabilities": percent_map(F.col("_m_fractions")),
            "confidence": F.round(F.array_max(F.col("_m_fractions")) * 100.0, 2),
            "model_info": model_info_struct("Decision Tree", acc),
        }
    ).drop("_m_prediction", "_m_fractions")


def readings_scored(labelled: DataFrame, model: PipelineModel) -> DataFrame:
    """Per reading: prediction, percentages keyed low/moderate/high, confidence = largest."""
    scored = predict(labelled.select("reading_id", "risk_level", *FEATURES), model)
    return scored.select(
        "reading_id",
        "risk_level",
        "prediction",
        percent_map(F.col("fractions")).alias("probabilities"),
        (F.array_max(F.col("fractions")) * 100.0).alias("confidence"),
    )
