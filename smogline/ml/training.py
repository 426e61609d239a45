"""Fitting the scaled, class-weighted decision-tree pipeline.

The pipeline is [standardize (fitted constants in SQL), assemble, tree]. Scaling
uses the population standard deviation of the training rows, so it is fitted
with one aggregate and stored inside the saved pipeline; a reloaded model scales
exactly as the trained one did. Classes keep a fixed alphabetical code order
(High 0, Low 1, Moderate 2) declared in the label metadata, so the tree always
has three classes even when one is absent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.config import CLASSES, FEATURES, MAX_BINS, MAX_DEPTH, MIN_ROWS_PER_LEAF, SEED
from smogline.functions.indices import label_code

SCALED = [f"{f}_z" for f in FEATURES]




def scaling_table(df: DataFrame) -> DataFrame:
    """The fitted constants as rows: feature, position, mean, std."""
    std = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(i).cast("int").alias("position"),
            F.col(f"m_{i}").alias("mean"),
            F.when(F.col(f"s_{i}") == 0.0, F.lit(1.0)).otherwise(F.col(f"s_{i}")).alias("std"),
        )
        for i, f in enumerate(FEATURES)
    ]
    agg = df.agg(
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(FEATURES)],
        *[F.stddev_pop(f).alias(f"s_{i}") for i, f in enumerate(FEATURES)],
    )
    return agg.select(F.inline(F.array(*std)))


def _sql_double(x: float) -> str:
    return f"CAST('{x!r}' AS DOUBLE)"


def scaler_stage(scaling: dict[str, tuple[float, float]]) -> SQLTransformer:
    parts = ", ".join(
        f"({f} - {_sql_double(scaling[f][0])}) / {_sql_double(scaling[f][1])} AS {f}_z" for f in FEATURES
    )
    return SQLTransformer(statement=f"SELECT *, {parts} FROM __THIS__")


def label_column(risk: Column) -> Column:
    """Class code with nominal metadata naming all three classes."""
    meta = {"ml_attr": {"type": "nominal", "name": "label", "vals": list(CLASSES)}}
    return label_code(risk).alias("label", metadata=meta)


def balanced_weights(train_counts: dict[str, int]) -> dict[str, float]:
    """n / (k * n_class) over the classes present in the training rows."""
    present = {c: n for c, n in train_counts.items() if n > 0}
    n, k = sum(present.values()), len(present)
    return {c: n / (k * m) for c, m in present.items()}


def weight_column(risk: Column, weights: dict[str, float]) -> Column:
    expr = F.lit(None).cast("double")
    for c, w in weights.items():
        expr = F.when(risk == c, F.lit(w)).otherwise(expr)
    return expr


def tree_estimator(seed: int = SEED) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        impurity="gini",
        maxDepth=MAX_DEPTH,
        minInstancesPerNode=MIN_ROWS_PER_LEAF,
        maxBins=MAX_BINS,
        seed=seed,
    )


def weighted_scaling_constants(df: DataFrame, copies: str) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation per feature over rows repeated ``copies`` times.

    Two passes (mean, then squared deviations) keep the variance accurate.
    """
    w = F.col(copies)
    first = df.agg(F.sum(w).alias("n"), *[F.sum(w * F.col(f)).alias(f"s_{i}") for i, f in enumerate(FEATURES)]).first()
    n = first["n"]
    means = {f: (first[f"s_{i}"] / n if n and first[f"s_{i}"] is not None else None) for i, f in enumerate(FEATURES)}
    if any(m is None for m in means.values()):
        return {f: (means[f], None) for f in FEATURES}
    second = df.agg(*[F.sum(w * (F.col(f) - F.lit(means[f])) ** 2).alias(f"v_{i}") for i, f in enumerate(FEATURES)]).first()
    out = {}
    for i, f in enumerate(FEATURES):
        std = math.sqrt(second[f"v_{i}"] / n)
        out[f] = (means[f], std if std != 0.0 else 1.0)
    return out


def fit_pipeline(
    train: DataFrame,
    scaling: dict[str, tuple[float, float]],
    weights: dict[str, float],
    seed: int = SEED,
    copies: str | None = None,
) -> PipelineModel:
    """Fit on training rows; with ``copies``, each row stands for that many identical rows."""
    weight = weight_column(F.col("risk_level"), weights)
    if copies:
        weight = weight * F.col(copies)
    rows = train.select(*FEATURES, label_column(F.col("risk_level")), weight.alias("weight"))
    pipeline = Pipeline(
        stages=[scaler_stage(scaling), VectorAssembler(inputCols=SCALED, outputCol="features"), tree_estimator(seed)]
    )
    return pipeline.fit(rows)


@dataclass
class TrainedModel:
    """A fitted pipeline with everything its reports need."""

    model: PipelineModel
    model_path: str
    labelled: DataFrame
    split: DataFrame
    key_cols: list[str]
    seed: int
    scaling: dict[str, tuple[float, float]]
    class_counts: dict[str, int]
    train_counts: dict[str, int]
    test_counts: dict[str, int]
    test_accuracy: float
    extras: dict = field(default_factory=dict)

    @property
    def n_train(self) -> int:
        return sum(self.train_counts.values())

    @property
    def n_test(self) -> int:
        return sum(self.test_counts.values())
