"""The whole batch job from landed uploads to exported documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.config import FEATURES
from smogline.ml.scoring import predict
from smogline.operators.cleaning import backfill_features
from smogline.operators import reports
from smogline.plans import export, ingest, training
from smogline.sources.tables import write_parquet

KEY = ["file_id", "line_number"]


def backfill_empty_features(df: DataFrame, key: F.Column) -> DataFrame:
    """Replace feature columns with no value at all by the seeded stand-ins (pm10 = 2 * pm25)."""
    row = df.agg(*[F.count(f).alias(f) for f in FEATURES]).first()
    empty = [f for f in FEATURES if row[f] == 0]
    if not empty:
        return df
    return backfill_features(df.drop(*empty), key).select(*df.columns)


def run(spark: SparkSession, files: DataFrame, out_dir: str, backfill: bool = False) -> DataFrame:
    """Returns one row: data source, rows, split sizes, hold-out and cross-validated accuracy, paths.

    With ``backfill``, features that no upload carries are filled with seeded
    stand-in values keyed by (file_id, line_number); without it, such a feature
    makes training fail rather than silently inventing data.
    """
    cleaned, source = ingest.ingest(spark, files, f"{out_dir}/ingest")
    if backfill:
        cleaned = write_parquet(
            backfill_empty_features(cleaned, F.struct(*[F.col(k) for k in KEY])), f"{out_dir}/backfilled"
        )
    labelled = write_parquet(reports.with_labels(cleaned), f"{out_dir}/labelled")
    trained = training.train_model(spark, labelled, f"{out_dir}/model_run", KEY)
    folds = training.cross_validate(spark, trained)
    accs = [f["accuracy"] for f in folds if f["accuracy"] is not None]
    dashboard = reports.dashboard(labelled, trained.test_accuracy)
    first = labelled.select(*KEY, "risk_level", *FEATURES).orderBy(*KEY).limit(5)
    scored = predict(first, trained.model)
    probs = F.create_map(*[x for i in range(3) for x in (F.lit(f"class_{i}"), F.element_at("fractions", i + 1))])
    samples = scored.select(
        *KEY,
        F.struct(*FEATURES).alias("input"),
        F.col("risk_level").alias("actual"),
        F.col("prediction").alias("predicted"),
        probs.alias("probabilities"),
    )
    docs = (
        export.model_info_document(spark, trained.test_accuracy)
        .unionByName(export.dashboard_document(dashboard))
        .unionByName(export.samples_document(samples, KEY))
    )
    export.export_documents(docs, f"{out_dir}/export")
    row = (
        source,
        trained.n_train + trained.n_test,
        trained.n_train,
        trained.n_test,
        float(trained.test_accuracy),
        sum(accs) / len(accs) if accs else None,
        trained.model_path,
        f"{out_dir}/export",
    )
    schema = (
        "source string, n_rows bigint, n_train bigint, n_test bigint, test_accuracy double, "
        "cv_mean_accuracy double, model_path string, export_path string"
    )
    return spark.createDataFrame([row], schema)
