"""The training job: split, scale, weight, fit, evaluate, cross-validate, save.

Every row carries how many test and training rows it stands for: the tree is fitted
with weight = training rows x class weight, and evaluation sums these counts. The
hold-out split follows from each row's own hash, so every pass is a scan of the
labelled rows, without a shuffle or a written copy.

Cross-validation needs each row's rank. Copies of a reading are identical rows, so
it works on one row per key with a ``copies`` count: a key with a huge number of
copies is one row, absorbed by the partial aggregation inside each task. This table
is written once and read back, so that all folds read fixed files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.config import CLASSES, CV_FOLDS, FEATURES, SEED
from smogline.ml import inspect
from smogline.ml.persistence import model_card, save_model
from smogline.ml.scoring import predict
from smogline.ml.training import TrainedModel, balanced_weights, fit_pipeline, weighted_scaling_constants
from smogline.operators import metrics
from smogline.operators.split import distinct_keys, holdout_quotas, split_keys, split_rows
from smogline.sources.tables import write_parquet

# Each fit keeps its training rows in memory, about 100 bytes a key; with more keys than this, folds take turns.
MAX_KEYS_AT_ONCE = 5_000_000


def class_counts(labelled: DataFrame) -> dict[str, int]:
    rows = labelled.groupBy("risk_level").count().collect()
    return {r["risk_level"]: r["count"] for r in rows if r["risk_level"] is not None}


def prediction_pairs(rows: DataFrame, model, weight: str | None = None) -> DataFrame:
    carry = [weight] if weight else []
    scored = predict(rows.select("risk_level", *FEATURES, *carry), model)
    return scored.select(F.col("risk_level").alias("actual"), F.col("prediction").alias("predicted"), *carry)


def weighted_accuracy(pairs: DataFrame, weight: str) -> float | None:
    return metrics.accuracy_from_matrix(metrics.confusion_matrix(pairs, weight)).first()["accuracy"]


def train_model(
    spark: SparkSession,
    labelled: DataFrame,
    out_dir: str,
    key_cols: list[str],
    seed: int = SEED,
) -> TrainedModel:
    """Fit, evaluate on the hold-out rows and save the pipeline with its card."""
    rows = labelled.where(F.col("risk_level").isNotNull())
    split, counts = split_rows(rows, "risk_level", key_cols, FEATURES, seed=seed)
    if not counts:
        raise ValueError("no labelled rows to train on")
    quotas = holdout_quotas(counts)
    test_counts = {c: quotas.get(c, 0) for c in counts}
    train_counts = {c: counts[c] - test_counts[c] for c in counts}
    train = split.where(F.col("n_train") > 0)
    test = split.where(F.col("n_test") > 0)

    scaling = weighted_scaling_constants(train, "n_train")
    missing = [f for f, (m, _) in scaling.items() if m is None]
    if missing:
        raise ValueError(f"features without any value cannot be used for training: {missing}")
    model = fit_pipeline(train, scaling, balanced_weights(train_counts), seed, copies="n_train")

    # One pass over the test rows gives the nine confusion cells (summing their
    # counts); the report and the accuracy are derived from those cells.
    cm = write_parquet(metrics.confusion_matrix(prediction_pairs(test, model, "n_test"), "n_test"), f"{out_dir}/evaluation/confusion")
    accuracy = write_parquet(metrics.accuracy_from_matrix(cm), f"{out_dir}/evaluation/accuracy")
    metrics.report_from_matrix(cm).write.mode("overwrite").parquet(f"{out_dir}/evaluation/report")
    acc_value = accuracy.first()["accuracy"]
    test_accuracy = acc_value if acc_value is not None else 0.0

    importances = list(model.stages[-1].featureImportances.toArray())
    model_path = f"{out_dir}/model"
    save_model(spark, model, model_path, model_card(test_accuracy, importances, scaling))
    return TrainedModel(
        model=model,
        model_path=model_path,
        labelled=labelled,
        split=split,
        key_cols=key_cols,
        seed=seed,
        scaling=scaling,
        class_counts=counts,
        train_counts=train_counts,
        test_counts=test_counts,
        test_accuracy=test_accuracy,
        extras={"importances": importances, "out_dir": out_dir},
    )


def write_folds(trained: TrainedModel, folds: int) -> DataFrame:
    """The training rows' keys with their copies per fold, written once."""
    counts = trained.class_counts
    rows = trained.labelled.where(F.col("risk_level").isNotNull())
    keys = distinct_keys(rows, "risk_level", trained.key_cols, FEATURES)
    # The row count bounds the number of keys, which only sizes the hash buckets.
    split = split_keys(
        keys, "risk_level", trained.key_cols, counts, sum(counts.values()), folds=folds, seed=trained.seed
    )
    return write_parquet(split.where(F.col("n_train") > 0), f"{trained.extras['out_dir']}/split")


def cross_validate(spark: SparkSession, trained: TrainedModel, folds: int = CV_FOLDS, seed: int = SEED) -> list[dict]:
    """Accuracy per stratified fold of the training rows; a failing fold reports NULL.

    The folds are independent Spark jobs. Small ones are submitted concurrently and
    share the cluster; large ones take turns, so that one fold's rows at a time fill its memory.
    """
    split = write_folds(trained, folds)
    per_class = split.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("keys"), *[F.sum(F.element_at("fold_copies", j + 1)).alias(f"f{j}") for j in range(folds)]
    ).collect()
    sizes = {r["risk_level"]: [int(r[f"f{j}"]) for j in range(folds)] for r in per_class}

    def one_fold(k: int) -> dict:
        held = F.element_at("fold_copies", k)
        fold_size = sum(v[k - 1] for v in sizes.values())
        try:
            fit_counts = {c: sum(v) - v[k - 1] for c, v in sizes.items()}
            rest = split.withColumn("_w", F.col("n_train") - held).where(F.col("_w") > 0)
            model = fit_pipeline(rest, trained.scaling, balanced_weights(fit_counts), seed, copies="_w")
            scored = split.withColumn("_w", held).where(F.col("_w") > 0)
            acc = weighted_accuracy(prediction_pairs(scored, model, "_w"), "_w")
        except Exception:
            acc = None
        return {"fold": k, "n_rows": fold_size, "accuracy": acc}

    at_once = folds if sum(r["keys"] for r in per_class) <= MAX_KEYS_AT_ONCE else 1
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        return list(pool.map(one_fold, range(1, folds + 1)))


def _leaf_counts(trained: TrainedModel, nodes: dict) -> dict[int, dict[str, int]]:
    train = trained.split.where(F.col("n_train") > 0)
    return inspect.leaf_class_counts(trained.model.stages[0].transform(train), nodes, "n_train")


def tree_summary(spark: SparkSession, trained: TrainedModel) -> dict:
    """Depth, node counts, fewest training rows in a leaf and train/test accuracy.

    One pass counts training rows per (leaf, class); since every row reaching a
    leaf gets that leaf's class, the training accuracy follows from those counts.
    """
    tree = trained.model.stages[-1]
    nodes = inspect.tree_nodes(spark, trained.model_path)
    leaf_counts = _leaf_counts(trained, nodes)
    total = sum(sum(c.values()) for c in leaf_counts.values())
    correct = sum(c[CLASSES[int(nodes[leaf]["prediction"])]] for leaf, c in leaf_counts.items())
    return {
        "depth": tree.depth,
        "num_nodes": tree.numNodes,
        "num_leaves": sum(1 for n in nodes.values() if n["feature"] is None),
        "min_leaf_rows": min(sum(c.values()) for c in leaf_counts.values()),
        "train_accuracy": correct / total if total else None,
        "test_accuracy": trained.test_accuracy,
    }


def tree_profile(spark: SparkSession, trained: TrainedModel) -> list[dict]:
    nodes = inspect.tree_nodes(spark, trained.model_path)
    return inspect.node_profile(nodes, _leaf_counts(trained, nodes), trained.scaling)
