"""Inspection of a fitted tree: node table, per-node class counts, importances.

Node structure comes from the saved model's node table (Spark ML persistence
writes one Parquet row per node). A tree of depth d has at most 2^(d+1) - 1
nodes (63 at depth 5), so the nodes are small enough to read on the driver and
to turn into a CASE expression that routes every row to its leaf inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.config import CLASSES, FEATURES
from smogline.ml.training import SCALED


def tree_nodes(spark: SparkSession, model_path: str) -> dict[int, dict]:
    data = spark.read.parquet(f"{model_path}/pipeline/stages/*DecisionTree*/data")
    rows = data.select(
        "id", "prediction", "impurity", "leftChild", "rightChild", "split.featureIndex", "split.leftCategoriesOrThreshold"
    ).collect()
    nodes = {}
    for r in rows:
        nodes[r["id"]] = {
            "id": r["id"],
            "impurity": r["impurity"],
            "prediction": r["prediction"],
            "left": r["leftChild"],
            "right": r["rightChild"],
            "feature": r["featureIndex"] if r["leftChild"] >= 0 else None,
            "threshold": r["leftCategoriesOrThreshold"][0] if r["leftChild"] >= 0 else None,
        }
    return nodes


def root_id(nodes: dict[int, dict]) -> int:
    children = {n["left"] for n in nodes.values()} | {n["right"] for n in nodes.values()}
    return next(i for i in nodes if i not in children)


def leaf_expression(nodes: dict[int, dict]) -> Column:
    """Node id of the leaf each row reaches, from the scaled feature columns."""

    def build(i: int) -> Column:
        n = nodes[i]
        if n["feature"] is None:
            return F.lit(i)
        test = F.col(SCALED[n["feature"]]) <= F.lit(n["threshold"])
        return F.when(test, build(n["left"])).otherwise(build(n["right"]))

    return build(root_id(nodes))


def leaf_class_counts(train_scaled: DataFrame, nodes: dict[int, dict], copies: str | None = None) -> dict[int, dict[str, int]]:
    """Training rows per (leaf, class); at most leaves x classes rows reach the driver.

    With ``copies``, each input row stands for that many identical rows.
    """
    n = F.sum(copies) if copies else F.count(F.lit(1))
    rows = train_scaled.groupBy(leaf_expression(nodes).alias("leaf"), "risk_level").agg(n.alias("n")).collect()
    out: dict[int, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["leaf"], {c: 0 for c in CLASSES})[r["risk_level"]] = int(r["n"])
    return out


def node_profile(nodes: dict[int, dict], leaf_counts: dict[int, dict[str, int]], scaling: dict) -> list[dict]:
    """One record per node: parent, depth, split in original units, impurity, counts, share."""
    root = root_id(nodes)
    parent: dict[int, int | None] = {root: None}
    depth = {root: 0}
    order = [root]
    for i in order:
        n = nodes[i]
        for child in (n["left"], n["right"]):
            if child >= 0:
                parent[child], depth[child] = i, depth[i] + 1
                order.append(child)
    counts: dict[int, dict[str, int]] = {}
    for i in reversed(order):
        n = nodes[i]
        if n["feature"] is None:
            counts[i] = dict(leaf_counts.get(i, {c: 0 for c in CLASSES}))
        else:
            counts[i] = {c: counts[n["left"]][c] + counts[n["right"]][c] for c in CLASSES}
    total = sum(counts[root].values())
    records = []
    for i in sorted(order):
        n = nodes[i]
        feature = FEATURES[n["feature"]] if n["feature"] is not None else None
        threshold = None
        if feature is not None:
            mean, std = scaling[feature]
            threshold = n["threshold"] * std + mean
        c = counts[i]
        records.append(
            {
                "node_id": i,
                "parent_id": parent[i],
                "depth": depth[i],
                "is_leaf": feature is None,
                "feature": feature,
                "threshold": threshold,
                "impurity": float(n["impurity"]),
                "share": (sum(c.values()) / total) if total else 0.0,
                "count_high": c["High"],
                "count_low": c["Low"],
                "count_moderate": c["Moderate"],
                "majority": max(CLASSES, key=lambda k: (c[k], -CLASSES.index(k))),
            }
        )
    return records


PROFILE_SCHEMA = (
    "node_id int, parent_id int, depth int, is_leaf boolean, feature string, threshold double, impurity double, "
    "share double, count_high bigint, count_low bigint, count_moderate bigint, majority string"
)
