"""Classification metrics over a table of actual and predicted class names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.config import CLASSES
from smogline.functions.indices import risk_level
from smogline.functions.numbers import nan_to_null


def threshold_pairs(readings: DataFrame) -> DataFrame:
    """Actual = risk of pm25, predicted = risk of pm10 / 2, for rows with both values."""
    p25, p10 = nan_to_null(F.col("pm25")), nan_to_null(F.col("pm10"))
    return readings.where(p25.isNotNull() & p10.isNotNull()).select(
        risk_level(p25).alias("actual"), risk_level(p10 / 2.0).alias("predicted")
    )


def accuracy(pairs: DataFrame) -> DataFrame:
    hit = (F.col("actual") == F.col("predicted")).cast("int")
    return pairs.agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(hit), F.lit(0)).cast("bigint").alias("correct")).select(
        "n_rows", "correct", F.when(F.col("n_rows") > 0, F.col("correct") / F.col("n_rows")).alias("accuracy")
    )


def _cell_counts(pairs: DataFrame, weight: str | None = None) -> DataFrame:
    """Count per (actual, predicted) in one pass, as nine conditional counts.

    With ``weight``, each pair stands for that many rows (copies of one key).
    """
    w = F.col(weight) if weight else F.lit(1)
    cells = [
        F.coalesce(F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), w).otherwise(0)), F.lit(0))
        .cast("bigint")
        .alias(f"{a}|{p}")
        for a in CLASSES
        for p in CLASSES
    ]
    return pairs.agg(*cells)


def confusion_matrix(pairs: DataFrame, weight: str | None = None) -> DataFrame:
    """Nine rows, zero cells included."""
    counts = _cell_counts(pairs, weight)
    entries = [
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"`{a}|{p}`").alias("count"))
        for a in CLASSES
        for p in CLASSES
    ]
    return counts.select(F.inline(F.array(*entries)))


def accuracy_from_matrix(cm: DataFrame) -> DataFrame:
    """n_rows, correct and accuracy from the nine confusion cells."""
    agg = cm.agg(
        F.sum("count").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0)).cast("bigint").alias("correct"),
    )
    return agg.select("n_rows", "correct", F.when(F.col("n_rows") > 0, F.col("correct") / F.col("n_rows")).alias("accuracy"))


def classification_report(pairs: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted averages."""
    return report_from_matrix(confusion_matrix(pairs))


def report_from_matrix(cm: DataFrame) -> DataFrame:
    """The classification report computed from the nine confusion cells only.

    All arithmetic runs on one row in a fixed class order, so the averages do
    not depend on the order in which rows arrive.
    """
    cells = cm.agg(
        *[
            F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count")).otherwise(0))
            .cast("bigint")
            .alias(f"{a}|{p}")
            for a in CLASSES
            for p in CLASSES
        ]
    )

    def cell(a: str, p: str):
        return F.col(f"`{a}|{p}`")

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    cols = {}
    for c in CLASSES:
        tp = cell(c, c)
        support = cell(c, CLASSES[0]) + cell(c, CLASSES[1]) + cell(c, CLASSES[2])
        predicted = cell(CLASSES[0], c) + cell(CLASSES[1], c) + cell(CLASSES[2], c)
        cols[f"s_{c}"] = support
        cols[f"p_{c}"] = ratio(tp, predicted)
        cols[f"r_{c}"] = ratio(tp, support)
    per_class = cells.select(*[v.alias(k) for k, v in cols.items()])
    per_class = per_class.withColumns(
        {f"f_{c}": ratio(2 * F.col(f"p_{c}") * F.col(f"r_{c}"), F.col(f"p_{c}") + F.col(f"r_{c}")) for c in CLASSES}
    )
    total = F.col(f"s_{CLASSES[0]}") + F.col(f"s_{CLASSES[1]}") + F.col(f"s_{CLASSES[2]}")

    def macro(m: str):
        return (F.col(f"{m}_{CLASSES[0]}") + F.col(f"{m}_{CLASSES[1]}") + F.col(f"{m}_{CLASSES[2]}")) / 3.0

    def weighted(m: str):
        parts = [F.col(f"{m}_{c}") * F.col(f"s_{c}") for c in CLASSES]
        return ratio(parts[0] + parts[1] + parts[2], total)

    def entry(label, p, r, f, support):
        return F.struct(
            F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"), support.cast("bigint").alias("support")
        )

    entries = [entry(c, F.col(f"p_{c}"), F.col(f"r_{c}"), F.col(f"f_{c}"), F.col(f"s_{c}")) for c in CLASSES]
    entries.append(entry("macro avg", macro("p"), macro("r"), macro("f"), total))
    entries.append(entry("weighted avg", weighted("p"), weighted("r"), weighted("f"), total))
    return per_class.select(F.inline(F.array(*entries)))
