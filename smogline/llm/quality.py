"""Score document quality with gradient-boosted trees over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.llm.arrays import SPACES, small_batches, span_hashes, spans_of, text_bytes
from smogline.sources.tables import output_dir, read_table

# Kinds of bytes whose shares in a text are statistics.
KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:'\"()-",
    "loud": b"!?",
    "line": b"\n",
    "space": b" \t\r",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "other": bytes(range(128, 256)),
}
_KIND = np.full(256, len(KINDS), np.uint8)
for _k, _bytes in enumerate(KINDS.values()):
    _KIND[list(_bytes)] = _k


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))[bounds])


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each of n documents has."""
    order = np.lexsort((hashes, owner))
    h, o = hashes[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    return np.bincount(o[new], minlength=n)


def statistics(texts: pa.StringArray) -> np.ndarray:
    """One row of numbers per text, from its bytes, words and lines; zeros where it has none."""
    data, bounds = text_bytes(texts)
    n = len(bounds) - 1
    size = np.diff(bounds)
    kinds = _KIND[data]
    columns = [np.log1p(size), *(_sums(kinds == k, bounds) / np.maximum(size, 1) for k in range(len(KINDS)))]
    for breaks in (SPACES, np.arange(256) == 10):
        inside = ~breaks[data]
        turns = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
        starts, ends = spans_of(inside)
        # A word that reaches over the bound of two texts is two words.
        cut = np.unique(turns[inside[turns - 1] & inside[turns]])
        starts, ends = np.sort(np.concatenate((starts, cut))), np.sort(np.concatenate((ends, cut)))
        first = np.searchsorted(starts, bounds)
        count = np.diff(first)
        owner = np.repeat(np.arange(n), count)
        length = (ends - starts).astype(np.float64)
        mean = _sums(length, first) / np.maximum(count, 1)
        spread = np.sqrt(np.maximum(_sums(length**2, first) / np.maximum(count, 1) - mean**2, 0))
        different = _distinct(span_hashes(data, starts, ends), owner, n) / np.maximum(count, 1)
        columns += [np.log1p(count), mean, spread, different]
    return np.column_stack(columns)


@dataclass
class Trees:
    """Boosted trees as arrays of nodes; leaves lead to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    start: float = 0.0

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row; all trees of all rows go down one level at a time."""
        node = np.tile(self.roots, (len(rows), 1))
        each = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            node = np.where(rows[each, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * (self.start + self.value[node].sum(axis=1))))


def _flatten(spark, path: str, weights: list[float], depth: int) -> Trees:
    """Node arrays from a saved ensemble; it has at most trees x 2 ** (depth + 1) nodes."""
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold",
    )
    nodes = sorted(nodes.collect(), key=lambda r: (r.treeID, r.id))
    place = {(r.treeID, r.id): k for k, r in enumerate(nodes)}
    inner = [r.leftChild >= 0 for r in nodes]
    child = lambda name: np.array([place[r.treeID, r[name]] if i else k for k, (r, i) in enumerate(zip(nodes, inner))])
    left, right = child("leftChild"), child("rightChild")
    below = {k for k, i in enumerate(inner) if i for k in (left[k], right[k])}
    return Trees(
        roots=np.array([k for k in range(len(nodes)) if k not in below]),
        feature=np.array([r.featureIndex if i else 0 for r, i in zip(nodes, inner)]),
        threshold=np.array([r.leftCategoriesOrThreshold[0] if i else np.inf for r, i in zip(nodes, inner)]),
        left=left,
        right=right,
        value=np.array([r.prediction * weights[r.treeID] for r in nodes]),
        depth=depth,
    )


def _with_statistics(documents: DataFrame, keep: list[str]) -> DataFrame:
    def measure(batches):
        for batch in small_batches(batches):
            rows = statistics(batch.column("text"))
            lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), lists], [*keep, "statistics"])

    columns = ", ".join(f"{c} {dict(documents.dtypes)[c]}" for c in keep)
    return documents.select(*keep, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(measure, f"{columns}, statistics array<double>")


def train_quality(documents: DataFrame, labels: DataFrame, max_labels: int = 20_000, trees: int = 20, depth: int = 4) -> Trees:
    """Fit trees that tell documents labelled ``quality`` 1 from those labelled 0.

    At most ``max_labels`` labels are used, those whose ids have the smallest
    hashes; rows without a label are left out. Where only one label occurs, or
    none, the trees are constant: the smoothed share of label 1.
    """
    spark = documents.sparkSession
    sample = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    rows = _with_statistics(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), ["label"])
    rows = rows.select("label", array_to_vector("statistics").alias("features")).persist()
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        zero, leaf = np.zeros(1), np.zeros(1, np.int64)
        start = np.log((counts.get(1.0, 0) + 1) / (counts.get(0.0, 0) + 1)) / 2
        return Trees(leaf, leaf, zero, leaf, leaf, zero, 0, float(start))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.3, seed=7, checkpointInterval=-1).fit(rows)
    rows.unpersist()
    path = output_dir(spark, "quality-model")
    model.save(path)
    return _flatten(spark, path, list(model.treeWeights), depth)


def score_quality(documents: DataFrame, model: Trees, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` and a score from 0 to 1 for every whole text.

    Null texts are scored as empty ones. There is one row per input row, so
    repeated rows repeat; an empty table gives an empty result.
    """
    model = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in small_batches(batches):
            scores = pa.array(model.value.scores(statistics(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), scores], [*keep, "score"])

    columns = ", ".join(f"{c} {dict(documents.dtypes)[c]}" for c in keep)
    return documents.select(*dict.fromkeys((*keep, "text"))).mapInArrow(score, f"{columns}, score double")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's id, hashed as text, falls into the fold kept for testing."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == fold


def quality_report(spark, data_dir: str) -> DataFrame:
    """Quality score of every document, from trees that learn from two thirds of the labels."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scores = score_quality(documents, train_quality(documents, labels.where(~held_out(3, 1))))
    return scores.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
