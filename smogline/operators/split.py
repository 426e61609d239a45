"""Exact stratified 80/20 splits and cross-validation folds that tolerate hot keys.

Rows that share a key are copies (identical rows). They are first aggregated
to one row per key with a ``copies`` count; partial aggregation collapses even
a key holding a third of all rows inside each task before the shuffle. All
ranking then happens on distinct keys:

* keys are ordered inside their class by a seeded hash of the key, whose leading
  bits divide them into buckets, so that a large class uses many tasks and the
  rows of a task are mostly sorted by comparing one number;
* a window inside each (class, bucket) gives the copies before each key, and a
  small (class, bucket) total table, broadcast under a checked size bound, gives
  the bucket offsets, so every key knows its first rank ``start`` in its class;
* the first ``quota`` ranks of a class are test rows, so a key holds
  ``n_test = clamp(quota - start, 0, copies)`` test copies;
* training ranks r = rank - quota go to fold (r mod k) + 1, so each class's
  fold sizes differ by at most one; per key, the copies per fold follow from
  its training-rank interval.

``split_rows`` gives the same hold-out split without ranking every key, where no
folds are needed.

The result depends only on the seed and the rows, never on partitioning.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.config import SEED, TEST_FRACTION
from smogline.functions.indices import label_code, label_name

# Distinct keys per (class, bucket) window partition to aim for, and bounds on buckets.
KEYS_PER_BUCKET = 1_000
MAX_BUCKET_BITS = 17
MAX_BROADCAST_ROWS = 1_000_000
# Largest number of rows one generated chunk may hold when expanding copy counts.
EXPAND_CHUNK = 100_000
# Leading hash bits by which ``split_rows`` counts rows; only one such range per class is ranked.
RANGE_BITS = 12


def bucket_bits(n_keys: int) -> int:
    return min(MAX_BUCKET_BITS, (n_keys // KEYS_PER_BUCKET).bit_length())


def holdout_quotas(class_counts: dict[str, int], test_fraction: float = TEST_FRACTION) -> dict[str, int]:
    """Test rows per class: t = ceil(f n) shared by floor, then largest remainder."""
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    t = math.ceil(Fraction(str(test_fraction)) * n)
    quotas = {c: (t * k) // n for c, k in class_counts.items()}
    missing = t - sum(quotas.values())
    by_remainder = sorted(class_counts, key=lambda c: (-((t * class_counts[c]) % n), c))
    for c in by_remainder[:missing]:
        quotas[c] += 1
    return quotas


def _by_class(class_col: str, values: dict[str, int]) -> Column:
    expr = F.lit(None).cast("bigint")
    for c, v in values.items():
        expr = F.when(F.col(class_col) == c, F.lit(v)).otherwise(expr)
    return expr


def distinct_keys(df: DataFrame, class_col: str, key_cols: list[str], carry: list[str]) -> DataFrame:
    """One row per key with its risk class, carried columns (from any copy) and ``copies``.

    Classes are aggregated as codes: with text, every row would be sorted first.
    """
    keys = df.groupBy(*key_cols).agg(
        F.first(label_code(F.col(class_col))).alias(class_col),
        *[F.first(c).alias(c) for c in carry],
        F.count(F.lit(1)).alias("copies"),
    )
    return keys.withColumn(class_col, label_name(F.col(class_col)))


def key_starts(keys: DataFrame, class_col: str, key_cols: list[str], n_keys: int, n_classes: int, seed: int = SEED) -> DataFrame:
    """Add ``start``: the rank of each key's first copy inside its class, in seeded hash order."""
    bits = bucket_bits(n_keys)
    key = [F.col(k) for k in key_cols]
    h = F.xxhash64(F.lit(seed), *key)
    hashed = keys.withColumns({"_h": h, "_bucket": F.shiftright(h, 64 - bits) if bits else F.lit(0)})
    before = Window.partitionBy("_bucket", class_col).orderBy("_h", *key_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = hashed.withColumn("_local", F.coalesce(F.sum("copies").over(before), F.lit(0)))

    totals = hashed.groupBy(class_col, "_bucket").agg(F.sum("copies").alias("_size"))
    earlier = Window.partitionBy(class_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(class_col, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    # The offset table has at most one row per (class, bucket).
    if n_classes << bits <= MAX_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    ranked = local.join(offsets, [class_col, "_bucket"], "left")
    return ranked.withColumn("start", (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_h", "_bucket", "_local", "_offset"
    )


def split_keys(
    keys: DataFrame,
    class_col: str,
    key_cols: list[str],
    class_counts: dict[str, int],
    n_keys: int,
    test_fraction: float = TEST_FRACTION,
    folds: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Per key: ``n_test`` test copies, ``n_train`` training copies and, when asked,
    ``fold_copies`` (training copies per fold, an array of ``folds`` counts)."""
    quotas = holdout_quotas(class_counts, test_fraction)
    ranked = key_starts(keys, class_col, key_cols, n_keys, len(class_counts), seed)
    quota = _by_class(class_col, quotas)
    n_test = F.least(F.greatest(quota - F.col("start"), F.lit(0)), F.col("copies"))
    out = ranked.withColumn("n_test", n_test.cast("bigint")).withColumn(
        "n_train", (F.col("copies") - F.col("n_test")).cast("bigint")
    )
    if folds:
        # Training ranks of this key: [a, a + t) with a = start + n_test - quota.
        a = F.col("start") + F.col("n_test") - quota
        t = F.col("n_train")

        def in_residue(j: int) -> Column:
            hi = F.floor((a + t - 1 - j) / F.lit(folds))
            lo = F.floor((a - 1 - j) / F.lit(folds))
            return (hi - lo).cast("bigint")

        out = out.withColumn("fold_copies", F.array(*[in_residue(j) for j in range(folds)]))
    return out.drop("start")


def split_rows(
    rows: DataFrame,
    class_col: str,
    key_cols: list[str],
    carry: list[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, dict[str, int]]:
    """The hold-out split of ``split_keys`` for rows as they lie, and the rows per class.

    In seeded hash order the test rows of a class end at one key. Row counts per hash
    range tell which range holds it, and only the keys of that range are ranked. Every
    row then is a test or a training row by its own hash, so the rows are not shuffled.
    Each row has ``n_test`` and ``n_train``, one of them 1 and the other 0; only a last
    test key with copies on both sides becomes a single row with both counts.
    """
    keys = F.struct(*key_cols)
    hashed = rows.select(class_col, *key_cols, *carry, F.xxhash64(F.lit(seed), *key_cols).alias("_h"))
    hash_range = F.shiftright("_h", 64 - RANGE_BITS)
    sizes = hashed.groupBy(class_col, hash_range.alias("range")).count().orderBy("range").collect()
    counts: dict[str, int] = {}
    for r in sizes:
        counts[r[class_col]] = counts.get(r[class_col], 0) + r["count"]

    # Test rows still wanted when the last range with test rows begins.
    wanted = {c: q for c, q in holdout_quotas(counts, test_fraction).items() if q}
    last_range: dict[str, int] = {}
    for r in sizes:
        c = r[class_col]
        if c in wanted and c not in last_range:
            if wanted[c] <= r["count"]:
                last_range[c] = r["range"]
            else:
                wanted[c] -= r["count"]

    ends = []
    if last_range:
        near = hashed.where(reduce(or_, [(F.col(class_col) == c) & (hash_range == r) for c, r in last_range.items()]))
        copies = near.groupBy(class_col, "_h", *key_cols).agg(
            *[F.first(c).alias(c) for c in carry], F.count(F.lit(1)).alias("_copies")
        )
        before = Window.partitionBy(class_col).orderBy("_h", *key_cols).rowsBetween(Window.unboundedPreceding, -1)
        left = _by_class(class_col, wanted) - F.coalesce(F.sum("_copies").over(before), F.lit(0))
        ends = copies.withColumn("_left", left).where(F.col("_left").between(1, F.col("_copies"))).collect()

    is_test = F.lit(False)
    both_sides = []
    for end in ends:
        of_class = F.col(class_col) == end[class_col]
        end_key = F.struct(*[F.lit(end[k]).cast(rows.schema[k].dataType).alias(k) for k in key_cols])
        same_hash = F.col("_h") == end["_h"]
        is_test = F.when(of_class, (F.col("_h") < end["_h"]) | (same_hash & (keys <= end_key))).otherwise(is_test)
        if end["_left"] < end["_copies"]:
            both_sides.append(end)
            hashed = hashed.where(~(of_class & same_hash & (keys == end_key)))
    n_test = is_test.cast("bigint")
    split = hashed.withColumns({"n_test": n_test, "n_train": 1 - n_test}).drop("_h")
    if both_sides:
        values = [
            (*[end[c] for c in (class_col, *key_cols, *carry)], end["_left"], end["_copies"] - end["_left"])
            for end in both_sides
        ]
        split = split.union(rows.sparkSession.createDataFrame(values, split.schema))
    return split, counts


def expand(keys: DataFrame, parts: list[tuple[str, Column]], chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Row-level output from counts: for each (label column, count expression), that many rows.

    Each key's rows are generated in chunks of at most ``chunk`` rows, and chunks
    are spread round-robin before the rows are generated, so a key with a huge
    number of copies is expanded by many tasks.
    """
    label_names = [name for name, _ in parts]
    pieces = F.array(
        *[
            F.struct(*[F.lit(name == n).alias(n) for n in label_names], count.cast("bigint").alias("_n"))
            for name, count in parts
        ]
    )
    with_pieces = keys.select("*", F.inline(pieces)).where(F.col("_n") > 0)
    chunks = with_pieces.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / F.lit(chunk)).cast("bigint")))
    ).withColumn("_size", F.least(F.lit(chunk).cast("bigint"), F.col("_n") - F.col("_chunk") * F.lit(chunk)))
    heavy = F.col("_n") > chunk
    light_rows = chunks.where(~heavy)
    heavy_rows = chunks.where(heavy).repartition(keys.sparkSession.sparkContext.defaultParallelism)
    both = light_rows.unionByName(heavy_rows)
    return both.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_size")))).drop(
        "_n", "_chunk", "_size", "_i"
    )
