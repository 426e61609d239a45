"""Near duplicates by weighted minimum hashes of word shingles, banded and then compared exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.arrays import LOWER, SPACES, mix, prefix_sums, range_hashes, small_batches, span_hashes, spans_of, text_bytes
from smogline.llm.sketches import MAX_BITS, bitmap, holds
from smogline.sources.tables import output_dir, read_table, write_parquet

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(0xD6E8FEB86659FD93)
# Texts of a bucket that all others are compared with in one turn, after the first turn with one.
LEADERS = 8
# Turns with leaders, which join large groups cheaply before all remaining pairs are looked at.
TURNS = 2
# Numbers of 64 bits in the parity sketch of a text's shingles.
SKETCH = 16
# Cells that count shingles, to order them from rare to frequent.
CELLS = 1 << 20


def shingles(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of ``width`` words; a text of fewer words, but not none, is one run.

    Every text must end in white space.
    """
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends = spans_of(~SPACES[data])
    sums = prefix_sums(span_hashes(data, starts, ends))
    first = np.searchsorted(starts, bounds)
    count = np.where(np.diff(first) > 0, np.maximum(np.diff(first) - width + 1, 1), 0)
    owner = np.repeat(np.arange(len(count)), count)
    begin = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]
    return range_hashes(sums, begin, np.minimum(begin + width, first[owner + 1])), owner


def _weighted(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different hashes of each text, their texts, and how often each occurs there."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.flatnonzero(np.concatenate((np.ones(min(len(hashes), 1), bool), (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))))
    return hashes[new], owner[new], np.diff(np.append(new, len(hashes)))


def bag_signatures(hashes: np.ndarray, owner: np.ndarray, weights: np.ndarray, n: int, slots: int) -> np.ndarray:
    """BagMinHash signatures of n weighted sets; two agree in a slot as often as their weighted Jaccard similarity.

    The weight axis is cut at 1, 2, 4, 8, ... Every element has a Poisson process
    on each part up to its weight, whose points have a time, a whole position on
    the weight axis and a slot. Points above the element's weight do not count,
    and each slot keeps its earliest time. A process ends when its next point is
    too late for every slot of its set.
    """
    parts = np.ceil(np.log2(weights)).astype(np.int64) + 1
    element = np.repeat(np.arange(len(hashes)), parts)
    part = np.arange(len(element)) - np.repeat(np.cumsum(parts) - parts, parts)
    low = np.where(part > 0, 1 << np.maximum(part - 1, 0), 0)
    rate = np.maximum(low, 1).astype(np.float64)
    state = mix(hashes[element] + part.astype(np.uint64) * _PLACE)
    owner, weight = owner[element], weights[element]
    time = np.zeros(len(element))
    earliest = np.full((n, slots), np.inf)
    latest = np.full(n, np.inf)
    while len(state):
        state = mix(state + _STEP)
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / 2**53) / rate
        useful = time < latest[owner]
        state, time, owner, weight, low, rate = (x[useful] for x in (state, time, owner, weight, low, rate))
        place = mix(state ^ _PLACE)
        counts = low + ((place >> np.uint64(32)) % rate.astype(np.uint64)).astype(np.int64) < weight
        slot = ((place & np.uint64(0xFFFFFFFF)) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(earliest.reshape(-1), (owner * slots + slot)[counts], time[counts])
        open_ = np.unique(owner)
        latest[open_] = earliest[open_].max(axis=1)
    return earliest.astype(np.float32).view(np.uint32)


def _band_keys(documents: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """One hash per band of every text's signature; texts without words have none."""

    def sign(batches):
        for batch in small_batches(batches):
            n = batch.num_rows
            hashes, owner, weights = _weighted(*shingles(batch.column("text"), width))
            signatures = bag_signatures(hashes, owner, weights, n, bands * rows).astype(np.uint64).reshape(n * bands, rows)
            keys = np.tile(np.arange(bands, dtype=np.uint64), n)
            for k in range(rows):
                keys = mix(keys * _STEP + signatures[:, k])
            filled = np.bincount(owner, minlength=n) > 0
            bounds = np.concatenate(([0], np.cumsum(filled * bands))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[np.repeat(filled, bands)].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("node"), lists], ["doc_id", "node", "bands"])

    return documents.mapInArrow(sign, "doc_id bigint, node binary, bands array<bigint>")


def _shingle_sets(documents: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The shingles of the texts in ``nodes`` as sets; the k-th occurrence of a shingle is an element of its own.

    ``sketch`` has one bit per cell of hashed shingles: whether an odd number of them fall there.
    """
    cell = F.conv(F.substring(F.hex("node"), 1, 8), 16, 10).cast("long").bitwiseAND((1 << MAX_BITS) - 1)
    wanted = documents.sparkSession.sparkContext.broadcast(bitmap(nodes.select(cell.alias("cell")).distinct(), MAX_BITS))

    def collect(batches):
        for batch in small_batches(batches):
            heads = np.array([int.from_bytes(x.as_py()[:4], "big") for x in batch.column("node")], np.int64)
            batch = batch.filter(pa.array(holds(wanted.value, heads & ((1 << MAX_BITS) - 1))))
            hashes, owner, weights = _weighted(*shingles(pa.concat_arrays([batch.column("text")]), width))
            element = np.repeat(np.arange(len(hashes)), weights)
            turn = np.arange(len(element)) - np.repeat(np.cumsum(weights) - weights, weights)
            values = mix(hashes[element] + turn.astype(np.uint64) * _STEP).astype(np.uint32).view(np.int32)
            bounds = np.searchsorted(owner[element], np.arange(batch.num_rows + 1)).astype(np.int32)
            cells = values.view(np.uint32).astype(np.int64) % (SKETCH * 64)
            sketch = np.zeros(batch.num_rows * SKETCH, np.uint64)
            np.bitwise_xor.at(sketch, owner[element] * SKETCH + cells // 64, np.uint64(1) << (cells % 64).astype(np.uint64))
            starts = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * SKETCH)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(values)), pa.ListArray.from_arrays(starts, pa.array(sketch.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), *lists], ["node", "shingles", "sketch"])

    return documents.select("node", "text").mapInArrow(collect, "node binary, shingles array<int>, sketch array<bigint>").dropDuplicates(["node"])


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, its smallest connected node, for every node of the links (a, b).

    Each turn takes the smallest label among a node's neighbours, then the label
    of that label, so long chains shorten by half. Tables stay in the cluster.
    """
    folder = output_dir(links.sparkSession, "components")
    both = write_parquet(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{folder}/links")
    labels = write_parquet(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), f"{folder}/0")
    turn = 0
    while True:
        turn += 1
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        nearest = labels.join(near, labels["node"] == near["a"]).select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = nearest.join(jump, "next").select("node", F.least("next", "further").alias("component"), (F.least("next", "further") != F.col("component")).alias("moved"))
        labels = write_parquet(moved, f"{folder}/{turn}")
        if not labels.where("moved").limit(1).count():
            return labels.select("node", "component")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose multisets of shingles overlap enough, with all their columns.

    Sizes and sketches first rule out most other pairs: two sketches differ in no
    more bits than there are shingles in only one of the texts.
    """
    columns = pairs.columns
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    brief = sets.select("node", F.size("shingles").alias("size"), "sketch")
    pairs = pairs.join(brief.toDF("a", "m", "p"), "a").join(brief.toDF("b", "n", "q"), "b")
    apart = F.expr(" + ".join(f"bit_count(p[{k}] ^ q[{k}])" for k in range(SKETCH)))
    near = apart * (1 + similarity) <= (F.col("m") + F.col("n")) * (1 - similarity) + 1e-6
    pairs = pairs.where((F.least("m", "n") >= F.greatest("m", "n") * similarity) & near).select(columns)
    shared = F.size(F.array_intersect("left", "right"))
    enough = shared >= (F.size("left") + F.size("right") - shared) * similarity
    return pairs.join(left, "a").join(right, "b").where(enough).select(columns)


def _rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of every set, so many that two similar sets have one of them in common.

    ``place`` is the shingle's place in its set, from rare to frequent. Counts are
    kept per cell of hashed shingles; any order that all sets share gives whole results.
    """

    def count(batches):
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("shingles").flatten().to_numpy().view(np.uint32) % CELLS, minlength=CELLS)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    found = sets.select("shingles").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[found.column(0).to_numpy()] = found.column(1).to_numpy()
    counts = sets.sparkSession.sparkContext.broadcast(counts)

    def choose(batches):
        for batch in small_batches(batches, "shingles", 1 << 20):
            values = batch.column("shingles").flatten().to_numpy()
            sizes = batch.column("shingles").value_lengths().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            n = counts.value[values.view(np.uint32) % CELLS]
            order = np.lexsort((values, n, owner))
            place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            # A shingle that is alone in its cell is in no other set.
            chosen = (place <= (sizes - np.ceil(sizes * similarity - 1e-6))[owner]) & (n[order] > 1)
            owner = pa.array(owner[chosen])
            columns = batch.column("node").take(owner), batch.column("component").take(owner), pa.array(sizes).take(owner)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(values[order][chosen]), pa.array(place[chosen])], ["node", "component", "size", "shingle", "place"])

    return sets.select("node", "component", "shingles").mapInArrow(choose, "node binary, component binary, size bigint, shingle int, place bigint")


def _leader_pairs(labelled: DataFrame, turn: int) -> DataFrame:
    """The texts of every bucket with several groups, each with leaders from other groups of the bucket."""
    # Random texts mostly lead from large groups, random groups mostly from small ones; both find links that the other misses.
    draws = [F.xxhash64(column, F.lit(turn), F.lit(k)) for k in range(LEADERS // 2 if turn else 1) for column in (("node", "component") if turn else ("node",))]
    firsts = [F.min(F.struct(draw.alias("order"), F.col("node").alias("leader"), F.col("component").alias("led"))) for draw in draws]
    leaders = labelled.groupBy("band").agg(F.array(*firsts).alias("firsts"), F.min("component").alias("low"), F.max("component").alias("high"))
    leaders = leaders.where("low != high").select("band", F.explode("firsts").alias("first")).select("band", "first.*")
    pairs = labelled.join(leaders, "band").where("component != led")
    if turn:
        return pairs.select("node", "component", "leader", "led")
    # One leader per text joins most of every large group, so that later turns have few pairs.
    return pairs.groupBy("node", "component").agg(F.min_by(F.struct("leader", "led"), "order").alias("first")).select("node", "component", "first.*")


def _open_pairs(labelled: DataFrame, sets: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Every pair of texts from different groups that can be similar enough, among the texts of buckets with several groups.

    Similar texts share one of their rarest shingles, and from the first that they
    share on, both have enough shingles left. Texts of the largest group under a
    shingle are paired only with those of other groups.
    """
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    texts = labelled.join(mixed, "band", "left_semi").select("node", "component").distinct()
    rare = write_parquet(_rare_shingles(write_parquet(sets.join(texts, "node"), f"{folder}/open"), similarity), f"{folder}/rare")
    groups = rare.groupBy("shingle", "component").count().groupBy("shingle")
    groups = groups.agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    rare = rare.join(groups.select("shingle", "largest"), "shingle")
    ones = rare.where("component != largest").select("shingle", "node", "component", F.col("size").alias("m"), F.col("place").alias("i"))
    others = rare.select("shingle", F.col("node").alias("leader"), F.col("component").alias("led"), F.col("size").alias("n"), F.col("place").alias("j"))
    left = F.least(F.col("m") - F.col("i"), F.col("n") - F.col("j"))
    enough = left * (1 + similarity) >= (F.col("m") + F.col("n")) * similarity - 1e-6
    return ones.join(others, "shingle").where((F.col("component") != F.col("led")) & enough).select("node", "component", "leader", "led")


def near_duplicates(documents: DataFrame, similarity: float = 0.8, width: int = 5, bands: int = 20, rows: int = 5) -> DataFrame:
    """Group documents whose multisets of ``width``-word shingles have a Jaccard similarity of 0.8 or more.

    Returns one row per input row: doc_id, node (the text's MD5), class_id (the smallest
    doc_id of the group), class_size, and kept, which marks one row of each group.

    Equal texts are one node. Texts that agree in a band of their signatures
    share a bucket. Each is first compared with a few leaders of the bucket, which
    joins most of every large group. Then all texts of buckets that still hold different
    groups are compared, except pairs whose sizes and rarest shingles rule a link out, so
    no link within a bucket is lost. Links join groups, so a group may hold documents
    that are alike only through others.

    A-Z are lower-cased and white space separates words. Texts without words,
    null ones too, are alike only when equal. Repeated rows are copies. An empty
    table gives an empty result; other columns are ignored.
    """
    spark = documents.sparkSession
    folder = output_dir(spark, "near-duplicates")
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.md5(text)).alias("node"), F.concat(text, F.lit(" ")).alias("text"))
    signed = write_parquet(_band_keys(texts, width, bands, rows), f"{folder}/signatures")
    members = signed.select(F.explode("bands").alias("band"), "node").distinct()
    sizes = members.groupBy("band").count().where("count > 1")
    buckets = write_parquet(members.join(sizes, "band", "left_semi"), f"{folder}/buckets")
    sets = write_parquet(_shingle_sets(texts, buckets.select("node").distinct(), width), f"{folder}/shingles")

    groups = write_parquet(buckets.select("node", F.col("node").alias("component")).distinct(), f"{folder}/groups")
    for turn in range(TURNS + 1):
        labelled = buckets.join(groups, "node")
        pairs = _leader_pairs(labelled, turn) if turn < TURNS else _open_pairs(labelled, sets, similarity, folder)
        ends = F.struct("node", "component"), F.struct(F.col("leader").alias("node"), F.col("led").alias("component"))
        pairs = pairs.select(F.least(*ends).alias("one"), F.greatest(*ends).alias("other")).distinct()
        pairs = pairs.selectExpr("one.node a", "other.node b", "one.component one", "other.component other")
        found = write_parquet(_similar(pairs, sets, similarity), f"{folder}/links-{turn}")
        if not found.isEmpty():
            # Only groups that a new link touches are joined; the others keep their label.
            joined = connected_components(found.select(F.col("one").alias("a"), F.col("other").alias("b")))
            joined = joined.withColumnsRenamed({"component": "whole", "node": "component"})
            groups = groups.join(joined, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))
            groups = write_parquet(groups, f"{folder}/groups-{turn}")

    grouped = signed.join(groups, "node", "left").select("doc_id", "node", F.coalesce("component", "node").alias("component"))
    classes = grouped.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.min(F.struct("doc_id", "node")).alias("kept"), F.count(F.lit(1)).alias("class_size"))
    return grouped.join(classes, "component").select(
        "doc_id", "node", "class_id", "class_size", F.struct("doc_id", "node").eqNullSafe(F.col("kept")).alias("kept")
    )


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "class_size", "kept")
