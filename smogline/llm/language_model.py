"""Score texts with a context-tree-weighting model of bytes, beside a unigram model of words."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.llm.arrays import LOWER, SPACES, mix, small_batches, span_hashes, spans_of, text_bytes
from smogline.llm.quality import held_out
from smogline.sources.tables import output_dir, read_table, write_parquet

# Bytes of context; with the byte that follows, they fill a 64-bit number.
ORDER = 7
END = np.uint64(1)
# Rows of a lookup table held by every task: 12 bytes each, 16 for word counts.
MAX_TABLE = 1 << 22
MAX_FREQUENT = 1 << 20
# Leading bits of a hash that lead to its place in the table.
PREFIX_BITS = 21
# Byte sequences that a task sorts at once.
MAX_SORTED = 4 << 20
# Sequences are dealt by a hash of their last SPLIT context bytes, so that all longer contexts of a node lie in one bucket.
SPLIT = 3
BUCKET_BITS = 9
_SPREAD, _GATHER = 0x9E3779, pow(0x9E3779, -1, 1 << 24)
LOG_2 = math.log(2)


def _to_codes(values: np.ndarray) -> np.ndarray:
    """Bytes of context, the most recent first, then the byte that follows; the first three bytes are hashed.

    ``values`` hold the byte that follows, then its context, most significant byte first.
    """
    codes = (values << 8) | (values >> 56)
    return (((codes >> 40) * _SPREAD & 0xFFFFFF) << 40) | (codes & 0xFFFFFFFFFF)


def _to_values(codes: np.ndarray) -> np.ndarray:
    codes = ((codes >> 40) * _GATHER << 40) | (codes & 0xFFFFFFFFFF)
    return (codes >> 8) | (codes << 56)


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal significance together."""
    return pa.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), "zstd", asbytes=True) + len(values).to_bytes(8)


def _unpack(packed: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = []
    for p in packed:
        data = pa.decompress(memoryview(p)[:-8], int.from_bytes(p[-8:]) * size, "zstd")
        parts.append(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel())
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _grams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Code of each byte with the ORDER bytes before it, and the texts' bounds.

    Each text is followed by ORDER zero bytes: the first ends it, and all are
    the context of the next text's start. The other zeros are not predicted.
    """
    data, bounds = text_bytes(batch.column("text"))
    padded = np.concatenate((np.zeros(ORDER, np.uint8), LOWER[data]))
    values = np.ndarray(len(data), "<u8", padded, strides=(1,))
    predicted = np.ones(len(data), bool)
    for k in range(1, ORDER):
        predicted[bounds[1:] - k] = False
    return _to_codes(values[predicted]), bounds - np.arange(len(bounds)) * (ORDER - 1)


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every word and of the end of every text."""
    data, bounds = text_bytes(batch.column("text"))
    data = LOWER[data]
    inside = ~SPACES[data]
    for k in range(1, ORDER + 1):
        inside[bounds[1:] - k] = False
    starts, ends = spans_of(inside)
    n = len(bounds) - 1
    owner = np.searchsorted(bounds, starts, "right") - 1
    return np.concatenate((span_hashes(data, starts, ends), np.full(n, END))), np.concatenate((owner, np.arange(n)))


def _counted(values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal values."""
    both, n = np.concatenate(values), np.concatenate(counts)
    order = np.argsort(both, kind="stable")
    both, n = both[order], n[order]
    new = np.flatnonzero(np.concatenate(([True], both[1:] != both[:-1])))
    return both[new], np.add.reduceat(n, new)


def _count_words(rows: DataFrame) -> DataFrame:
    """How often each word hash occurs in training texts."""

    def count(batches):
        values, counts, size = [], [], 0
        for batch in small_batches(batches):
            different, n = np.unique(_words(batch)[0], return_counts=True)
            values.append(different)
            counts.append(n)
            size += len(different)
            if size > MAX_TABLE // 2:
                different, n = _counted(values, counts)
                if len(different) > MAX_TABLE // 4:
                    yield pa.RecordBatch.from_arrays([pa.array(different.view(np.int64)), pa.array(n)], ["value", "n"])
                    different, n = different[:0], n[:0]
                values, counts, size = [different], [n], len(different)
        if size:
            different, n = _counted(values, counts)
            yield pa.RecordBatch.from_arrays([pa.array(different.view(np.int64)), pa.array(n)], ["value", "n"])

    counted = rows.where("training").select("text").mapInArrow(count, "value bigint, n bigint")
    return counted.groupBy("value").agg(F.sum("n").alias("n"))


GRAMS = "bucket int, codes binary, n binary"


def _dealt(codes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Sorted codes and their counts, one row per bucket."""
    edges = np.searchsorted(codes, np.arange(1, 1 << BUCKET_BITS, dtype=np.uint64) << (64 - BUCKET_BITS))
    edges = np.concatenate(([0], edges, [len(codes)]))
    full = np.flatnonzero(np.diff(edges))
    columns = [pa.array([_pack(part[edges[k] : edges[k + 1]]) for k in full], pa.binary()) for part in (codes, n)]
    return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *columns], ["bucket", "codes", "n"])


def _count_grams(rows: DataFrame) -> DataFrame:
    """Codes of all texts, dealt into buckets; those of other than training texts count 0 times."""

    def counted(codes, weight):
        codes.sort()
        starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
        return _dealt(codes[starts], np.diff(starts, append=len(codes)) * weight)

    def count(batches):
        # One buffer each for other and for training texts, filled before it is sorted in place.
        buffers, sizes = [np.empty(MAX_SORTED, np.uint64) for _ in range(2)], [0, 0]
        for batch in small_batches(batches):
            training = batch.column("training")
            for weight, chosen in enumerate((pc.invert(training), training)):
                codes = _grams(batch.filter(chosen))[0]
                while len(codes):
                    part = codes[: MAX_SORTED - sizes[weight]]
                    buffers[weight][sizes[weight] : sizes[weight] + len(part)] = part
                    sizes[weight] += len(part)
                    codes = codes[len(part) :]
                    if sizes[weight] == MAX_SORTED:
                        yield counted(buffers[weight], weight)
                        sizes[weight] = 0
        for weight, size in enumerate(sizes):
            if size:
                yield counted(buffers[weight][:size], weight)

    return rows.select(F.coalesce("training", F.lit(False)).alias("training"), "text").mapInArrow(count, GRAMS)


def _merge_grams(dealt: DataFrame) -> DataFrame:
    """One row per bucket, with each code once."""

    def merge(table: pa.Table) -> pa.Table:
        codes, n = _counted([_unpack(table["codes"].to_pylist(), np.uint64)], [_unpack(table["n"].to_pylist(), np.int64)])
        return pa.table({"bucket": table["bucket"][:1], "codes": pa.array([_pack(codes)]), "n": pa.array([_pack(n)])})

    return dealt.groupBy("bucket").applyInArrow(merge, GRAMS)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, exact to about 1e-15 for the large values it serves."""
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3)


_SMALL = 1 << 12
_HALVES, _WHOLES = (np.array([math.lgamma(k + shift) for k in range(_SMALL)]) for shift in (0.5, 1.0))


def _estimate(counts: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov estimate of sequences with these zeros and ones."""

    def look_up(table, n, shift):
        found = table[np.minimum(n, _SMALL - 1)]
        large = np.flatnonzero(n >= _SMALL)
        found[large] = _log_gamma(n[large] + shift)
        return found

    return look_up(_HALVES, counts[0], 0.5) + look_up(_HALVES, counts[1], 0.5) - look_up(_WHOLES, counts[0] + counts[1], 1.0) - math.log(math.pi)


def _climb(decisions: np.ndarray, contexts: np.ndarray, counts: np.ndarray, below: np.ndarray | None, shifts: list[int]):
    """Weigh the nodes of context trees from long to short contexts.

    Rows are sorted by decision and context. Each shift leads to the next
    shorter contexts; ``below`` is the weight of longer ones, None at the leaves.
    Returns the levels for ``_descend`` and the nodes of the last one.
    """
    levels = []
    for shift in shifts:
        contexts = contexts >> shift
        starts = np.flatnonzero(np.concatenate(([True], (contexts[1:] != contexts[:-1]) | (decisions[1:] != decisions[:-1]))))
        sizes = np.diff(np.append(starts, len(contexts)))
        counts = np.add.reduceat(counts, starts, axis=1)
        own = _estimate(counts)
        if below is None:
            below, share = own, np.ones(len(own))
        else:
            below = np.logaddexp(own, np.add.reduceat(below, starts)) - LOG_2
            share = np.exp(own - below - LOG_2)
        levels.append((sizes, share, (counts[1] + 0.5) / (counts[0] + counts[1] + 1.0)))
        decisions, contexts = decisions[starts], contexts[starts]
    return levels, decisions, contexts, counts, below


def _descend(levels: list, one: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of a one, from short to long contexts, and the share left to still longer ones."""
    for sizes, share, rate in reversed(levels):
        one, left = np.repeat(one + left * share * rate, sizes), np.repeat(left * (1 - share), sizes)
    return one, left


def _long_contexts(codes: np.ndarray, n: np.ndarray, order: int):
    """For each of a byte's eight decisions: places and bits of the codes, and the weighed contexts of SPLIT bytes and more."""
    shifts = [0, *([8 * (ORDER - order + 1)] + [8] * (order - SPLIT - 1) if order > SPLIT else [])]
    for k in range(8):
        decisions = ((codes & 255 | 256) >> (8 - k)).astype(np.uint8)
        places = np.argsort(decisions, kind="stable")
        ones = (codes[places] >> (7 - k) & 1).astype(np.int64)
        counts = np.stack((n[places] * (1 - ones), n[places] * ones))
        levels, decisions, contexts, counts, below = _climb(decisions[places], codes[places] >> 8, counts, None, shifts)
        recent = ((contexts >> (0 if order > SPLIT else 32)) * _GATHER & 0xFFFFFF) >> (8 * (SPLIT + 1 - min(order, SPLIT)))
        # A node of the short contexts: one byte less than the shortest context here, and the decision.
        yield places, ones, levels, recent << 8 | decisions, counts, below


def _weigh_short(nodes: DataFrame, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of a one by node under contexts of less than SPLIT bytes, and the share left to longer ones.

    There is at most one node per decision and pair of adjacent bytes, however large the corpus.
    """
    nodes = nodes.groupBy("node").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("below").alias("below"))
    node, zeros, ones, below = (c.to_numpy() for c in nodes.toArrow().columns)
    if not len(node):
        return node, below, below
    places = np.lexsort((node >> 8, node & 255))
    node = node[places]
    levels, top, *_ = _climb(node & 255, node >> 8, np.stack((zeros, ones))[:, places], below[places], [0] + [8] * (min(order, SPLIT) - 1))
    one, left = _descend(levels, np.zeros(len(top)), np.ones(len(top)))
    places = np.argsort(node)
    return node[places], one[places], left[places]


def _weigh(grams: DataFrame, order: int, kind: type) -> DataFrame:
    """Add ``logs`` to merged buckets: the natural-log probability of the last byte of every code, as numbers of ``kind``."""

    def climb(batches):
        for batch in batches:
            for codes, n in zip(batch["codes"].to_pylist(), batch["n"].to_pylist()):
                for *_, node, counts, below in _long_contexts(_unpack([codes], np.uint64), _unpack([n], np.int64), order):
                    yield pa.RecordBatch.from_arrays([pa.array(node.astype(np.int64)), *map(pa.array, (*counts, below))], ["node", "zeros", "ones", "below"])

    nodes = grams.select("codes", "n").mapInArrow(climb, "node bigint, zeros bigint, ones bigint, below double")
    short = grams.sparkSession.sparkContext.broadcast(_weigh_short(nodes, order))

    def descend(batches):
        known, one, left = short.value
        for batch in batches:
            for bucket, packed, n in zip(*(c.to_pylist() for c in batch.columns)):
                codes = _unpack([packed], np.uint64)
                logs = np.zeros(len(codes))
                for places, ones, levels, node, *_ in _long_contexts(codes, _unpack([n], np.int64), order):
                    at = np.searchsorted(known, node.astype(np.int64))
                    chance = _descend(levels, one[at], left[at])[0]
                    logs[places] += np.log(np.where(ones == 1, chance, 1 - chance))
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), *(pa.array([x], pa.binary()) for x in (packed, n, _pack(logs.astype(kind))))], ["bucket", "codes", "n", "logs"])

    return grams.select("bucket", "codes", "n").mapInArrow(descend, f"{GRAMS}, logs binary")


def weigh_contexts(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """Natural-log probability of the last byte of every gram, given those before it.

    ``grams`` has value (``order`` + 1 bytes as a number) and n, its count in the
    training texts. A byte is eight binary decisions, each with a tree of the
    contexts of 0 to ``order`` bytes. Every node has a Krichevsky-Trofimov
    estimate, and half its weight goes to its own estimate, half to the longer
    contexts below it; the counts decide what that makes of each.
    """

    def deal(batches):
        for batch in batches:
            codes = _to_codes(batch["value"].to_numpy().view(np.uint64).byteswap())
            if len(codes):
                yield _dealt(*_counted([codes], [batch["n"].to_numpy()]))

    def rows(batches):
        for batch in batches:
            for codes, logs in zip(batch["codes"].to_pylist(), batch["logs"].to_pylist()):
                values = _to_values(_unpack([codes], np.uint64)).byteswap()
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(_unpack([logs], np.float64))], ["value", "log"])

    dealt = grams.select(F.col("value").cast("long"), F.col("n").cast("long")).mapInArrow(deal, GRAMS)
    merged = write_parquet(_merge_grams(dealt), output_dir(grams.sparkSession, "context-counts"))
    return _weigh(merged, order, np.float64).select("codes", "logs").mapInArrow(rows, "value bigint, log double")


def _table(rows: DataFrame, value: Column) -> tuple[np.ndarray, np.ndarray]:
    """A bounded lookup table on the driver: sorted keys and their values."""
    found = rows.select("value", value).toArrow()
    keys, values = found.column(0).to_numpy().view(np.uint64), found.column(1).to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, default: float) -> np.ndarray:
    if not len(table[0]):
        return np.full(len(keys), default)
    places = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where(table[0][places] == keys, table[1][places], default)


def _frequent_grams(grams: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent codes for ``_find``: hashes in order, logs, and where each leading part of a hash starts."""

    def sizes(batches):
        for batch in batches:
            for n in batch["n"].to_pylist():
                size, count = np.unique(_size(_unpack([n], np.int64)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(size), pa.array(count)], ["size", "n"])

    counts = dict(grams.select("n").mapInArrow(sizes, "size bigint, n bigint").groupBy("size").agg(F.sum("n")).collect())
    least = _least(counts, MAX_TABLE)

    def choose(batches):
        for batch in batches:
            for codes, n, logs in zip(*(batch[c].to_pylist() for c in ("codes", "n", "logs"))):
                chosen = _size(_unpack([n], np.int64)) >= least
                hashes, logs = mix(_unpack([codes], np.uint64)[chosen]), _unpack([logs], np.float32)[chosen]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(logs)], ["value", "log"])

    hashes, logs = _table(grams.select("codes", "n", "logs").mapInArrow(choose, "value bigint, log float"), F.col("log"))
    starts = np.searchsorted(hashes, np.arange(1 << PREFIX_BITS, dtype=np.uint64) << (64 - PREFIX_BITS)).astype(np.int32)
    # A last entry that ends every search.
    return np.append(hashes, ~np.uint64(0)), np.append(logs, np.float32(0)), starts


def _size(n: np.ndarray) -> np.ndarray:
    """Counts on a scale of eighths of a power of two."""
    return np.floor(8 * np.log2(n + 1.0)).astype(np.int64)


def _least(counts: dict[int, int], most: int) -> int:
    """The smallest size that at most ``most`` values reach."""
    least = max(counts, default=0) + 1
    while least > 0 and sum(n for size, n in counts.items() if size >= least - 1) <= most:
        least -= 1
    return least


def _find(table: tuple[np.ndarray, np.ndarray, np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes the table has, and the log of each, 0 for others."""
    hashes, logs, starts = table
    wanted = mix(codes)
    at = starts[wanted >> (64 - PREFIX_BITS)]
    behind = np.flatnonzero(hashes[at] < wanted)
    while len(behind):
        at[behind] += 1
        behind = behind[hashes[at[behind]] < wanted[behind]]
    found = (hashes[at] == wanted) & (at < len(hashes) - 1)
    return found, np.where(found, logs[at], np.float32(0))


def _score_bytes(rows: DataFrame, grams: DataFrame) -> DataFrame:
    """Sum of the logs of every text's codes, by ``row``.

    Frequent codes are looked up in place. The others travel to their bucket,
    and their sums back to the block of texts that they came from.
    """
    table = rows.sparkSession.sparkContext.broadcast(_frequent_grams(grams))
    names = ["block", "bucket", "codes", "texts", "sums"]

    def block(ids, sums, codes, texts):
        ids, sums, codes, texts = map(np.concatenate, (ids, sums, codes, texts))
        # The row ids travel as the codes of a row without texts.
        first = int(ids[0])
        out = [(first, first % (1 << BUCKET_BITS), _pack(ids), None, _pack(sums))]
        buckets = (codes >> (64 - BUCKET_BITS)).astype(np.uint16)
        places = np.argsort(buckets, kind="stable")
        edges = np.searchsorted(buckets[places], np.arange((1 << BUCKET_BITS) + 1))
        for bucket in np.flatnonzero(np.diff(edges)):
            own = places[edges[bucket] : edges[bucket + 1]]
            out.append((first, int(bucket), _pack(codes[own]), _pack(texts[own]), None))
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    def score(batches):
        waiting, texts, rare = ([], [], [], []), 0, 0
        for batch in small_batches(batches):
            codes, bounds = _grams(batch)
            found, logs = _find(table.value, codes)
            sums = np.concatenate(([0.0], np.cumsum(logs, dtype=np.float64)))
            missing = np.flatnonzero(~found)
            owners = (np.searchsorted(bounds, missing, "right") - 1 + texts).astype(np.int32)
            for parts, new in zip(waiting, (batch["row"].to_numpy(), np.diff(sums[bounds]), codes[missing], owners)):
                parts.append(new)
            texts, rare = texts + batch.num_rows, rare + len(missing)
            if rare > MAX_SORTED // 8 or texts > MAX_SORTED // 8:
                yield block(*waiting)
                waiting, texts, rare = ([], [], [], []), 0, 0
        if texts:
            yield block(*waiting)

    def look_up(sent: pa.Table, known: pa.Table) -> pa.Table:
        codes, logs = (_unpack(known[c].to_pylist(), k) for c, k in (("codes", np.uint64), ("logs", np.float32)))
        out = []
        for start, _, wanted, texts, sums in zip(*(sent[c].to_pylist() for c in names)):
            if texts is None:
                out.append((start, wanted, None, sums))
                continue
            found = logs[np.searchsorted(codes, _unpack([wanted], np.uint64))]
            # The texts are in order.
            texts = _unpack([texts], np.int32)
            starts = np.flatnonzero(np.diff(texts, prepend=-1))
            out.append((start, None, _pack(texts[starts]), _pack(np.add.reduceat(found, starts))))
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
        columns = zip(*out) if out else ((),) * 4
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "ids", "texts", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        ids = sums = None
        texts, more = [], []
        for _, own, part, values in zip(*(parts[c].to_pylist() for c in ("block", "ids", "texts", "sums"))):
            if own is None:
                texts.append(part)
                more.append(values)
            else:
                ids, sums = _unpack([own], np.int64), _unpack([values], np.float64)
        sums = sums + np.bincount(_unpack(texts, np.int32), _unpack(more, np.float32), len(ids))
        return pa.table({"row": ids, "score": sums / math.log(10)})

    sent = rows.select("row", "text").mapInArrow(score, "block bigint, bucket int, codes binary, texts binary, sums binary")
    known = grams.select("bucket", "codes", "logs")
    found = sent.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(look_up, "block bigint, ids binary, texts binary, sums binary")
    return found.groupBy("block").applyInArrow(add, "row bigint, score double")


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under two models that learn from the rows where ``training`` holds.

    A-Z are lower-cased first. Returns one row per input row:

    - doc_id, training
    - score: byte model, context-tree weighting over 0 to 7 bytes of context, the end of the text included
    - n_tokens, n_known, train_tokens, base_score: words and the end of the text under
      unigram counts with 0.1 added; known tokens occur in the training texts

    Both models cover all training texts and grow with them. The most frequent
    words and byte sequences are looked up in tables of a bounded size; rarer ones are joined.

    A null text is an empty one, of which only the end is scored. Repeated rows
    each get a row. An empty table gives an empty result; other columns are ignored.
    """
    spark = documents.sparkSession
    folder = output_dir(spark, "language-model")
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        training.alias("training"),
        F.concat(F.coalesce("text", F.lit("")), F.lit("\0" * ORDER)).alias("text"),
    )
    grams = write_parquet(_merge_grams(_count_grams(rows)), f"{folder}/grams")
    grams = write_parquet(_weigh(grams, ORDER, np.float32), f"{folder}/logs")
    scores = _score_bytes(rows, grams)

    words = write_parquet(_count_words(rows), f"{folder}/words")
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    size = F.floor(F.log2("n")).cast("int")
    least = _least(dict(words.groupBy(size).count().collect()), MAX_FREQUENT)
    frequent = spark.sparkContext.broadcast(_table(words.where(F.col("n") >= 2**least), F.col("n").cast("double")))

    def score(batches):
        for batch in small_batches(batches):
            n = batch.num_rows
            tokens, owner = _words(batch)
            counts = _look_up(frequent.value, tokens, 0.0).astype(np.float64)
            found = counts > 0
            base = np.bincount(owner[found], np.log10(counts[found] + 0.1), n)
            rare = np.lexsort((tokens[~found], owner[~found]))
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner[~found][rare], np.arange(n + 1)).astype(np.int32)), pa.array(tokens[~found][rare].view(np.int64))
            )
            columns = (np.bincount(owner, minlength=n), np.bincount(owner[found], minlength=n), base)
            ids = [batch.column(c) for c in ("row", "doc_id", "training")]
            yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, columns), lists], ["row", "doc_id", "training", "n_tokens", "n_known", "base", "rare"])

    kind = "row bigint, doc_id bigint, training boolean, n_tokens bigint, n_known bigint, base double, rare array<bigint>"
    scored = write_parquet(rows.mapInArrow(score, kind), f"{folder}/scored")
    rare = scored.select("row", F.explode("rare").alias("value")).join(words.where(F.col("n") < 2**least), "value", "left")
    unseen = math.log10(0.1)
    rare = rare.groupBy("row").agg(F.count("n").alias("known"), F.sum(F.coalesce(F.log10(F.col("n") + 0.1), F.lit(unseen))).alias("more"))
    total = math.log10(train_tokens + 0.1 * (distinct + 1))
    return scored.drop("rare").join(rare, "row", "left").join(scores, "row").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * total).alias("base_score"),
        "score",
    )


def language_model_report(spark, data_dir: str) -> DataFrame:
    """Log10 probability of every document under models that learn from nine tenths of them."""
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out(10, 0))
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
