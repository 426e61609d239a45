"""Windows that occur more than once in a corpus, found without shuffling every window.

Each window is represented by its smallest gram hash (its minimiser), which
equal windows share. Consecutive windows with one minimiser form a run, so a
corpus has far fewer runs than windows. Whole runs are compared first, then
shorter ones, and single windows only where a run as a whole has no equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.arrays import minimisers, mix, prefix_sums, range_hashes, rolling, small_batches
from smogline.llm.documents import same_document
from smogline.llm.sketches import MAX_BITS, bitmap, cells_of, holds
from smogline.sources.tables import output_dir, write_parquet

# Gives, for each block of an Arrow batch: the batch, a hash per unit (word or byte), the
# document of each unit, and where in the block each document begins.
Blocks = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]]
ROW = "doc_id bigint, text_hash bigint, start bigint"


def window_runs(values: np.ndarray, owner: np.ndarray, window: int, gram: int):
    """Runs of windows that share a minimiser, and the hash of every occurrence of a minimiser.

    ``owner`` numbers the document of each value; no window crosses documents.
    Returns starts and stops of the runs, their minimisers, and the occurrences with their places.
    """
    n = len(values) - window + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64), none
    grams = rolling(prefix_sums(values), gram)
    valid = owner[:n] == owner[window - 1 :]
    least, chosen = minimisers(grams, window - gram + 1, valid)
    turns = np.flatnonzero((least[1:] != least[:-1]) | (valid[1:] != valid[:-1])) + 1
    starts, stops = np.concatenate(([0], turns)), np.concatenate((turns, [n]))
    kept = valid[starts]
    places = np.flatnonzero(chosen)
    return starts[kept], stops[kept], least[starts[kept]], grams[places], places


class Anchors:
    """Where the minimisers of a block stand, to look up those of a run."""

    def __init__(self, occurrences: np.ndarray, places: np.ndarray, last_place: int):
        self.hashes, rank = np.unique(occurrences, return_inverse=True)
        self.places, self.last_place = places, last_place
        self.step = int(places[-1]) + last_place + 2 if len(places) else 1
        self.codes = np.sort(rank * self.step + places)

    def _first(self, least: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.codes, np.searchsorted(self.hashes, least) * self.step + starts)

    def several(self, starts: np.ndarray, stops: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Whether the windows of each run hold more than one occurrence of their minimiser."""
        return self._first(least, stops + self.last_place) - self._first(least, starts) > 1

    def single(self, starts: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The place of the minimiser in the window at each start, or -1 if it occurs there more than once."""
        first = self._first(least, starts)
        twice = self._first(least, starts + self.last_place + 1) - first > 1
        return np.where(twice, -1, self.codes[first] % self.step)


def shorter_runs(sums: np.ndarray, anchors: Anchors, starts: np.ndarray, stops: np.ndarray, least: np.ndarray, window: int, size: int):
    """Cut runs into pieces of at most ``size`` windows, at places counted from the minimiser.

    Returns starts, stops, the hash of what all windows of such a piece share, whether a piece may hold equal
    windows itself, and the run that each comes from. Equal windows lie in pieces with equal hashes. Windows
    that hold their minimiser more than once stay together under its hash.
    """
    if not len(starts):
        return starts, stops, least, np.zeros(0, bool), starts
    last_place = anchors.last_place
    # First where another occurrence of the minimiser enters or leaves the window.
    cuts = np.unique(np.concatenate((anchors.places + 1, anchors.places - last_place, starts)))
    inside = np.searchsorted(starts, cuts, "right") - 1
    kept = (inside >= 0) & (cuts < stops[inside])
    cuts, inside = cuts[kept], inside[kept]
    places = anchors.single(cuts, least[inside])
    new = np.concatenate(([True], (places[1:] != places[:-1]) | (inside[1:] != inside[:-1])))
    cuts, inside, places = cuts[new], inside[new], places[new]
    ends = np.minimum(np.append(cuts[1:], stops[-1]), stops[inside])
    # Then at every ``size``-th place.
    origin = np.where(places < 0, cuts, places - last_place)
    step = np.where(places < 0, ends - cuts, size)
    low, high = (cuts - origin) // step, (ends - 1 - origin) // step
    each = np.repeat(np.arange(len(cuts)), high - low + 1)
    turn = np.arange(len(each)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[each]
    begin = origin[each] + turn * step[each]
    several = places[each] < 0
    keys = least[inside[each]].copy()
    keys[~several] = range_hashes(sums, begin[~several] + size - 1, begin[~several] + window)
    return np.maximum(begin, cuts[each]), np.minimum(begin + step[each], ends[each]), keys, several, inside[each]


def _passes(bitmaps: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    passes = np.ones(len(keys), bool)
    for row, bits in enumerate(bitmaps):
        passes &= holds(bits, cells_of(keys, row, MAX_BITS))
    return passes


def repeated_spans(rows: DataFrame, blocks: Blocks, window: int, gram: int, frequent: list[np.ndarray], sizes: tuple[int, ...] = ()) -> DataFrame:
    """Per document, the spans covered by windows that occur more than once.

    ``frequent`` has a bitmap per sketch row of the minimisers that occur more
    than once. A run with an equal is settled. The next level cuts the others into
    pieces of the next of ``sizes`` windows, and compares them with each other and
    with one copy of every settled run that may share windows with them; the last
    level compares single windows. Counts are aggregated before the shuffle,
    so a window that a third of all documents share is one row per task.
    """
    spark = rows.sparkSession
    folder = output_dir(spark, "repeats")
    frequent = spark.sparkContext.broadcast(frequent)
    # Per finished level: the runs without an equal, and the copies of settled runs to compare them with.
    chosen = []

    def runs_at(level: int, batch, values, owner, first) -> tuple:
        """Starts, stops, keys, hashes, names, weights and whether equal windows may lie within, of the runs to compare at a level.

        Settled runs weigh 2.
        """
        sums = prefix_sums(values)
        texts = batch.column("text_hash").to_numpy().view(np.uint64)
        starts, stops, least, *found = window_runs(values, owner, window, gram)
        anchors = Anchors(*found, window - gram)
        kept = _passes(frequent.value, least)
        starts, stops, least = starts[kept], stops[kept], least[kept]
        keys, several = least, anchors.several(starts, stops, least)
        weights = np.ones(len(starts), np.int64)
        for k in range(level + 1):
            hashes = range_hashes(sums, starts, stops + window - 1)
            names = mix(hashes ^ mix(texts[owner[starts]] + (starts - first[owner[starts]]).astype(np.uint64)))
            if k == len(chosen):
                break
            loose, copies = (holds(bits, cells_of(names, 0, MAX_BITS)) for bits in chosen[k].value)
            weights[~loose] = 2
            kept = loose | copies
            starts, stops, least, keys, hashes, names, weights, several = (
                x[kept] for x in (starts, stops, least, keys, hashes, names, weights, several)
            )
            if k < len(sizes):
                starts, stops, keys, several, parents = shorter_runs(sums, anchors, starts, stops, least, window, sizes[k])
                least, weights = least[parents], weights[parents]
        return starts, stops, keys, hashes, names, weights, several

    def batch_of(batch, owner, first, starts, names: list[str], columns: list) -> pa.RecordBatch:
        documents = owner[starts]
        ids = [batch.column(c).take(pa.array(documents)) for c in ("doc_id", "text_hash")]
        return pa.RecordBatch.from_arrays([*ids, pa.array(starts - first[documents]), *map(pa.array, columns)], ["doc_id", "text_hash", "start", *names])

    def runs_of(level: int):
        def runs(batches):
            for batch, values, owner, first in blocks(batches):
                starts, stops, keys, hashes, names, weights, several = runs_at(level, batch, values, owner, first)
                columns = [stops - starts + window - 1, keys.view(np.int64), hashes.view(np.int64), cells_of(names, 0, MAX_BITS), weights, several]
                yield batch_of(batch, owner, first, starts, ["size", "key", "run", "name", "weight", "several"], columns)

        return runs

    spans = []
    for level in range(len(sizes) + 1):
        kind = f"{ROW}, size bigint, key bigint, run bigint, name bigint, weight bigint, several boolean"
        runs = write_parquet(rows.mapInArrow(runs_of(level), kind), f"{folder}/{level}")
        known = runs.groupBy("run", "key").agg(F.sum("weight").alias("n"), F.min("name").alias("name"), F.max("several").alias("several"))
        known = write_parquet(known, f"{folder}/{level}-known")
        settled = runs.where("weight = 1").join(known.where("n > 1"), "run", "left_semi")
        spans.append(settled.select("doc_id", "text_hash", "start", "size"))
        # Equal windows have equal keys: a run alone with its key has none, unless they lie within the run itself.
        alone = known.groupBy("key").agg(F.sum("n").alias("all"), F.max("several").alias("several")).where("all = 1 and not several")
        loose = known.where("n = 1").join(alone, "key", "left_anti")
        copies = known.where("n > 1").join(loose.select("key").distinct(), "key", "left_semi")
        chosen.append(spark.sparkContext.broadcast([bitmap(x.select(F.col("name").alias("cell")), MAX_BITS) for x in (loose, copies)]))

    def windows(batches):
        for batch, values, owner, first in blocks(batches):
            starts, stops, _, _, _, weights, _ = runs_at(len(sizes), batch, values, owner, first)
            lengths = stops - starts
            bounds = np.concatenate(([0], np.cumsum(lengths)))
            each = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)
            hashes = pa.array(range_hashes(prefix_sums(values), each, each + window).view(np.int64))
            yield batch_of(batch, owner, first, starts, ["weight", "windows"], [weights, pa.ListArray.from_arrays(bounds.astype(np.int32), hashes)])

    last = write_parquet(rows.mapInArrow(windows, f"{ROW}, weight bigint, windows array<bigint>"), f"{folder}/windows")
    counts = last.select("weight", F.explode("windows").alias("hash")).groupBy("hash").agg(F.sum("weight").alias("n"))
    repeated = write_parquet(counts.where("n > 1").select("hash"), f"{folder}/repeated")
    cell = F.col("hash").bitwiseAND((1 << MAX_BITS) - 1).alias("cell")
    likely = spark.sparkContext.broadcast(bitmap(repeated.select(cell), MAX_BITS))

    def places(batches):
        """The windows that may be repeated, so that few others are shuffled to meet the exact hashes."""
        for batch in batches:
            windows = batch.column("windows")
            lengths, hashes = windows.value_lengths().to_numpy(), windows.flatten().to_numpy()
            kept = np.flatnonzero(holds(likely.value, cells_of(hashes.view(np.uint64), 0, MAX_BITS)))
            run = np.repeat(np.arange(len(lengths)), lengths)[kept]
            place = kept - (np.cumsum(lengths) - lengths)[run]
            ids = [batch.column(c).take(pa.array(run)) for c in ("doc_id", "text_hash")]
            starts = batch.column("start").to_numpy()[run] + place
            yield pa.RecordBatch.from_arrays([*ids, pa.array(starts), pa.array(hashes[kept])], ["doc_id", "text_hash", "start", "hash"])

    found = last.where("weight = 1").select("doc_id", "text_hash", "start", "windows").mapInArrow(places, f"{ROW}, hash bigint").join(repeated, "hash", "left_semi")
    spans.append(found.select("doc_id", "text_hash", "start", F.lit(window).cast("long").alias("size")))
    every = spans[0]
    for part in spans[1:]:
        every = every.unionByName(part)
    grouped = every.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    return write_parquet(grouped, f"{folder}/spans")


def cut_texts(rows: DataFrame, spans: DataFrame, cut: Callable, schema: str) -> DataFrame:
    """Apply ``cut`` to Arrow batches of doc_id, text and spans; only texts with spans are shuffled to meet them."""
    cell = F.col("text_hash").bitwiseAND((1 << MAX_BITS) - 1).alias("cell")
    touched = rows.sparkSession.sparkContext.broadcast(bitmap(spans.select(cell).distinct(), MAX_BITS))

    def part(wanted: bool):
        def choose(batches):
            for batch in small_batches(batches):
                cells = batch.column("text_hash").to_numpy() & ((1 << MAX_BITS) - 1)
                yield batch.filter(pa.array(holds(touched.value, cells) == wanted))

        return rows.mapInArrow(choose, "doc_id bigint, text_hash bigint, text string")

    some = part(True)
    joined = some.join(spans, same_document(some, spans), "left").select(some["doc_id"], "text", "spans")
    none = F.lit(None).cast(spans.schema["spans"].dataType).alias("spans")
    return joined.mapInArrow(cut, schema).unionByName(part(False).select("doc_id", "text", none).mapInArrow(cut, schema))


def covered(spans: pa.Scalar, n: int) -> np.ndarray:
    """Which of n places an array of spans covers; a null array covers none."""
    depth = np.zeros(n + 1, np.int64)
    if spans.is_valid:
        starts, sizes = (spans.values.field(c).to_numpy() for c in ("start", "size"))
        np.add.at(depth, starts, 1)
        np.add.at(depth, starts + sizes, -1)
    return np.cumsum(depth[:-1]) > 0
