"""Find benchmark passages in training documents by winnowed fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.arrays import LOWER, minimisers, prefix_sums, rolling, small_batches, span_hashes, spans_of, text_bytes
from smogline.llm.documents import texts
from smogline.llm.sketches import MAX_BITS, bitmap, cells_of, holds
from smogline.sources.tables import output_dir, read_table, write_parquet

# Digits, lower-case letters and every byte of a non-ASCII character.
WORD = np.zeros(256, bool)
WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

FOUND = "array<struct<start: bigint, width: bigint, print: bigint, hash: bigint>>"
MAX_BROADCAST_LINKS = 200_000


def _words(batch: pa.RecordBatch):
    data, bounds = text_bytes(batch.column("text"))
    data = LOWER[data]
    starts, ends = spans_of(WORD[data])
    first = np.searchsorted(starts, bounds)
    return span_hashes(data, starts, ends), np.repeat(np.arange(len(bounds) - 1), np.diff(first)), first


def _windows(sums: np.ndarray, owner: np.ndarray, width: int, gram: int):
    """Places of all windows within one document, their fingerprints and their full hashes."""
    hashes = rolling(sums, width)
    valid = owner[: len(hashes)] == owner[width - 1 :]
    gram = min(gram, width)
    prints = minimisers(rolling(sums, gram), width - gram + 1, valid)[0] if len(hashes) else hashes
    places = np.flatnonzero(valid)
    return places, prints[places] ^ np.uint64(width), hashes[places]


def _found(batch: pa.RecordBatch, first, owner, parts: list[tuple]) -> pa.RecordBatch:
    """One row per text: its word count and its windows from ``parts``, (width, places, prints, hashes) each."""
    places = np.concatenate([p[1] for p in parts])
    order = np.argsort(places, kind="stable")
    places = places[order]
    widths = np.concatenate([np.full(len(p[1]), p[0]) for p in parts])[order]
    prints, hashes = (np.concatenate([p[k] for p in parts])[order].view(np.int64) for k in (2, 3))
    fields = [pa.array(x) for x in (places - first[owner[places]], widths, prints, hashes)]
    windows = pa.StructArray.from_arrays(fields, ["start", "width", "print", "hash"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(places, first).astype(np.int32)), windows)
    return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(first)), lists], ["id", "n_words", "windows"])


def _item_windows(benchmark: DataFrame, width: int, gram: int) -> DataFrame:
    """Every window of every item: ``width`` words, or the whole item where it has fewer."""

    def cut(batches):
        for batch in small_batches(batches):
            values, owner, first = _words(batch)
            sums, lengths = prefix_sums(values), np.diff(first)
            parts = []
            for n in (*np.unique(lengths[(lengths > 0) & (lengths < width)]).tolist(), width):
                places, prints, hashes = _windows(sums, owner, n, gram)
                kept = (lengths[owner[places]] == n) | (n == width)
                parts.append((n, places[kept], prints[kept], hashes[kept]))
            yield _found(batch, first, owner, parts)

    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("id"),
        F.concat(F.coalesce(F.col("text"), F.lit("")), F.lit(" ")).alias("text"),
    )
    rows = items.mapInArrow(cut, f"id string, n_words bigint, windows {FOUND}")
    return rows.select(F.col("id").alias("item_id"), F.inline("windows")).drop("start").distinct()


def find_contamination(documents: DataFrame, benchmark: DataFrame, width: int = 10, gram: int = 5) -> DataFrame:
    """Mark the document words that lie in any ``width``-word window of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
    An item shorter than a window is one window as a whole.

    Returns one row per input row: doc_id, n_words, n_hit (words inside a hit),
    items (sorted ids, as strings, of items with a window in the document) and
    spans of the hits in words.

    Each window keeps the smallest hash of its ``gram``-word sequences. A window
    that stands in both tables has the same fingerprint in both, so the
    fingerprint join loses no shared window; its hits are extended to whole
    windows, which must be equal.

    Null and empty texts have no words and are never hit. Repeated rows each get
    a row. A null item id counts as the id "null". Empty tables are allowed;
    other columns are ignored.
    """
    spark = documents.sparkSession
    links = write_parquet(_item_windows(benchmark, width, gram), output_dir(spark, "benchmark-windows"))
    widths = sorted(row.width for row in links.select("width").distinct().collect())
    cells = links.select(F.expr(f"`print` & {(1 << MAX_BITS) - 1}").alias("cell")).distinct()
    known = spark.sparkContext.broadcast(bitmap(cells, MAX_BITS))

    def fingerprints(batches):
        for batch in small_batches(batches):
            values, owner, first = _words(batch)
            sums = prefix_sums(values)
            parts = [(width, *(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64)))]
            for n in widths:
                places, prints, hashes = _windows(sums, owner, n, gram)
                kept = holds(known.value, cells_of(prints, 0, MAX_BITS))
                parts.append((n, places[kept], prints[kept], hashes[kept]))
            yield _found(batch, first, owner, parts)

    rows = texts(documents, end=" ").select(F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("id"), "text")
    prints = rows.mapInArrow(fingerprints, f"id struct<doc_id: bigint, row: bigint>, n_words bigint, windows {FOUND}")
    items = links.groupBy("width", "print", "hash").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    if links.count() <= MAX_BROADCAST_LINKS:
        items = F.broadcast(items)
    hits = prints.select("id", "n_words", F.inline_outer("windows")).join(items, ["width", "print", "hash"], "left")
    span = F.when(F.col("items").isNotNull(), F.struct("start", (F.col("start") + F.col("width")).alias("stop")))
    merged = hits.groupBy("id", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.sort_array(F.collect_set(span)).alias("spans"),
    )
    n_hit = F.expr(
        "aggregate(spans, named_struct('n', 0L, 'stop', 0L), (a, s) -> named_struct("
        "'n', a.n + greatest(0L, s.stop - greatest(a.stop, s.start)), 'stop', greatest(a.stop, s.stop)), a -> a.n)"
    )
    return merged.select("id.doc_id", "n_words", n_hit.alias("n_hit"), "items", "spans")


def contamination_report(spark, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document: words hit, and how many items, with a digest of their ids."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
