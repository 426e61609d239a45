"""Remove byte passages that repeat anywhere in a corpus, by a depth-limited radix sort of suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.arrays import byte_codes, small_batches, spans_of, text_bytes
from smogline.llm.documents import texts
from smogline.llm.repeats import covered, cut_texts, repeated_spans, window_runs
from smogline.llm.sketches import MAX_BITS, bitmap, cells_of
from smogline.sources.tables import read_table

BLOCK = 256 << 10


def _blocks(batches, depth: int) -> Iterator[tuple]:
    """Byte codes in overlapping blocks of about 256 KB, so that memory does not grow with the longest text."""
    for batch in small_batches(batches):
        data, bounds = text_bytes(batch.column("text"))
        for low in range(0, len(data), BLOCK):
            piece = data[low : low + BLOCK + depth - 1]
            inner = np.clip(bounds - low, 0, len(piece))
            yield batch, byte_codes(piece), np.repeat(np.arange(batch.num_rows), np.diff(inner)), bounds - low


def _classes(rows: DataFrame, depth: int, gram: int) -> np.ndarray:
    """First digit: minimisers that occur at least twice, as a bitmap without false negatives."""

    def count(batches):
        for _, values, owner, _ in _blocks(batches, depth):
            cells, n = np.unique(cells_of(window_runs(values, owner, depth, gram)[3], 0, MAX_BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

    counts = rows.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    return bitmap(counts.where("n > 1"), MAX_BITS)


def remove_repeated_bytes(documents: DataFrame, depth: int = 400, gram: int = 64) -> DataFrame:
    """Drop every byte covered by a ``depth``-byte string that also starts anywhere else.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept, the remaining UTF-8 bytes, which may split a character.

    Suffixes are grouped by hashes, not sorted: by the smallest gram hash, by the
    bytes around that gram, then by a 64-bit hash of all ``depth`` bytes. Each pass
    keeps only the groups of two or more. Neighbouring suffixes that share a hash move as
    one run, and a run that has an equal is settled. The groups left after the last pass
    are the repeats.

    Null and empty texts have no bytes. Repeated rows are copies of each other.
    An empty table gives an empty result; other columns are ignored.
    """
    rows = texts(documents)
    spans = repeated_spans(rows, lambda batches: _blocks(batches, depth), depth, gram, [_classes(rows, depth, gram)], ((depth - gram) // 3 + 1,))

    def cut(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                gone = covered(spans, len(data))
                out.append((len(data), int(gone.sum()), len(spans_of(gone)[0]), data[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return cut_texts(rows, spans, cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_byte_report(spark, data_dir: str) -> DataFrame:
    """Bytes removed from each document because a 400-byte string occurs again, with a digest of the rest."""
    kept = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
