"""Remove word passages that repeat anywhere in a corpus, behind a count-min prefilter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.arrays import SPACES, small_batches, span_hashes, spans_of, text_bytes
from smogline.llm.documents import texts
from smogline.llm.repeats import covered, cut_texts, repeated_spans, window_runs
from smogline.llm.sketches import MAX_BITS, bitmap, cells_of
from smogline.sources.tables import output_dir, read_table, write_parquet

SKETCH_ROWS = 2


def _words(batches):
    """Blocks of word hashes, with the document of every word and the place of each document's first word."""
    for batch in small_batches(batches):
        data, bounds = text_bytes(batch.column("text"))
        starts, ends = spans_of(~SPACES[data])
        first = np.searchsorted(starts, bounds)
        yield batch, span_hashes(data, starts, ends), np.repeat(np.arange(len(bounds) - 1), np.diff(first)), first


def _sketch(documents: DataFrame, window: int, gram: int) -> list[np.ndarray]:
    """Cells whose count is two or more, per row of a count-min sketch of all windows.

    Every task counts its own cells; the counts are then merged cell by cell.
    A window's estimate is that of its minimiser, which occurs at least as often.
    """

    def count(batches):
        for _, values, owner, _ in _words(batches):
            occurrences = window_runs(values, owner, window, gram)[3]
            for row in range(SKETCH_ROWS):
                cells, n = np.unique(cells_of(occurrences, row, MAX_BITS), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), row, np.int8)), pa.array(cells), pa.array(n)], ["row", "cell", "n"])

    counts = documents.mapInArrow(count, "row tinyint, cell bigint, n bigint").groupBy("row", "cell").agg(F.sum("n").alias("n"))
    frequent = write_parquet(counts.where("n > 1").select("row", "cell"), output_dir(documents.sparkSession, "repeated-word-cells"))
    return [bitmap(frequent.where(F.col("row") == row), MAX_BITS) for row in range(SKETCH_ROWS)]


def remove_repeated_words(documents: DataFrame, window: int = 35, gram: int = 8) -> DataFrame:
    """Drop every word covered by a ``window``-word sequence that also starts anywhere else.

    Words are separated by ASCII white space. Returns one row per input row:
    doc_id, n_words, n_removed and kept_text, the kept words joined by a space.

    A count-min sketch first estimates how often each window occurs. The
    estimate is never too low, so only windows estimated as repeated are
    compared exactly and none is lost. The sketch has a fixed size; when a corpus
    fills it, more windows are compared and the result stays the same.

    Null and empty texts have no words. Repeated rows are copies of each other.
    An empty table gives an empty result; other columns are ignored.
    """
    rows = texts(documents, end=" ")
    spans = repeated_spans(rows, _words, window, gram, _sketch(rows, window, gram))

    def cut(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = text.as_py().encode().split()
                gone = covered(spans, len(words))
                out.append((len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
            columns = [pa.array([row[k] for row in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_text"])

    return cut_texts(rows, spans, cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def repeated_word_report(spark, data_dir: str) -> DataFrame:
    """Words removed from each document because their 35-word passage occurs again, with a digest of the rest."""
    kept = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
