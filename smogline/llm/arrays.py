"""Numpy helpers over the text columns of Arrow batches: words, rolling hashes, minimisers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 256 << 10
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, 256 KB by default, or one longer text."""
    for batch in batches:
        ends = np.frombuffer(batch.column(column).buffers()[1], np.int32)[batch.column(column).offset :][: batch.num_rows + 1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, int(ends[start]) + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
        # Arrow keeps freed memory for later; several workers share a machine's memory.
        pa.default_memory_pool().release_unused()


def text_bytes(array: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column without nulls, end to end, and the bounds of each text."""
    bounds = np.frombuffer(array.buffers()[1], np.int32)[array.offset :][: len(array) + 1].astype(np.int64)
    data = array.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def spans_of(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], inside.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; those for one block are kept."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        steps = np.full(max(n, BLOCK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        kept = np.multiply.accumulate(steps)
        if len(kept) <= BLOCK_BYTES + 4096:
            _powers[base] = kept
    return kept[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``range_hashes`` derives the hash of any range of the values."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=out[1:])
    return out


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values in each range; equal runs of values have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), _INVERSE)[starts])


def rolling(sums: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values, from their prefix sums."""
    if len(sums) <= width:
        return np.zeros(0, np.uint64)
    return mix((sums[width:] - sums[:-width]) * powers(len(sums) - width, _INVERSE))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _CODES[data]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        stop = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")))
        origin = starts[first]
        sums = prefix_sums(_CODES[data[origin : ends[stop - 1]]])
        out[first:stop] = range_hashes(sums, starts[first:stop] - origin, ends[first:stop] - origin)
        first = stop
    return out


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """np.minimum or np.maximum of every run of ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def minimisers(grams: np.ndarray, per_window: int, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest gram hash of each window, and which grams are the smallest of a valid window.

    A window holds ``per_window`` consecutive grams. Equal windows have equal
    smallest grams at equal places; ties count each time.
    """
    least = sliding(grams, per_window, np.minimum)
    edge = np.zeros(per_window - 1, np.uint64)
    reach = sliding(np.concatenate((edge, np.where(valid, least, np.uint64(0)), edge)), per_window, np.maximum)
    return least, reach == grams
