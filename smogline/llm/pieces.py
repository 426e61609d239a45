"""Encode texts as SentencePiece ids, and decode them, in numpy batches."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.arrays import mix, small_batches, span_hashes, text_bytes
from smogline.sources.tables import read_table

SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Keys:
    """A fixed set of 64-bit keys with a table of slots before the binary search."""

    BITS = 20

    def __init__(self, keys: np.ndarray):
        self.keys = np.sort(keys.astype(np.uint64))
        slots = self._slots(self.keys)
        self.table = np.full(1 << self.BITS, -1, np.int32)
        self.table[slots] = np.arange(len(keys))
        self.shared = np.bincount(slots, minlength=1 << self.BITS) > 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _BASE >> np.uint64(64 - self.BITS)).astype(np.int64)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the wanted keys are in the set, and their places in order."""
        slots = self._slots(wanted)
        filled = np.flatnonzero(self.table[slots] >= 0)
        slots, wanted = slots[filled], wanted[filled]
        places = self.table[slots]
        crowded = np.flatnonzero(self.shared[slots])
        places[crowded] = np.minimum(np.searchsorted(self.keys, wanted[crowded]), len(self.keys) - 1)
        found = self.keys[places] == wanted
        return filled[found], places[found]


class Pieces:
    """A byte-pair vocabulary as arrays, and batched Viterbi encoding with it.

    Byte-pair encoding merges the best-ranked neighbours first. Its result for a
    text is the only path of pieces in which every two neighbours would stay
    apart if they were encoded together. The Viterbi search keeps, for each end
    position, the one piece that continues such a path.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(self.size)]
        names = [model.id_to_piece(i) for i in range(self.size)]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.texts = [b"" if s else n.replace(SPACE, " ").encode() for n, s in zip(names, special)]
        for b, i in enumerate(self.bytes):
            self.texts[i] = bytes([b])
        normal = [i for i in range(self.size) if not special[i]]
        lone = np.ones(256, bool)
        lone[list({b for i in normal for b in self.texts[i]})] = False
        lone[128:] = False
        self.lone = lone

        # An extra piece stands for any character without a piece; it never merges.
        lengths = np.array([0 if s else len(n) for n, s in zip(names, special)] + [1])
        self.longest = int(lengths.max())
        score = np.array([model.get_score(i) for i in range(self.size)] + [0.0])
        rank = np.empty(self.size + 1)
        rank[np.lexsort((np.arange(self.size + 1), -score))] = np.arange(self.size + 1)
        self.rank = np.where(lengths > 1, rank, -1.0)
        keys = np.array([self._key(names[i].replace(SPACE, " ")) for i in normal], np.uint64)
        self.keys, self.ids = Keys(keys), np.array(normal)[np.argsort(keys)]

        known = {names[i]: i for i in normal}
        splits = [(known[n[:k]], known[n[k:]], i) for n, i in known.items() for k in range(1, len(n)) if n[:k] in known and n[k:] in known]
        a, b, whole = np.array(sorted(splits), np.int64).reshape(-1, 3).T
        self.pairs, self.merged = Keys(a * (self.size + 1) + b), self.rank[whole]
        self.left, self.right = np.arange(self.size + 1), np.arange(self.size + 1)
        for n in range(2, self.longest + 1):
            at = lengths[whole] == n
            last = self._apart(a[at], b[at], self.rank[whole[at]])
            self.left[whole[at][last]], self.right[whole[at][last]] = a[at][last], b[at][last]

    @staticmethod
    def _key(text: str) -> int:
        key = 0
        for code in mix(np.array([ord(c) for c in text], np.uint64)):
            key = (key * int(_BASE) + int(code)) % 2**64
        return key

    def _apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | float = np.inf) -> np.ndarray:
        """Whether neighbours a and b stay apart in all merges ranked better than ``before``.

        Goes back in time: the piece merged last is split, and the parts that met
        at the border are checked for a merge that would have come first. Of equal
        merges the one further left comes first.
        """
        apart = np.ones(len(a), bool)
        limit = np.full(len(a), before, np.float64)
        at = np.arange(len(a))
        while len(at):
            found, places = self.pairs.find((a * (self.size + 1) + b).astype(np.uint64))
            met = found[self.merged[places] < limit[found]]
            apart[at[met]] = False
            more = np.maximum(self.rank[a], self.rank[b]) >= 0
            more[met] = False
            at, a, b = at[more], a[more], b[more]
            first = self.rank[a] > self.rank[b]
            limit = np.where(first, self.rank[a], self.rank[b] + 0.5)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return apart

    def _paths(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ending at each position and its length, for words of equal length, one per row."""
        n, length = codes.shape
        sums = np.zeros((length + 1, n), np.uint64)
        for k in range(length):
            sums[k + 1] = sums[k] * _BASE + mix(codes[:, k].astype(np.uint64))
        piece = np.full((length + 1, n), self.size)
        back = np.ones((length + 1, n), np.int64)
        for end in range(1, length + 1):
            open_ = np.arange(n)
            done = np.zeros(n, bool)
            for size in range(min(end, self.longest), 0, -1):
                power = np.uint64(pow(int(_BASE), size, 2**64))
                found, places = self.keys.find(sums[end, open_] - sums[end - size, open_] * power)
                rows, ids = open_[found], self.ids[places]
                if end > size:
                    fits = self._apart(piece[end - size, rows], ids)
                    rows, ids = rows[fits], ids[fits]
                piece[end, rows], back[end, rows] = ids, size
                if len(rows):
                    done[rows] = True
                    open_ = open_[~done[open_]]
        return piece, back

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the bounds of each word."""
        texts = [w.decode() for w in words]
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(lengths) - lengths
        owners, places, ids = [], [], []
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            piece, back = self._paths(codes[starts[rows][:, None] + np.arange(length)])
            end, each = np.full(len(rows), length), np.arange(len(rows))
            while len(each):
                owners.append(rows[each])
                places.append(end)
                ids.append(piece[end, each])
                end = end - back[end, each]
                each, end = each[end > 0], end[end > 0]
        owner, place, found = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (owners, places, ids))
        order = np.lexsort((place, owner))
        owner, place, found = owner[order], place[order], found[order]
        unknown = np.flatnonzero(found == self.size)
        if len(unknown):
            raw = [texts[owner[k]][place[k] - 1].encode() for k in unknown]
            times = np.ones(len(found), np.int64)
            times[unknown] = [len(r) for r in raw]
            owner, found = np.repeat(owner, times), np.repeat(found, times)
            found[found == self.size] = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        return found, np.searchsorted(owner, np.arange(len(words) + 1))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Ids of each text. A text that is not empty must begin with the space that the vocabulary expects."""
        data, bounds = text_bytes(texts)
        space, lone = data == 32, self.lone[data]
        begins = lone | space
        begins[1:] = lone[1:] | (space[1:] & ~space[:-1]) | lone[:-1]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        _, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        ids, limits = self.encode_words([raw[starts[k] : ends[k]] for k in first])
        count = np.diff(limits)[which]
        total = np.concatenate(([0], np.cumsum(count)))
        flat = ids[np.arange(total[-1]) + np.repeat(limits[which] - total[:-1], count)]
        return pa.ListArray.from_arrays(pa.array(total[np.searchsorted(starts, bounds)].astype(np.int32)), pa.array(flat.astype(np.int32)))

    def decode(self, ids: np.ndarray) -> bytes:
        """Text of a list of ids, without the space put before it."""
        return b"".join([self.texts[i] for i in ids.tolist()])[1:]


def encode_pieces(documents: DataFrame, path: str) -> DataFrame:
    """Add the SentencePiece ids of every text, and the text that they decode to.

    ``path`` is a byte-pair model with byte fallback, readable on every worker.
    Returns doc_id, piece_ids and decoded, one row per input row. The decoded text
    is the text itself, but for U+2581, the vocabulary's own sign for a space,
    which comes back as a space.

    Null and empty texts have no ids and decode to an empty text. Repeated rows
    each get a row. An empty table gives an empty result; other columns are ignored.
    """

    def encode(batches):
        pieces = Pieces(path)
        # Larger batches repeat more words, and each different word is encoded once.
        for batch in small_batches(batches, size=6 << 20):
            lists = pieces.encode(batch.column("text"))
            flat, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
            decoded = [pieces.decode(flat[a:b]).decode() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(decoded, pa.string())], ["doc_id", "piece_ids", "decoded"])

    text = F.replace(F.coalesce("text", F.lit("")), F.lit(SPACE), F.lit(" "))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(text == "", "").otherwise(F.concat(F.lit(" "), text)).alias("text"))
    return rows.mapInArrow(encode, "doc_id bigint, piece_ids array<int>, decoded string")


def vocabulary_path() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_report(spark, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, their number, and a digest of the text they decode to."""
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), vocabulary_path())
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", F.sha2("decoded", 256).alias("decoded_sha256"))
