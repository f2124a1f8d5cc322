"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for a packing, so it is
planned on those counts: at most ``capacity`` numbers, however large the
corpus. The longest pieces come first. Each looks for one, two or three shorter
ones that fill its gap exactly, and every combination found is used as often as
its pieces last. What finds no exact complement is packed best fit. The plan
says which pieces of a length, by number, go where; pieces are then numbered
and placed in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import number_within, stored
from millrace.llm.texts import text_slices
from millrace.llm.token_ids import word_tokenizer

PIECE_FIELDS = "piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id`` and the pieces of every text's ids, at most ``capacity`` each.
    NULL and empty texts have the end id alone."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for rows, texts in text_slices(batches):
            starts, ids = words.encode(texts, end_id)
            pieces = -(-np.diff(starts) // capacity)
            doc = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = piece * capacity
            size = np.minimum(capacity, np.diff(starts)[doc] - first)
            raw = memoryview(ids.tobytes())
            at = (starts[doc] + first) * 4
            crcs = [zlib.crc32(raw[a : a + 4 * s]) for a, s in zip(at.tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(first), pa.array(size), pa.array(crcs, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {PIECE_FIELDS}")


class LengthIndex:
    """Which lengths are available, as a bit set that also answers whether two
    of them add up to a given sum."""

    def __init__(self, counts: np.ndarray):
        self.capacity, self.counts = len(counts) - 1, counts
        self.there = self.mirror = 0
        for length in np.flatnonzero(counts):
            self._flip(int(length))

    def _flip(self, length: int) -> None:
        self.there ^= 1 << length
        self.mirror ^= 1 << (self.capacity - length)

    def use(self, lengths: Iterable[int], times: int) -> None:
        for length in lengths:
            self.counts[length] -= times
            if not self.counts[length]:
                self._flip(length)

    def times(self, lengths: list[int]) -> int:
        """How often a combination can be taken."""
        return min(int(self.counts[x]) // lengths.count(x) for x in set(lengths))

    def pair(self, total: int) -> list[int] | None:
        """The most unequal available pair with this sum."""
        both = self.there & (self.mirror >> (self.capacity - total)) & ((1 << total) - 1)
        while both:
            a = (both & -both).bit_length() - 1
            if 2 * a > total:
                return None
            if 2 * a < total or self.counts[a] > 1:
                return [a, total - a]
            both &= both - 1
        return None

    def complement(self, gap: int, longest: int) -> list[int] | None:
        """One, two or three available lengths that add up to ``gap``."""
        if self.there >> gap & 1:
            return [gap]
        if pair := self.pair(gap):
            return pair
        rest = self.there & ((1 << max(0, gap - 1)) - 1)
        while rest:
            a = rest.bit_length() - 1
            if 3 * a < gap:
                return None
            pair = self.pair(gap - a)
            if pair and self.times([a, *pair]):
                return [a, *pair]
            rest ^= 1 << a
        return None


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths with the number of sequences that hold each.

    ``counts[n]`` pieces have length ``n``; the capacity is the last length.
    """
    capacity, plan = len(counts) - 1, []
    index = LengthIndex(counts.astype(np.int64).copy())
    left = np.zeros_like(index.counts)
    for length in range(capacity, 0, -1):
        while index.counts[length]:
            if length == capacity:
                lengths = [length]
            else:
                found = index.complement(capacity - length, length)
                lengths = [length, *found] if found else None
            times = index.times(lengths) if lengths else 0
            if not times:  # its complement would need this very length once more than there is
                left[length] = index.counts[length]
                index.use([length], int(left[length]))
                break
            plan.append((lengths, times))
            index.use(lengths, times)
    return plan + _best_fit(left)


def _best_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Best-fit decreasing on counts: equal open sequences are filled together."""
    capacity = len(counts) - 1
    by_gap: dict[int, list[tuple[list[int], int]]] = {}
    open_gaps = 0
    for length in range(capacity, 0, -1):
        todo = int(counts[length])
        while todo:
            fitting = open_gaps >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                held, times = by_gap[gap].pop()
                if not by_gap[gap]:
                    open_gaps ^= 1 << gap
            else:
                gap, held, times = capacity, [], -(-todo // (capacity // length))
            each = min(gap // length, max(1, todo // times))
            used = min(times, todo // each)
            parts = [(held + [length] * each, used, gap - each * length), (held, times - used, gap)]
            for lengths, number, rest in parts:
                if number and lengths:
                    by_gap.setdefault(rest, []).append((lengths, number))
                    open_gaps |= 1 << rest
            todo -= used * each
    return [group for groups in by_gap.values() for group in groups]


def _placements(plan: list[tuple[list[int], int]]) -> pd.DataFrame:
    """For runs of equal pieces, by number: first sequence and offset."""
    taken: dict[int, int] = {}
    sequence, rows = 0, []
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            rows.append((length, rank, sequence, offset))
            taken[length], offset = rank + times, offset + length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0.

    ``pieces`` is a stored table with ``doc_id``, ``piece`` and ``length`` (1 to
    ``capacity``); an empty one gives no sequences.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = _placements(plan_sequences(counts))
    length, rank, sequence, offset = (places[c].to_numpy(np.int64) for c in places)
    numbered = number_within(pieces, ["length"], ["doc_id", "piece"], "_rank")
    names = pieces.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = length << 44 | rank
        for batch in batches:
            own = batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 44 | own, side="right") - 1
            columns = [batch.column(c) for c in names]
            added = [pa.array(sequence[at] + own - rank[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays([*columns, *added], [*names, "sequence_id", "offset"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize every row's whole text and pack all pieces.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of its
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit integers), ``sequence_id`` and ``offset``. Repeated rows are packed
    each time. Columns besides ``doc_id`` and ``text`` are not read.
    """
    return pack(stored(token_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)
