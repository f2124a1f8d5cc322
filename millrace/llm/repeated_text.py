"""Remove every byte covered by a long string that also occurs elsewhere.

The search is a suffix array with a Burrows-Wheeler column, kept sparse so that
it can be spread over a cluster. Every ``LENGTH`` bytes of text hold an anchor:
the place where the hash of the next ``GRAM`` bytes is least. The choice
depends on those bytes alone, so equal strings have their anchor at the same
place. Suffixes are sorted at anchors only, among anchors with equal
surroundings. From there, intervals of equal suffixes are extended backwards
breadth first, one preceding byte at a time: every step derives the repeated
strings that start one byte further left, and the expansion stops at the
minimum length. Matches are decided on the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import shuffle_partitions, stored
from millrace.llm.recurring import may_recur, recurring_hashes, sliding
from millrace.llm.texts import text_slices

LENGTH = 200
GRAM = 32
STARTS = LENGTH - GRAM + 1
# Bytes around an anchor that must agree before its suffixes are compared: the
# CORE bytes from the anchor on for strings that start up to FAR bytes before
# it, and CORE bytes that end with its gram for those that start earlier.
CORE = 100
FAR = LENGTH - CORE
# Anchors whose suffixes are compared at once in a task, at least.
CHUNK = 50_000

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def _range_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``data[i:i + length]`` for every place ``i``; length >= 8."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes, done = words * MIX[0], 8
    hashes ^= hashes >> np.uint64(32)
    while done < length:
        step = min(done, length - done)
        hashes = hashes[:-step] * MIX[1] + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        done += step
    return hashes * MIX[2]


def anchors(data: np.ndarray) -> np.ndarray:
    """Places of all anchors in one text."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64)
    grams = _range_hashes(data, GRAM)
    least = sliding(grams, STARTS, np.minimum)
    edge = np.zeros(STARTS - 1, np.uint64)
    return np.flatnonzero(sliding(np.concatenate((edge, least, edge)), STARTS, np.maximum) == grams)


def cores(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the cores of one text start, and their hashes. The last bit tells
    those that end with an anchor's gram from those that start with it."""
    places = anchors(data)
    if not len(places):
        return places, np.zeros(0, np.uint64)
    hashes = _range_hashes(data, CORE) & ~np.uint64(1)
    late = places - (CORE - GRAM)
    places, late = places[places + CORE <= len(data)], late[late >= 0]
    return np.concatenate((places, late)), np.concatenate((hashes[places], hashes[late] | np.uint64(1)))


def _each_text(texts: pa.Array) -> Iterator[np.ndarray]:
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for start, end in zip(ends[:-1], ends[1:]):
        yield data[start:end]


def repeated_cores(texts: DataFrame) -> np.ndarray:
    """Bitmap of the hashes of cores that occur more than once; the others cannot
    belong to a repeated string."""

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_slices(batches):
            found = np.concatenate([np.zeros(0, np.uint64), *(cores(t)[1] for t in _each_text(part))])
            found, counts = np.unique(found, return_counts=True)
            counts = pa.array(np.minimum(counts, 2).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), counts], ["hash", "seen"])

    return recurring_hashes(texts.select("text").mapInArrow(hashes, "hash long, seen int"))


SUFFIX_FIELDS = "core long, suffix binary, before binary, text_key binary, place int, length int, known boolean"


SUFFIX_SCHEMA = pa.schema(
    [("core", pa.int64()), ("suffix", pa.binary()), ("before", pa.binary()), ("text_key", pa.binary()),
     ("place", pa.int32()), ("length", pa.int32()), ("known", pa.bool_())]
)


def _spread(key: bytes, place: int) -> int:
    """A core of its own for a row that needs no comparison."""
    return (int.from_bytes(key[:8]) * 0x9E3779B97F4A7C15 + place * 0xC2B2AE3D27D4EB4F) % (1 << 64) - (1 << 63)


def anchor_suffixes(texts: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """The surroundings of every anchor that may lie in a repeated string, in two
    rows: for strings starting near the anchor and for those starting further
    left. ``place`` is where the row's core starts in its text.

    Equal surroundings that meet in one slice of texts travel once. Each of their
    places gets a short row of its own, marked ``known`` to be repeated, so one
    passage that fills much of the corpus does not end up in one task.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in text_slices(batches):
            out: list[tuple] = []
            first: dict[tuple[int, bytes], int] = {}
            for key, text in zip(rows.column("text_key").to_pylist(), _each_text(part)):
                starts, hashes = cores(text)
                repeated = may_recur(shared.value, hashes)
                if not repeated.any():
                    continue
                raw = text.tobytes()
                for s, core in zip(starts[repeated].tolist(), hashes[repeated].view(np.int64).tolist()):
                    around = (core & 1, raw[s - FAR : s + LENGTH]) if s >= FAR and s + LENGTH <= len(raw) else None
                    met = first.setdefault(around, len(out)) if around else len(out)
                    if met < len(out):
                        out.append((_spread(key, s), b"", b"", key, s, len(raw), True))
                        if met >= 0:  # the first one is known to be repeated too
                            out.append((_spread(*out[met][3:5]), b"", b"", *out[met][3:6], True))
                            first[around] = -1
                        continue
                    suffix, before = raw[s + CORE : s + LENGTH], raw[max(0, s - FAR) : s][::-1]
                    out.append((core, suffix, before, key, s, len(raw), False))
            if out:
                arrays = [pa.array(values, field.type) for values, field in zip(zip(*out), SUFFIX_SCHEMA)]
                yield pa.RecordBatch.from_arrays(arrays, schema=SUFFIX_SCHEMA)

    return texts.select("text_key", "text").mapInArrow(run, SUFFIX_FIELDS)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Binary values as rows of ``width`` bytes, filled up with zeros."""
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in column.to_pylist()), np.uint8).reshape(-1, width)


def _numbered(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal combinations of two keys alike; how often each row's occurs."""
    joined = keys[0].astype(np.uint64) << np.uint64(32) | keys[1].astype(np.uint64)
    _, numbers, counts = np.unique(joined, return_inverse=True, return_counts=True)
    return numbers, counts[numbers]


def expand_intervals(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest number of bytes before each row's core at which a
    repeated string starts; -1 where none does.

    Rows are sorted by core and suffix. The lengths that neighbours share split
    them into intervals of equal suffixes. Going backwards, the preceding bytes
    split them further, while the suffix still needed gets one byte shorter.
    """
    core, place, length = (rows.column(c).to_numpy() for c in ("core", "place", "length"))
    suffix, before = _matrix(rows.column("suffix"), CORE), _matrix(rows.column("before"), FAR)
    differ = np.concatenate((suffix[1:] != suffix[:-1], np.ones((len(core) - 1, 1), bool)), axis=1)
    shared = np.concatenate(([-1], np.where(core[1:] == core[:-1], differ.argmax(axis=1), -1)))
    low, high = np.full(len(core), -1), np.full(len(core), -1)
    active, group = np.arange(len(core)), np.cumsum(shared < 0)
    for back in range(FAR + 1):
        if back:
            group, sizes = _numbered(group, before[active, back - 1])
            group, active = group[sizes > 1], active[sizes > 1]
        if not len(active):
            break
        fits = (back <= place[active]) & (place[active] - back + LENGTH <= length[active])
        same_suffix = np.cumsum(shared < FAR - back)[active]
        _, sizes = _numbered(group[fits], same_suffix[fits])
        found = active[fits][sizes > 1]
        high[found] = back
        low[found[low[found] < 0]] = back
    known = rows.column("known").to_numpy()
    return np.where(known, 0, low), np.where(known, FAR, high)


def repeated_ranges(suffixes: DataFrame) -> DataFrame:
    """Byte ranges (``text_key``, ``start``, ``stop``) made of repeated strings."""

    def ranges(rows: pa.Table) -> pa.RecordBatch:
        low, high = expand_intervals(rows)
        hit, place = low >= 0, rows.column("place").to_numpy()
        return pa.RecordBatch.from_arrays(
            [
                rows.column("text_key").combine_chunks().filter(pa.array(hit)), pa.array((place - high)[hit].astype(np.int32)),
                pa.array((place - low + LENGTH)[hit].astype(np.int32)),
            ],
            ["text_key", "start", "stop"],
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < CHUNK:
                continue
            rows = pa.Table.from_batches(held)
            core = rows.column("core").to_numpy()
            cut = int(np.searchsorted(core, core[-1]))
            if cut:
                yield ranges(rows.slice(0, cut))
                held = rows.slice(cut).combine_chunks().to_batches()
        if held and sum(map(len, held)):
            yield ranges(pa.Table.from_batches(held))

    parts = shuffle_partitions(suffixes.sparkSession)
    spread = suffixes.repartition(parts, "core").sortWithinPartitions("core", "suffix")
    return spread.mapInArrow(run, "text_key binary, start int, stop int")


def remove_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """All rows of ``docs`` with ``kept``: the text's bytes without those covered
    by a string of LENGTH bytes that also starts anywhere else.

    Both places may lie in one text and may overlap; matches never cross texts
    and are judged on the input. With ``as_text``, ``kept`` is a string without
    the characters that a cut has left incomplete. Adds ``n_bytes``, ``n_removed`` and ``n_spans``
    (maximal removed runs). NULL texts count as empty. Columns of these names in
    ``docs`` are replaced. ``docs`` is read three times and should be a stored
    table.
    """
    new = ["kept", "n_bytes", "n_removed", "n_spans", "text_key", "ranges"]
    key = F.substring(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16)
    keyed = docs.drop(*new).withColumn("text_key", key)
    long_texts = keyed.where(F.octet_length("text") >= LENGTH).select("text_key", "text")
    found = repeated_ranges(anchor_suffixes(long_texts, repeated_cores(long_texts)))
    merged = found.groupBy("text_key", "start").agg(F.max("stop").alias("stop"))
    lists = stored(merged.groupBy("text_key").agg(F.collect_list(F.struct("start", "stop")).alias("ranges")), "repeats")
    columns = [c for c in keyed.columns if c != "text_key"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            out: list[tuple] = []
            for text, ranges in zip(_each_text(texts), rows.column("ranges")):
                out.append(_without(text, ranges.values))
            kept, removed, spans = zip(*out)
            sizes = pc.binary_length(texts).cast(pa.int64())
            rest = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            arrays = [*(rows.column(c) for c in columns), rest, sizes]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], [*columns, *new[:4]]
            )

    fields = ", ".join(f"`{c}` {keyed.schema[c].dataType.simpleString()}" for c in columns)
    joined = keyed.join(lists, "text_key", "left").select(*columns, "ranges")
    return joined.mapInArrow(cut, f"{fields}, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")


def _without(text: np.ndarray, ranges: pa.StructArray | None) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed and the runs they formed."""
    if ranges is None or not len(ranges):
        return text.tobytes(), 0, 0
    depth = np.zeros(len(text) + 1, np.int64)
    np.add.at(depth, ranges.field("start").to_numpy(), 1)
    np.add.at(depth, ranges.field("stop").to_numpy(), -1)
    gone = np.cumsum(depth)[:-1] > 0
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return text[~gone].tobytes(), int(gone.sum()), spans
