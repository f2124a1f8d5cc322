"""Remove words in long word sequences that already occurred earlier in a corpus.

Every window of ``WINDOW`` words has a key: the least hash among its shorter
runs of ``GRAM`` words. Equal windows have equal keys, so the keys cut a corpus
into shards that need not know of each other. Neighbouring windows with one key
travel as one piece of text, and only if their key occurs more than once, be it
in the same piece, where a short phrase repeats.
Pieces of very frequent keys are cut into their windows, and equal ones are
reduced to the first before they meet.

Each shard builds a compressed FM-index over its pieces. The same pieces are
then streamed against it by backward search, word by word from their end. That
gives the matching statistics up to the threshold: the interval of all places
where a window occurs. A window stays if none of them is earlier than its own.
Words are compared as text, never by hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.fm_index import FmIndex
from millrace.llm.frames import same_keys, shuffle_partitions, stored
from millrace.llm.recurring import may_recur, recurring_hashes, sliding
from millrace.llm.texts import Words, split_words, text_slices
from millrace.llm.token_ids import gather

WINDOW = 20
GRAM = 8  # a power of two
# Windows in one piece, at most; one bit each.
PIECE_WINDOWS = 16
# Pieces of one key from which on its windows are dealt to shards of their own.
HOT_PIECES = 5_000
# Pieces that a task indexes at once, at least.
INDEXED_PIECES = 40_000

MIX = np.uint64(0x9E3779B97F4A7C15)


def pieces_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of a slice of texts: the first word of each among all words, its
    number of windows, its key, and the hashes of all shorter runs of words."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    if len(words.codes) < WINDOW:
        return none
    hashes = pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False), categorize=False)[words.codes]
    width = 1
    while width < GRAM:
        hashes = hashes[:-width] * MIX + hashes[width:]
        hashes ^= hashes >> np.uint64(31)
        width *= 2
    grams = hashes * MIX
    keys = sliding(grams, WINDOW - GRAM + 1, np.minimum)
    ends = np.repeat(words.starts[1:], np.diff(words.starts))[: len(keys)]
    at = np.flatnonzero(ends - np.arange(len(keys)) >= WINDOW)
    if not len(at):
        return none
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (keys[at[1:]] != keys[at[:-1]])
    run = np.flatnonzero(new)
    new |= (np.arange(len(at)) - run[np.cumsum(new) - 1]) % PIECE_WINDOWS == 0
    first = np.flatnonzero(new)
    return at[first], np.diff(first, append=len(at)), keys[at[first]], grams


def key_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all pieces and how often each occurs. Equal windows may lie in
    one piece, so a key counts for every place in a piece where it stands."""
    first, windows, keys, grams = pieces_of(words)
    if not len(first):
        return keys, np.zeros(0, np.int64)
    sizes = windows + WINDOW - GRAM
    here = grams[gather(first, sizes)] == np.repeat(keys, sizes)
    places = np.add.reduceat(here, np.cumsum(sizes) - sizes, dtype=np.int64)
    return np.unique(np.repeat(keys, places), return_counts=True)


def _joined(words: Words, first: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Ranges of words as texts, with one space between words."""
    flat = words.distinct.cast(pa.string()).take(pa.array(words.codes[gather(first, sizes)]))
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), flat), " ")


def repeated_pieces(texts: DataFrame) -> DataFrame:
    """All pieces whose key occurs more than once: ``start`` (words before it in its
    text), ``n`` (windows), ``shard`` (its key) and ``piece``, beside ``doc_id`` and ``text_key``."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_slices(batches):
            found, seen = key_counts(split_words(part))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.minimum(seen, 2).astype(np.int32))], ["hash", "seen"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in text_slices(batches):
            words = split_words(part)
            first, windows, found, _ = pieces_of(words)
            keep = may_recur(shared.value, found)
            first, windows, found = first[keep], windows[keep], found[keep]
            text = np.searchsorted(words.starts, first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    *(rows.column(c).take(pa.array(text)) for c in ("doc_id", "text_key")),
                    pa.array(first - words.starts[text]), pa.array(windows.astype(np.int32)),
                    pa.array(found.view(np.int64)), _joined(words, first, windows + WINDOW - 1),
                ],
                ["doc_id", "text_key", "start", "n", "shard", "piece"],
            )

    counted = texts.select("text").mapInArrow(keys, "hash long, seen int")
    shared = texts.sparkSession.sparkContext.broadcast(recurring_hashes(counted))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, text_key long, start long, n int, shard long, piece string")


def spread_hot_keys(pieces: DataFrame) -> DataFrame:
    """Cut the pieces of very frequent keys into single windows, each with a key of
    its own text, and keep the first of equal ones, so that one common passage
    does not fill a shard."""
    frequent = pieces.groupBy("shard").agg(F.count(F.lit(1)).alias("pieces")).where(F.col("pieces") > HOT_PIECES)
    marked = pieces.join(stored(frequent.select("shard", F.lit(True).alias("hot")), "frequent-keys"), "shard", "left")
    words = F.split("piece", " ")
    windows = F.transform(F.sequence(F.lit(1), F.col("n")), lambda i: F.array_join(F.slice(words, i, WINDOW), " "))
    hot = marked.where("hot").select("doc_id", "text_key", "start", F.posexplode(windows).alias("place", "piece"))
    place = F.struct("doc_id", "text_key", (F.col("start") + F.col("place")).alias("start"))
    hot = hot.groupBy("piece").agg(F.min(place).alias("first")).select("first.*", F.xxhash64("piece").alias("shard"), "piece")
    return marked.where("hot IS NULL").select(*hot.columns).unionByName(hot)


def first_windows(rows: pa.Table) -> np.ndarray:
    """Which windows of every piece occur nowhere earlier: bit ``i`` for window ``i``."""
    count = len(rows)
    # Documents in order, then places in them, make one number per word.
    docs = rows.select(["doc_id", "text_key"])
    order = pc.sort_indices(docs, [("doc_id", "ascending"), ("text_key", "ascending")], null_placement="at_start").to_numpy()
    ids = docs.column("doc_id").combine_chunks().dictionary_encode("encode").indices.to_numpy()[order]
    keys = docs.column("text_key").to_numpy()[order]
    rank = np.zeros(count, np.int64)
    rank[order[1:]] = np.cumsum((ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1]))
    place = (rank << 32) + rows.column("start").to_numpy()

    # Of equal pieces only the first can hold first windows.
    pieces = rows.column("piece").combine_chunks().dictionary_encode()
    codes = pieces.indices.to_numpy()
    order = np.lexsort((place, codes))
    chosen = order[np.diff(codes[order], prepend=-1) != 0]
    words = split_words(pieces.dictionary.cast(pa.large_string()))
    sizes, all_kept = np.diff(words.starts), np.zeros(count, np.int64)
    place, count = place[chosen], len(chosen)

    ends = words.starts[1:] + np.arange(count)  # where each piece's 0 stands
    symbols = np.zeros(len(words.codes) + count, np.int64)
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside] = words.codes + 1
    places = np.full(len(symbols), np.iinfo(np.int64).max)
    places[inside] = np.repeat(place - words.starts[:-1], sizes) + np.arange(len(words.codes))
    index = FmIndex(symbols, WINDOW)
    earliest = np.minimum.reduceat(places[index.order], index.firsts)

    kept = np.zeros(count, np.int64)
    low, high = np.zeros(count, np.int64), np.full(count, len(symbols))
    for step in range(int(sizes.max(initial=0))):
        active = np.flatnonzero(sizes > step)
        low[active], high[active] = index.extend(symbols[ends[active] - 1 - step], low[active], high[active])
        if step + 1 >= WINDOW:
            low[active], high[active] = index.shorten(low[active])
            window = sizes[active] - 1 - step
            first = earliest[index.group[low[active]]] == place[active] + window
            kept[active] |= first.astype(np.int64) << window
    all_kept[chosen] = kept
    return all_kept


def windows_to_keep(pieces: DataFrame) -> DataFrame:
    """The windows that occur nowhere earlier, as bits ``kept`` from ``start`` on."""
    kind = pieces.schema["doc_id"].dataType.simpleString()

    def search(rows: pa.Table) -> list[pa.RecordBatch]:
        kept = first_windows(rows)
        found = rows.select(["doc_id", "text_key", "start"]).append_column("kept", pa.array(kept)).filter(pa.array(kept > 0))
        return found.combine_chunks().to_batches()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < INDEXED_PIECES:
                continue
            rows = pa.Table.from_batches(held)
            shard = rows.column("shard").to_numpy()
            cut = int(np.searchsorted(shard, shard[-1]))
            if cut:
                yield from search(rows.slice(0, cut))
                held = rows.slice(cut).combine_chunks().to_batches()
        if sum(map(len, held)):
            yield from search(pa.Table.from_batches(held))

    placed = pieces.repartition(shuffle_partitions(pieces.sparkSession), "shard")
    return placed.sortWithinPartitions("shard").mapInArrow(run, f"doc_id {kind}, text_key long, start long, kept long")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their repeated windows."""
    for rows, part in text_slices(batches):
        words, lists = split_words(part), rows.column("windows")
        text = np.repeat(np.arange(len(rows)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        start, n, kept = (f.to_numpy(zero_copy_only=False) for f in lists.flatten().flatten())
        start, gone = start + words.starts[text], np.zeros(len(words.codes) + WINDOW, bool)
        gone[gather(start, n.astype(np.int64))] = True
        for window in range(PIECE_WINDOWS):
            gone[start[kept >> window & 1 > 0] + window] = False
        changes = np.cumsum(gone)
        changes[WINDOW:] -= changes[:-WINDOW].copy()
        covered = changes[: len(words.codes)] > 0
        left = np.concatenate(([0], np.cumsum(~covered)))[words.starts]
        rest = Words(left, words.codes[~covered], words.distinct)
        sizes = np.diff(words.starts)
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"), pa.array(sizes), pa.array(sizes - np.diff(left)),
                _joined(rest, left[:-1], np.diff(left)),
            ],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Every document without the words covered by a window of WINDOW words that
    also starts earlier: in a document with a smaller ``doc_id`` (NULL is the
    smallest), or further left in the same one.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    with one space between them. Windows are judged on the input. Words are runs of
    anything but ASCII white space; NULL texts have none. Different texts with
    equal ids are ordered by a hash; rows equal in id and text count as one
    document and have equal results. Other columns are not read. An empty table
    gives an empty result. ``docs`` is read three times and should be a written table.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    pieces = stored(repeated_pieces(keyed), "repeated-pieces")
    kept = windows_to_keep(spread_hot_keys(pieces))
    found = pieces.select("doc_id", "text_key", "start", "n", F.lit(0).cast("long").alias("kept")).unionByName(
        kept.select("doc_id", "text_key", "start", F.lit(0).alias("n"), "kept")
    )
    lists = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "n", "kept")).alias("windows"))
    joined = keyed.join(lists, same_keys(keyed, lists, ["doc_id", "text_key"]), "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select(keyed["doc_id"], "text", "windows").mapInArrow(
        _cut, f"doc_id {kind}, n_words long, n_removed long, kept string"
    )
