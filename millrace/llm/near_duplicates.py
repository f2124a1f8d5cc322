"""Near-duplicate documents by SimHash with generalised pigeonhole search.

Fingerprints that differ in at most ``k`` bits are linked. The 64 bits are cut
into partitions with thresholds that add up to ``k - partitions + 1``: two
fingerprints within ``k`` bits must then lie within the threshold of at least
one partition, so probing every partition up to its own threshold misses no
pair. Bits that go together in the data share a partition, and thresholds are
allocated by dynamic programming on candidate counts estimated from the data,
so that skewed partitions are probed least.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.frames import same_keys, shuffle_partitions, stored
from millrace.llm.texts import text_slices

BITS = 64
# Fingerprints used to estimate bit correlations and candidate counts.
SAMPLE = 20_000
# Fingerprints of one partition value that are compared in one task at once.
BLOCK = 4_000
BYTE_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 with seed 42 of every run of ``words`` words, ASCII lower-cased and
    joined by spaces. Fewer words give the one shorter run, none give nothing."""
    parts = text.lower().split()
    if len(parts) <= words:
        runs = [b" ".join(parts)] if parts else []
    else:
        runs = map(b" ".join, zip(*(parts[i:] for i in range(words))))
    digest = xxhash.xxh64_intdigest
    return [digest(run, 42) for run in runs]


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are set in more than half of ``hashes``."""
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 255 * 64):
        part = hashes[start : start + 255 * 64]
        cuts = np.arange(0, len(part), 255)
        for bit in range(8):  # eight counters of one byte each in every sum of up to 255 hashes
            lanes = np.add.reduceat((part >> np.uint64(bit)) & BYTE_LANES, cuts)
            counts[bit::8] += lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > len(hashes)))


def fingerprints(docs: DataFrame, words: int, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keys`` and the signed 64-bit ``fingerprint`` of every row's whole text.
    Texts without words, NULL included, have fingerprint 0."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            prints = [majority_bits(np.array(shingle_hashes(t.as_buffer().to_pybytes(), words), np.uint64)) for t in texts]
            prints = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(rows.column(k) for k in keys), pa.array(prints)], [*keys, "fingerprint"])

    fields = ", ".join(f"{k} {docs.schema[k].dataType.simpleString()}" for k in keys)
    return docs.select(*keys, "text").mapInArrow(run, f"{fields}, fingerprint long")


def bit_partitions(sample: np.ndarray, count: int) -> list[list[int]]:
    """Cut the 64 bits into ``count`` equal partitions of bits that go together:
    each takes the lowest free bit and the bits most correlated with its own."""
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits**2).mean(axis=0)) + 1e-9
    alike = np.abs(bits.T @ bits / max(1, len(bits))) / np.outer(spread, spread)
    free, parts = list(range(BITS)), []
    for left in range(count, 0, -1):
        part = [free.pop(0)]
        while len(part) < (len(free) + len(part)) / left:
            best = max(free, key=lambda b: (alike[b, part].sum(), -b))
            part.append(best)
            free.remove(best)
        parts.append(sorted(part))
    return parts


def values_of(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    """The chosen bits of every fingerprint, moved together."""
    out = np.zeros(len(prints), np.uint64)
    for place, bit in enumerate(bits):
        out |= ((prints >> np.uint64(bit)) & np.uint64(1)) << np.uint64(place)
    return out


def within(bits: int, radius: int) -> np.ndarray:
    """Masks that change at most ``radius`` of ``bits`` bits; none for -1."""
    return np.array(
        [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)], np.uint64
    )


def plan_search(sample: np.ndarray, total: int, k: int) -> tuple[list[list[int]], list[int]]:
    """Partitions and thresholds with the least estimated work.

    The work of a partition at a threshold is its probes plus the candidate
    pairs among all ``total`` fingerprints, scaled up from the sample's pairs
    and never below the pairs of evenly spread values. Thresholds add up to
    ``k - partitions + 1``; -1 leaves a partition out.
    """
    best = None
    for count in range(1, k + 2):
        parts, total_threshold = bit_partitions(sample, count), k - count + 1
        plans = {0: (0.0, [])}  # thresholds, each raised by one, so far -> work and choice
        for bits in parts:
            cost = [0.0]
            _, sizes = np.unique(values_of(sample, bits), return_counts=True)
            same = (sizes * (sizes - 1.0)).sum() / max(1.0, len(sample) * (len(sample) - 1.0))
            for radius in range(total_threshold + count):
                probes = sum(len(list(combinations(range(len(bits)), r))) if r < 3 else 10**6 for r in range(radius + 1))
                cost.append(total * (1.0 + probes + total * max(same, probes / 2.0 ** len(bits)) / 50))
            plans_next: dict[int, tuple[float, list[int]]] = {}
            for used, (work, chosen) in plans.items():
                for raised, extra in enumerate(cost):
                    option = (work + extra, [*chosen, raised - 1])
                    if used + raised <= total_threshold + count and option < plans_next.get(used + raised, (np.inf, [])):
                        plans_next[used + raised] = option
            plans = plans_next
        work, chosen = plans[total_threshold + count]
        if best is None or work < best[0]:
            best = (work, parts, chosen)
    return best[1], best[2]


def block_links(own: np.ndarray, other: np.ndarray, k: int) -> Iterator[tuple[int, int]]:
    """Links within ``k`` bits between two sets of fingerprints that join the
    same sets as all such links do; at most one per fingerprint."""
    nodes, places = np.unique(np.concatenate((own, other)), return_inverse=True)
    parent = np.arange(len(nodes))
    left, right = places[: len(own)], places[len(own) :]

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, print_ in zip(left, own):
        near = right[np.bitwise_count(other ^ print_) <= k]
        groups = parent[near]
        for j in np.unique(groups):
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                yield int(nodes[a]), int(nodes[b])


def near_links(prints: DataFrame, k: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``k``
    bits. ``prints`` holds distinct values of ``fingerprint``."""
    total = prints.count()
    share = min(1.0, 1.2 * SAMPLE / max(1, total))
    rows = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(share * (1 << 20))).limit(SAMPLE)
    sample = np.array([r[0] for r in rows.collect()], np.int64).view(np.uint64)
    parts, thresholds = plan_search(sample, total, k)
    probes = [(i, bits, within(len(bits), t)) for i, (bits, t) in enumerate(zip(parts, thresholds)) if t >= 0]

    def signatures(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2_000):
                signed = batch.fingerprint.to_numpy()[start : start + 2_000]
                for part, bits, masks in probes:
                    keys = (values_of(signed.view(np.uint64), bits)[:, None] ^ masks).ravel().view(np.int64)
                    probe = np.tile(np.arange(len(masks)) > 0, len(signed))
                    yield pd.DataFrame({"part": part, "key": keys, "probe": probe, "fingerprint": np.repeat(signed, len(masks))})

    signed = prints.mapInPandas(signatures, "part int, key long, probe boolean, fingerprint long")
    signed = stored(signed, "fingerprint-probes")
    # Values that hold no fingerprint of their own or nothing else give no link.
    sizes = signed.groupBy("part", "key").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(~F.col("probe"), 1)).alias("own")
    ).where("own > 0 and n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = signed.join(sizes.withColumn("blocks", blocks), ["part", "key"])
    # A large group is cut into blocks, and every pair of blocks meets in a task of its own.
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    paired = placed.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.select(
        "part", "key", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
        "block", "probe", "fingerprint",
    )

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        names = ["part", "key", "low", "high"]
        for batch in batches:
            rows = batch if rest is None else pd.concat((rest, batch))
            keys = rows[names].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            edges = [0, *cuts] if len(rows) else []
            found = []
            for start, stop in zip(edges[:-1], edges[1:]):
                found += link_group(rows.iloc[start:stop])
            rest = rows.iloc[edges[-1] :] if edges else None
            yield pd.DataFrame(found, columns=["a", "b"])
        if rest is not None:
            yield pd.DataFrame(link_group(rest), columns=["a", "b"])

    def link_group(rows: pd.DataFrame) -> list[tuple[int, int]]:
        prints = rows.fingerprint.to_numpy().view(np.uint64)
        own, first = ~rows.probe.to_numpy(), (rows.block == rows.low).to_numpy()
        if rows.low.iloc[0] == rows.high.iloc[0]:
            found = list(block_links(prints[own], prints, k))
        else:
            found = [*block_links(prints[own & first], prints[~first], k), *block_links(prints[own & ~first], prints[first], k)]
        return [tuple(np.array(pair, np.uint64).view(np.int64)) for pair in found]

    keys = ["part", "key", "low", "high"]
    spread = paired.repartition(shuffle_partitions(prints.sparkSession), *keys).sortWithinPartitions(*keys)
    return spread.mapInPandas(link, "a long, b long")


def first_of_groups(prints: DataFrame, order: Column, k: int) -> DataFrame:
    """Every distinct ``fingerprint`` with ``first``, the smallest value of
    ``order`` among all rows of ``prints`` in its group."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(order).alias("own")), "distinct-fingerprints")
    links = near_links(distinct.select("fingerprint"), k)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    joined = stored(distinct.join(groups, "fingerprint"), "linked-fingerprints")
    firsts = joined.groupBy("component").agg(F.min("own").alias("first"))
    linked = joined.join(firsts, "component").select("fingerprint", "first")
    return distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("first", "own").alias("first"))


def near_duplicate_groups(docs: DataFrame, words: int = 3, k: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; other columns are
    not read): ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group. Texts without words
    share fingerprint 0. Copies share one fingerprint and cost no comparison.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    groups = first_of_groups(prints, F.col("doc_id"), k)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id")
    )


def keep_first_of_groups(docs: DataFrame, words: int = 3, k: int = 3) -> DataFrame:
    """One row of ``docs`` for every near-duplicate group: the smallest ``doc_id``.

    Rows are told apart by id and text together, so texts that resemble nothing
    all stay, also where ids are NULL or repeated. A row with an id goes before
    one without. ``docs`` is read twice and should be a stored table.
    """
    keys = ["doc_id", "_text_key"]
    keyed = docs.withColumn("_text_key", F.sha2("text", 256))
    prints = stored(fingerprints(keyed, words, keys), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), *keys)
    first = first_of_groups(prints, order, k).select("first.doc_id", "first._text_key").distinct()
    kept = keyed.join(first, same_keys(keyed, first, keys), "left_semi")
    return kept.dropDuplicates(keys).drop("_text_key")
