"""Audit how far the sources of each language differ in the terms they use.

Counts travel under 64-bit digests of the terms, never under the terms. Tasks
write their term counts once, with the text beside its digest, and counting
reads every column but the text. The least and the greatest text of each digest
are found apart from that. Where they differ, several terms share
the digest, and only its counts are split by text and taken again. The texts are
joined to the few terms that reach the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.frames import same_keys, shuffle_partitions, stored
from millrace.llm.texts import split_words, text_slices

# Everything between terms: ASCII characters that are not letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

# Bytes of text whose terms are counted together before they leave a task.
COUNTED_BYTES = 16 << 20
# Term rates of one language that a task compares at once, about.
BLOCK_RATES = 1_000_000
# Rates are whole billionths.
UNIT = 1_000_000_000

KEY = ["digest", "split"]


def _batches_of_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Array]]:
    """Slices of texts, joined up to COUNTED_BYTES."""
    held, size = [], 0
    for rows, texts in text_slices(batches):
        held.append((rows.select(["lang", "source"]), texts))
        size += texts.nbytes
        if size >= COUNTED_BYTES:
            yield pa.Table.from_batches([r for r, _ in held]), pa.concat_arrays([t for _, t in held])
            held, size = [], 0
    if held:
        yield pa.Table.from_batches([r for r, _ in held]), pa.concat_arrays([t for _, t in held])


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in _batches_of_texts(batches):
        spaced = pc.replace_substring_regex(pc.ascii_lower(texts), BETWEEN_TERMS, " ")
        starts, codes, terms = split_words(spaced)
        if not len(codes):
            continue
        langs, sources = (rows.column(c).combine_chunks().dictionary_encode() for c in ("lang", "source"))
        pair = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        pairs, group = np.unique(pair, return_inverse=True)
        doc = np.repeat(np.arange(len(texts)), np.diff(starts))
        found, occurrences = np.unique(group[doc] * len(terms) + codes, return_counts=True)
        once = np.unique(doc * len(terms) + codes)
        _, docs = np.unique(group[once // len(terms)] * len(terms) + once % len(terms), return_counts=True)
        at = pairs[found // len(terms)]
        yield pa.RecordBatch.from_arrays(
            [
                langs.dictionary.take(pa.array(at // len(sources.dictionary))),
                sources.dictionary.take(pa.array(at % len(sources.dictionary))),
                terms.take(pa.array(found % len(terms))).cast(pa.string()), pa.array(occurrences), pa.array(docs),
            ],
            ["lang", "source", "term", "n", "docs"],
        )


def _kept(written: DataFrame, split: Column, fewest: int) -> tuple[DataFrame, DataFrame]:
    """Counts per source, and the digests found in enough documents of a language."""
    counts = written.withColumn("split", split).groupBy("lang", "source", *KEY).agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )
    counts = stored(counts, "term-counts")
    whole = counts.groupBy("lang", *KEY).agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    return counts, stored(whole.where(F.col("docs") >= fewest).drop("docs"), "kept-terms")


def kept_terms(docs: DataFrame, fewest: int, digest_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """Counts of the terms found in at least ``fewest`` documents of a language,
    and the text of each.

    The counts hold ``lang``, ``source``, ``digest``, ``split``, ``n`` and
    ``lang_n``, the texts ``digest``, ``split`` and ``term``. ``split`` is NULL
    but for terms that share their digest with others.
    """
    counted = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    digest = F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits)
    written = stored(counted.withColumn("digest", digest), "terms")
    counts, kept = _kept(written, F.lit(None).cast("string"), fewest)

    # Distinct texts first: each task sends a text once, and few rows are left to sort.
    texts = written.select("digest", "term").distinct()
    names = stored(texts.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "term-texts")
    shared = names.where("term != last").select("digest", F.lit(True).alias("shared"))
    if not shared.isEmpty():
        marked = written.join(shared, "digest", "left")
        counts, kept = _kept(marked, F.when(F.col("shared"), F.col("term")), fewest)
    found = counts.join(kept, same_keys(counts, kept, ["lang", *KEY])).select(
        counts["lang"], "source", counts["digest"], counts["split"], "n", "lang_n"
    )
    return stored(found, "kept-counts"), names.select("digest", "term")


def _rate(count: Column, mass: Column) -> Column:
    """``1 + floor(UNIT * (count + 2) / mass)``, exact for counts of any size."""
    share, whole = (count + 2).cast("decimal(20,0)") * F.lit(UNIT), mass.cast("decimal(20,0)")
    return F.lit(1) + ((share - share % whole) / whole).cast("long")


def _compare(rows: pa.Table) -> pa.Table:
    """Sum of the divergences between any two sources over one block of terms.

    Rows with a ``term_key`` hold a source's rate of that term, those without one
    its rate of every term that it lacks.
    """
    source = rows.column("source").combine_chunks().dictionary_encode()
    names = source.dictionary
    at, keys = source.indices.to_numpy(), rows.column("term_key")
    rate, plain = rows.column("rate").to_numpy(), pc.is_null(keys).to_numpy()
    absent = np.zeros(len(names), np.int64)
    absent[at[plain]] = rate[plain]
    codes = keys.combine_chunks().dictionary_encode().indices
    term = codes.filter(pc.is_valid(codes)).to_numpy()
    order = np.argsort(term, kind="stable")
    term, at, rate = term[order], at[~plain][order], rate[~plain][order]
    total = np.zeros((len(names), len(names)), np.int64)
    width = max(1, 4 * BLOCK_RATES // max(1, len(names)))
    for first in range(0, int(term[-1]) + 1 if len(term) else 0, width):
        low, high = np.searchsorted(term, [first, first + width])
        rates = np.tile(absent, (int(term[high - 1]) - first + 1, 1))
        rates[term[low:high] - first, at[low:high]] = rate[low:high]
        for i in range(len(names) - 1):
            one, others = rates[:, i : i + 1], rates[:, i + 1 :]
            apart = one - others
            total[i, i + 1 :] += (apart * apart // (one + others)).sum(axis=0)
    a, b = np.triu_indices(len(names), 1)
    lang = pa.repeat(rows.column("lang")[0], len(a))
    return pa.table({"lang": lang, "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": total[a, b]})


def _source_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of every source from every other one of its language. Work and
    result grow with the square of a language's sources, which a task holds once."""
    blocks = max(shuffle_partitions(counts.sparkSession), counts.count() // BLOCK_RATES + 1)
    key = F.xxhash64("digest", "split")
    rates = counts.join(groups, same_keys(counts, groups, ["lang", "source"])).select(
        counts["lang"], counts["source"], F.concat_ws(":", "digest", "split").alias("term_key"),
        F.pmod(key, F.lit(blocks)).alias("block"), _rate(F.col("n"), F.col("mass")).alias("rate"),
    )
    absent = groups.where("terms > 0").select(
        "lang", "source", F.lit(None).cast("string").alias("term_key"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        _rate(F.lit(0), F.col("mass")).alias("rate"),
    )
    parts = rates.unionByName(absent).groupBy("lang", "block").applyInArrow(
        _compare, "lang string, a string, b string, value long"
    )
    ordered = parts.select("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "value")
    sums = stored(ordered.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), "source-pairs")
    both = sums.unionByName(sums.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    others = others.where("source != item")
    return others.join(both.withColumnsRenamed({"a": "source", "b": "item"}), ["lang", "source", "item"], "left").select(
        "lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value")
    )


def audit_sources(docs: DataFrame, fewest: int = 10, top: int = 10, digest_bits: int = 64) -> DataFrame:
    """How each source differs from the others of its language.

    Reads ``text``, ``lang`` and ``source`` of ``docs``; NULL counts as empty, and
    repeated rows count each. Terms are runs of ASCII letters (in lower case) and
    characters outside ASCII. A language keeps its terms found in at least
    ``fewest`` documents. A term's rate is ``1 + floor(10^9 * (count + 2) / (all
    counts + 2 * kept terms))``, and two rates diverge by ``floor((p - q)^2 / (p + q))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` gives each other source of the language, with the divergence summed over
    its kept terms. Part ``term`` gives the ``top`` terms that a source uses more than
    its language does. Ranks go by value, then by item in UTF-8 order. An empty
    table gives an empty result.
    """
    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts, names = kept_terms(filled, fewest, digest_bits)
    per_term = counts.groupBy("lang", *KEY).agg(F.first("lang_n").alias("lang_n"))
    langs = per_term.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_sum"))
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("sum"))
    groups = filled.select("lang", "source").distinct().join(langs, "lang", "left").join(sums, ["lang", "source"], "left")
    terms = F.coalesce("terms", F.lit(0))
    groups = groups.select(
        "lang", "source", terms.alias("terms"), (F.coalesce("sum", F.lit(0)) + 2 * terms).alias("mass"),
        (F.coalesce("lang_sum", F.lit(0)) + 2 * terms).alias("lang_mass"),
    )
    groups = stored(groups, "source-groups")

    p, q = _rate(F.col("n"), F.col("mass")), _rate(F.col("lang_n"), F.col("lang_mass"))
    rated = counts.join(groups, same_keys(counts, groups, ["lang", "source"])).select(
        counts["lang"], counts["source"], *KEY, p.alias("p"), q.alias("q")
    ).where("p > q")
    value = F.expr("(p - q) * (p - q) div (p + q)")
    group = Window.partitionBy("lang", "source")
    leading = rated.withColumn("value", value).withColumn("place", F.rank().over(group.orderBy(F.desc("value"))))
    leading = leading.where(F.col("place") <= top).join(names, "digest").select(
        "lang", "source", F.coalesce("split", "term").alias("item"), "value"
    )
    rank = F.row_number().over(group.orderBy(F.desc("value"), "item")).alias("rank")
    parts = [("pair", _source_pairs(counts, groups)), ("term", leading)]
    pair, term = (
        df.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank) for part, df in parts
    )
    return pair.unionByName(term.where(F.col("rank") <= top))
