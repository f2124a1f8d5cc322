"""Keep or drop documents by base rules and learned rules on text statistics.

The learned rules are gradient-boosted trees fitted on labelled documents.
Their score can only fall as symbols, repeated lines or repeated words take a
greater share of a text, whatever the sample happens to suggest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.boosted_trees import Trees, fit_trees
from millrace.llm.frames import hashed_sample, stored
from millrace.llm.texts import Words, split_words, sums, text_slices

# Labelled documents that the trees are fitted on, at most.
TRAINING_ROWS = 20_000
FEWEST_WORDS = 50
MOST_REPEATED = 0.5
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE_COUNTS = ["n_capitals", "n_digits", "n_marks", "n_lines", "n_distinct"]
# Shares the trees see, with the direction in which they may move the score.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1,
    "capitals": 0, "digits": 0, "marks": 0, "line_words": 0, "distinct": 0,
}
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
MARKS = b"!?.,;:|"


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words that lie in a run of three words found more than once
    in that text, first occurrences included."""
    starts, codes = words.starts, words.codes.astype(np.uint64)
    doc = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    if len(codes) < 3:
        return np.zeros(len(starts) - 1, np.int64)
    whole = doc[2:] == doc[:-2]
    key = codes[:-2]
    for more in (codes[1:-1], codes[2:], doc[:-2]):
        _, key = np.unique(key << np.uint64(32) | more, return_inverse=True)
        key = key.astype(np.uint64)
    key = np.where(whole, key, len(key) + np.arange(len(key), dtype=np.uint64))
    _, places, counts = np.unique(key, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(counts[places] > 1)
    marked = np.zeros(len(codes), bool)
    for shift in range(3):
        marked[twice + shift] = True
    return sums(marked, starts)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every row's whole text, all 0 for NULL."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            words = split_words(texts)
            lengths = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False).astype(np.int64)
            size = np.diff(words.starts)
            chars = sums(lengths[words.codes], words.starts)
            out = [size, chars]
            rest = []
            for text, distinct in zip(texts, np.split(words.codes, words.starts[1:-1])):
                raw = text.as_buffer().to_pybytes()
                lines = [line for line in raw.split(b"\n") if line.strip()]
                counts = [len(raw) - len(raw.translate(None, kind)) for kind in (SYMBOLS, CAPITALS, DIGITS, MARKS)]
                rest.append([counts[0], len(lines) - len(set(lines)), *counts[1:], len(lines), len(np.unique(distinct))])
            symbols, repeats, *more = np.array(rest, np.int64).reshape(-1, 7).T
            out += [symbols, repeats, repeated_words(words), *more]
            arrays = [rows.column("doc_id"), *(pa.array(a.astype(np.int64)) for a in out)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *COUNTS, *MORE_COUNTS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"{c} long" for c in [*COUNTS, *MORE_COUNTS])
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {fields}")


def features(counts: np.ndarray) -> np.ndarray:
    """FEATURES from columns COUNTS and MORE_COUNTS."""
    words, chars, symbols, dup_lines, repeats, capitals, digits, marks, lines, distinct = counts.astype(np.float64)
    words, chars, lines = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack(
        [np.log(words), chars / words, symbols / chars, dup_lines / lines, repeats / words,
         capitals / chars, digits / chars, marks / chars, words / lines, distinct / words], axis=1,
    )


def _fit(statistics: DataFrame, labels: DataFrame) -> Trees:
    labelled = statistics.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    sample = hashed_sample(labelled, "doc_id", TRAINING_ROWS).select(*COUNTS, *MORE_COUNTS, "quality").toPandas()
    if sample.empty:
        none = np.zeros(0, int)
        return Trees(none, none, none, none, none, none, 0, 10.0)
    rows = features(sample[[*COUNTS, *MORE_COUNTS]].to_numpy().T)
    return fit_trees(rows, sample["quality"].to_numpy(np.float64), list(FEATURES.values()))


def judge_quality(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (``doc_id``, ``text``).

    ``base_failed`` marks texts of fewer than FEWEST_WORDS words or with more
    than MOST_REPEATED of their words repeated. ``kept`` is false for those, and
    else true where the trees give ``quality`` (chance of a good document) of at
    least ``limit``. ``labels`` holds ``doc_id`` and ``quality`` 0 or 1; without
    any, the base rules alone decide.
    """
    statistics = stored(text_statistics(docs), "text-statistics")
    trees = _fit(statistics, labels)
    columns = statistics.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy() for c in columns[1:]])
            score = pa.array(1 / (1 + np.exp(-trees.margins(features(counts)))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), score], [*columns, "quality"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in statistics.schema)
    failed = (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    scored = statistics.mapInArrow(run, f"{fields}, quality double")
    return scored.select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("quality") >= limit)).alias("kept"), "quality"
    )
