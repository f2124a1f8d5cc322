"""Score texts for toxicity with a string-kernel support vector machine.

The kernel compares two words by the letter triples they share as subsequences.
A triple's letters need not be neighbours: every letter between them lowers its
weight, so an insult with gaps or inserted characters still resembles the plain
one. Nyström landmarks turn the kernel into a few features per word, on which a
linear machine is trained. Landmark features are sums over triples, and so is
the trained machine: it is kept as one weight per triple, and scoring a word
takes table lookups only. A text is judged by its most telling words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import hashed_sample, stored
from millrace.llm.texts import split_words, text_slices

# Labelled texts, and words of them, that the machine is trained on, at most.
TRAINING_TEXTS = 20_000
TRAINING_WORDS = 20_000
LANDMARKS = 256
# Greatest distance between the first and last letter of a triple, and the
# weight that each letter between them costs.
SPAN = 6
DECAY = 0.5

# Least log-odds, by a cautious estimate, of a word in toxic texts.
CLEAR_ODDS = 1.0

# Letters from a to z have the codes 1 to 26. Those of other scripts share the
# codes from OTHER on: a prime number of them, more than most alphabets need, so
# that neighbouring letters differ.
START, END, OTHER, OTHERS = 27, 28, 29, 97
LETTER_BITS = 7
TRIPLES = 1 << 3 * LETTER_BITS
LOOKALIKE = dict(zip("013457", "oieast"))


def _letter(code: int) -> int:
    """1 to 26 for Latin letters, also accented or replaced by a digit, OTHER and
    above for letters of other scripts and 0 for all characters that are skipped."""
    char = LOOKALIKE.get(chr(code), chr(code))
    if not char.isalpha():
        return 0
    plain = unicodedata.normalize("NFKD", char).casefold()
    if "a" <= plain[0] <= "z":
        return ord(plain[0]) - 96
    number = 0
    for part in filter(str.isalpha, plain):  # several for a Korean syllable
        number = number * 31 + ord(part)
    return OTHER + number % OTHERS


# Up to the first code point after the last letter; that one and all above are skipped.
LETTERS = np.array([_letter(c) for c in range(0x33480)], np.uint8)


def letters_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all words in one array, each word between START and END, and
    where every word starts (one more than words)."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), "<u4")
    letters = LETTERS[np.minimum(codes, len(LETTERS) - 1)]
    ends = np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64))
    used = letters > 0
    ends = np.concatenate(([0], np.cumsum(used)))[np.concatenate(([0], ends))]
    marked = np.insert(letters[used], np.repeat(ends, 2)[1:-1], np.tile(np.array([START, END], np.uint8), len(ends) - 1))
    return marked, ends + 2 * np.arange(len(ends))


def triples(letters: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of distances: places of the first letter, triple, weight."""
    word = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    wide = letters.astype(np.int32)
    for last in range(2, SPAN + 1):
        places = np.flatnonzero(word[last:] == word[:-last]) if len(word) > last else np.zeros(0, np.int64)
        for middle in range(1, last):
            triple = wide[places] << 2 * LETTER_BITS | wide[places + middle] << LETTER_BITS | wide[places + last]
            yield places, triple, DECAY ** (last - 2)


def word_norms(starts: np.ndarray) -> np.ndarray:
    """Length of a word's feature vector if no triple occurred twice."""
    size = np.diff(starts)
    squares = sum(np.maximum(size - last, 0) * (last - 1) * DECAY ** (2 * (last - 2)) for last in range(2, SPAN + 1))
    return np.sqrt(np.maximum(squares, 1.0))


def lookup(words: pa.Array, weights: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """Sum of triple weights per word over its norm; ``weights`` has one row per
    triple, or where ``rows`` tells, and any number of columns."""
    letters, starts = letters_of(words)
    total = np.zeros((len(letters) + 1, *weights.shape[1:]), np.float32)
    for places, triple, weight in triples(letters, starts):
        total[places + 1] += weight * weights[triple if rows is None else rows[triple]]
    sums = np.diff(np.cumsum(total, axis=0, dtype=np.float64)[starts], axis=0)
    return sums / word_norms(starts).reshape(-1, *[1] * (weights.ndim - 1))


class Machine(NamedTuple):
    """Weight of every triple, the offset, and the calibration of a text."""

    weights: np.ndarray
    offset: float
    pooled: np.ndarray


def spelled_out(names: pa.Array, codes: np.ndarray, least: int = 4) -> list[str]:
    """Words written letter by letter: runs of at least ``least`` single letters."""
    single = np.concatenate(([False], pc.utf8_length(names).to_numpy(zero_copy_only=False)[codes] == 1, [False]))
    edges = np.flatnonzero(single[1:] != single[:-1]).reshape(-1, 2)
    return ["".join(names.take(pa.array(codes[a:b])).to_pylist()) for a, b in edges if b - a >= least]


def pool(texts: pa.Array, weights: np.ndarray, offset: float) -> np.ndarray:
    """What a text's words say: strongest word, sum and number of telling words
    and length, each on a scale that fits the calibration."""
    words = split_words(texts)
    distinct = lookup(words.distinct, weights) + offset if len(words.distinct) else np.zeros(0)
    rows = []
    for codes in np.split(words.codes, words.starts[1:-1]):
        says = distinct[codes]
        if len(joined := spelled_out(words.distinct, codes)):
            says = np.concatenate((says, lookup(pa.array(joined), weights) + offset))
        telling = np.maximum(says, 0)
        size = np.log1p(len(says))
        top = np.sort(np.partition(telling, -3)[-3:])[::-1] if len(telling) > 3 else np.sort(np.r_[telling, 0, 0, 0])[::-1][:3]
        rows.append([*top, np.log1p(telling.sum()), np.log1p((telling > 0).sum()), size * np.log1p(telling.sum()) / 5, size / 5])
    return np.array(rows).reshape(-1, 7)


def _newton(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float, hinge: bool) -> np.ndarray:
    """Linear separator by Newton steps: squared hinge loss, or logistic loss."""
    rows = np.c_[rows, np.ones(len(rows))]
    signs, found = 2.0 * labels - 1, np.zeros(rows.shape[1])
    penalty = ridge * np.eye(rows.shape[1])
    for _ in range(25):
        margin = signs * (rows @ found)
        if hinge:
            slope, curve = -np.maximum(0, 1 - margin), (margin < 1).astype(float)
        else:
            chance = 1 / (1 + np.exp(np.clip(margin, -30, 30)))
            slope, curve = -chance, chance * (1 - chance) + 1e-6
        step = np.linalg.solve((rows * (weights * curve)[:, None]).T @ rows + penalty,
                               rows.T @ (weights * slope * signs) + penalty @ found)
        found = found - step
        if np.abs(step).max() < 1e-6:
            break
    return found


def train_words(names: list[str], toxic: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The machine for single words: one weight per triple, and the offset.
    Landmarks are the first words of either kind, so pass the weightiest first."""
    words = pa.array(names)
    bad, good = np.flatnonzero(toxic), np.flatnonzero(~toxic)
    landmarks = words.take(pa.array(np.r_[bad[: LANDMARKS // 2], good[: LANDMARKS - min(len(bad), LANDMARKS // 2)]]))
    letters, starts = letters_of(landmarks)
    owner = np.repeat(np.arange(len(landmarks)), np.diff(starts))
    # Only triples of landmarks have rows of their own; all others share the empty row 0.
    known = np.unique(np.concatenate([triple for _, triple, _ in triples(letters, starts)]))
    rows = np.zeros(TRIPLES, np.int32)
    rows[known] = np.arange(1, len(known) + 1)
    table = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    for places, triple, weight_ in triples(letters, starts):
        np.add.at(table, (rows[triple], owner[places]), weight_)
    table /= word_norms(starts)
    values, vectors = np.linalg.eigh(table.T @ table)
    root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
    kernel = np.concatenate([lookup(words.slice(i, 500), table, rows) for i in range(0, len(words), 500)])
    found = _newton(kernel @ root, toxic.astype(float), weight, 0.05, hinge=True)
    weights = np.zeros(TRIPLES, np.float32)
    weights[known] = (table @ (root @ found[:-1]))[1:]
    return weights, float(found[-1])


def _word_counts(texts: DataFrame) -> DataFrame:
    """In how many toxic and other texts each word occurs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in text_slices(batches):
            lower = pc.utf8_lower(pc.replace_substring_regex(part, r"[^\pL\pN\s]+", ""))
            words = split_words(lower)
            doc = np.repeat(np.arange(len(part)), np.diff(words.starts))
            pairs = np.unique(doc.astype(np.int64) << 32 | words.codes)
            toxic = rows.column("toxic").to_numpy()[pairs >> 32]
            names = words.distinct.take(pa.array(pairs & 0xFFFFFFFF)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([names, pa.array(toxic.astype(np.int64))], ["word", "toxic"])

    counted = texts.select("text", "toxic").mapInArrow(run, "word string, toxic long").groupBy("word")
    return counted.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))


def _with_insertions(word: str, weight: float) -> list[tuple[str, float]]:
    """The word with a foreign letter at each inner place, as lighter examples."""
    return [(f"{word[:i]}x{word[i:]}", weight / 4 / len(word)) for i in range(1, len(word))]


def train(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit on at most TRAINING_TEXTS of the labelled texts (``toxic`` 0 or 1), and
    on at most TRAINING_WORDS of their words, the most telling and most frequent first.

    A word counts as toxic where it is far likelier in toxic texts than in
    others, by a cautious estimate. Without toxic texts every score is near 0.
    """
    sample = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = hashed_sample(sample, "doc_id", TRAINING_TEXTS)
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxicity-training")
    shares = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not shares.get(1) or not shares.get(0):
        return Machine(np.zeros(TRIPLES, np.float32), -1.0, np.r_[np.zeros(7), 5.0 if shares.get(1) else -5.0])
    counts = stored(_word_counts(texts), "toxicity-words")
    odds = F.log((F.col("bad") + 0.5) / shares[1]) - F.log((F.col("good") + 0.5) / shares[0])
    caution = 2 * F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    rated = counts.withColumn("odds", odds - caution)
    bad = rated.where(F.col("odds") > CLEAR_ODDS).where("bad > 2").orderBy(F.desc("odds"), "word").limit(TRAINING_WORDS // 10).collect()
    common = rated.where("good > 0 and odds <= 0").orderBy(F.desc("good"), "word").limit(TRAINING_WORDS // 2).collect()
    rare = rated.where("good > 0 and odds <= 0").orderBy(F.xxhash64("word"), "word").limit(TRAINING_WORDS // 2).collect()
    good = list({r.word: r for r in [*common[: LANDMARKS // 2], *rare, *common]}.values())
    names = [(r.word, r.bad) for r in bad] + [v for r in bad for v in _with_insertions(r.word, r.bad)]
    toxic = np.arange(len(names) + len(good)) < len(names)
    weight = np.r_[[w for _, w in names], np.log1p([r.good for r in good])]
    if toxic.any():
        weight[toxic] *= weight[~toxic].sum() / weight[toxic].sum() / 4
    weights, offset = train_words([*(n for n, _ in names), *(r.word for r in good)], toxic, weight)

    def pooled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in text_slices(batches):
            values = pool(part, weights, offset)
            yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.array(list(values))], ["toxic", "says"])

    seen = texts.select("text", "toxic").mapInArrow(pooled, "toxic int, says array<double>").toPandas()
    rows, toxic = np.stack(seen["says"]), seen["toxic"].to_numpy(np.float64)
    return Machine(weights, offset, _newton(rows, toxic, np.ones(len(rows)), 0.1, hinge=False))


def score_texts(docs: DataFrame, machine: Machine) -> DataFrame:
    """All rows of ``docs`` with ``score``, 0 to 1, of the whole text; NULL texts
    are scored as empty ones. A column ``score`` in ``docs`` is replaced."""
    kept = docs.drop("score")
    names = kept.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            values = np.c_[pool(texts, machine.weights, machine.offset), np.ones(len(texts))] @ machine.pooled
            score = pa.array(1 / (1 + np.exp(-np.clip(values, -30, 30))))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), score], [*names, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, score double")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept out of training: one fold of its id's CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))
