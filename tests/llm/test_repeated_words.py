"""Removal of repeated word sequences against plain versions, on small made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest
from millrace.llm import repeated_words
from millrace.llm.fm_index import FmIndex

WORD = r"[^\x20\x09-\x0D]+"


def test_backward_search_finds_every_match():
    rng = np.random.default_rng(2)
    texts = [rng.integers(1, 4, rng.integers(0, 12)).tolist() for _ in range(60)]
    symbols = np.array([s for t in texts for s in [*t, 0]])
    index = FmIndex(symbols, 5)
    for _ in range(300):
        pattern = rng.integers(1, 4, rng.integers(1, 8)).tolist()
        low, high = np.array([0]), np.array([len(symbols)])
        for s in reversed(pattern):
            low, high = index.extend(np.array([s]), low, high)
        found = sorted(index.order[int(low[0]) : int(high[0])].tolist())
        assert found == [i for i in range(len(symbols)) if symbols[i : i + len(pattern)].tolist() == pattern]
        if found and len(pattern) >= 5:
            low, high = index.shorten(low)
            assert high[0] - low[0] == sum(symbols[i : i + 5].tolist() == pattern[:5] for i in range(len(symbols)))


def _plain(rows):
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words = re.findall(WORD, text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("hot, indexed, letters", [(5_000, 40_000, 3), (5_000, 5, 60), (2, 40_000, 3), (2, 7, 60)])
def test_removed_words_equal_a_plain_version(spark, monkeypatch, hot, indexed, letters):
    monkeypatch.setattr(repeated_words, "HOT_PIECES", hot)
    monkeypatch.setattr(repeated_words, "INDEXED_PIECES", indexed)
    rng = np.random.default_rng(letters)
    words = ["Wort", "wort", "北京", "é", ",", "<a>", *(f"w{i}" for i in range(letters))]
    text = [" ".join(rng.choice(words, rng.integers(0, 120))) for _ in range(40)]
    passage = " ".join(rng.choice(words, 33))
    text += [f"{t[:60]} {passage}\n\n{t[-50:]}" for t in text[:25]] + [text[3], text[3], "ab " * 200, " ab" * 90]
    text += [passage, " ".join(passage.split()[:20]), " ".join(passage.split()[:19]), "", " \t", "x" * 5000]
    ids = rng.permutation(len(text)).tolist()
    rows = [*zip(ids, text), (None, passage + " end"), (9999, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").selectExpr("*", "1 AS kept", "2 AS text_key", "3 AS n")
    got = repeated_words.remove_repeated_words(docs.repartition(5)).collect()
    assert sorted(map(tuple, got), key=repr) == _plain(rows)


@pytest.mark.parametrize("phrase", [1, 3, 7, 12, 15])
def test_a_phrase_that_repeats_in_one_place_only(spark, phrase):
    rows = [(n, " ".join(f"p{n}w{i % phrase}" for i in range(n))) for n in range(19 + phrase, 37)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = repeated_words.remove_repeated_words(docs).collect()
    assert sorted(map(tuple, got), key=repr) == _plain(rows)


def test_repeated_rows_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (1, "other " + text), (2, text)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = Counter((r.doc_id, r.n_words, r.n_removed) for r in repeated_words.remove_repeated_words(docs).collect())
    assert got in (Counter({(1, 30, 0): 2, (1, 31, 30): 1, (2, 30, 30): 1}), Counter({(1, 30, 30): 2, (1, 31, 0): 1, (2, 30, 30): 1}))
    assert repeated_words.remove_repeated_words(docs.limit(0)).count() == 0
