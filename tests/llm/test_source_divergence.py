"""Divergence between sources against a plain version, on small made-up documents."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from millrace.llm import source_divergence

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def _plain(rows, fewest, top):
    rows = [tuple(v or "" for v in r) for r in rows]
    found = [(t, g, s, re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), t))) for t, g, s in rows]
    out = []
    for lang in {r[1] for r in rows}:
        docs = Counter(w for _, g, _, ws in found if g == lang for w in set(ws))
        kept = [w for w, n in docs.items() if n >= fewest]
        counts = defaultdict(Counter)
        for _, g, s, ws in found:
            if g == lang:
                for name in (("source", s), "lang"):
                    counts[name].update({w: n for w, n in Counter(ws).items() if docs[w] >= fewest})
        rate = {
            name: {w: 1 + 10**9 * (c[w] + 2) // (sum(c.values()) + 2 * len(kept)) for w in kept} for name, c in counts.items()
        }
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for name in counts:
            if name == "lang":
                continue
            pairs = [(-sum(apart(rate[name][w], rate[o][w]) for w in kept), o[1]) for o in counts if o not in (name, "lang")]
            terms = [
                (-apart(rate[name][w], rate["lang"][w]), w) for w in kept
                if counts[name][w] and rate[name][w] > rate["lang"][w]
            ]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda i: (i[0], i[1].encode()))[:most]
                out += [(lang, name[1], part, item, -v, k) for k, (v, item) in enumerate(ordered, 1)]
    return sorted(out)


@pytest.mark.parametrize("digest_bits", [64, 5])
def test_divergence_equals_a_plain_version(spark, monkeypatch, digest_bits):
    monkeypatch.setattr(source_divergence, "BLOCK_RATES", 100)
    rng = np.random.default_rng(4)
    words = ["Öl", "öl", "a", "B", "ab", "AB", "北京", "x y", "é", *("w" + c for c in "abcdefghijklmnopq")]
    rows = []
    for i in range(400):
        source = int(rng.integers(0, 6))
        text = "".join(w + str(rng.choice([" ", "1", "\n", "-", "\x00"])) for w in rng.choice(words[source : source + 18], rng.integers(0, 15)))
        rows.append((text, "en" if i % 3 else None, None if source == 5 else f"s{source}"))
    rows += [rows[7]] * 30 + [(None, "xx", "s1"), ("", "xx", "s2"), ("rare", "xx", None), (None, None, "empty")]
    docs = spark.createDataFrame(rows, "text STRING, lang STRING, source STRING").selectExpr("*", "1 AS n", "2 AS term")
    got = source_divergence.audit_sources(docs.repartition(3), 10, 4, digest_bits).collect()
    assert sorted(map(tuple, got)) == _plain(rows, 10, 4)


def test_empty_tables_and_huge_counts(spark):
    docs = spark.createDataFrame([], "text STRING, lang STRING, source STRING")
    assert source_divergence.audit_sources(docs).count() == 0
    count, mass = 4 * 10**12 + 1, 9 * 10**15 + 7
    rate = source_divergence._rate(source_divergence.F.lit(count), source_divergence.F.lit(mass))
    assert spark.range(1).select(rate).first()[0] == 1 + 10**9 * (count + 2) // mass
