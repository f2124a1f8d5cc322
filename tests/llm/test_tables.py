"""Vector search and URL verdicts on small made-up tables, and all operators on empty ones."""

import numpy as np
import pytest

from millrace.llm import near_duplicates, packing, quality, repeated_text, toxicity, url_reputation, vector_search
from millrace.llm.frames import hashed_sample
from millrace.llm.token_ids import read_tokenizer
from millrace.llm.url_reputation import Rule


def test_nearest_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = {i: rng.normal(size=24).tolist() for i in range(600)}
    rows |= {i: rows[3] for i in range(600, 640)} | {700: [0.0] * 24, 701: None, 702: [float("nan")] * 24}
    vectors = spark.createDataFrame(list(rows.items()), "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in rows.items() if v and np.isfinite(v).all() and any(v)}
    want = set()
    for q in (i for i in good if i % 50 == 0):
        near = sorted((-round(float(v @ good[q]), 10), i) for i, v in good.items() if i != q)[:5]
        want |= {(q, rank, i) for rank, (_, i) in enumerate(near, 1)}
    got = {(r.query_id, r["rank"], r.vec_id) for r in found}
    assert len(got & want) / len(want) > 0.9 and len(got) == len(want)


@pytest.mark.parametrize("distinct, copies, block", [(3, 0, 20_000), (6, 0, 20_000), (10, 0, 4), (2, 60, 20_000)])
def test_few_distinct_vectors_still_fill_every_result(spark, monkeypatch, distinct, copies, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    rng = np.random.default_rng(distinct)
    rows = {i: rng.normal(size=64).tolist() for i in range(distinct)}
    rows |= {i: rows[0] for i in range(distinct, distinct + copies)}
    vectors = spark.createDataFrame(list(rows.items()), "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = vector_search.nearest_neighbours(vectors, vectors.where(f"vec_id < {distinct}"), 5).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows.items()}
    sizes = {q: sum(r.query_id == q for r in found) for q in range(distinct)}
    assert sizes == {q: min(5, len(rows) - 1) for q in range(distinct)}
    if len(rows) <= 6 or copies:
        want = {
            (q, rank, i) for q in range(distinct)
            for rank, (_, i) in enumerate(sorted((-round(float(unit[i] @ unit[q]), 10), i) for i in rows if i != q)[:5], 1)
        }
        assert {(r.query_id, r["rank"], r.vec_id) for r in found} == want


def test_url_rules_and_reputation(spark):
    rules = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("com", "/de/", "block")]
    urls = [
        "http://a.Example.org/es/1?x", "https://example.org/en#t", "http://notexample.com/de/9", "http://bad.net/x",
        "http://good.net/de/", None, "no scheme", "http://org", "http://example.org",
    ]
    bad = [(i, "http://bad.net/p", 1) for i in range(100, 140)] + [(i, "http://good.net/p", 0) for i in range(200, 260)]
    pages = spark.createDataFrame([*enumerate(urls), *((i, u) for i, u, _ in bad)], "page_id BIGINT, url STRING")
    outcomes = spark.createDataFrame([(i, b) for i, _, b in bad], "page_id BIGINT, bad INT")
    got = {r.page_id: tuple(r)[1:5] for r in url_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en", "org/", "allow"),
        ("notexample.com", "/de/9", "com/de/", "block"), ("bad.net", "/x", None, "block"),
        ("good.net", "/de/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("org", "", None, "allow"), ("example.org", "", None, "allow"),
    ]


def test_hosts_without_labels_are_judged_by_domain_then_suffix(spark):
    seen = [(f"http://h{i % 8}.bad.net/{i}", 1) for i in range(400)] + [(f"http://h{i % 8}.good.net/{i}", 0) for i in range(400)]
    seen += [(f"http://s{i % 40}.zip/{i}", 1) for i in range(400)] + [(f"http://10.0.0.{i % 4}/{i}", 1) for i in range(80)]
    new = {"http://new.bad.net/": "block", "http://new.bad.net.:8080/": "block", "http://new.good.net/": "allow",
           "http://other.net/": "allow", "http://new.zip/": "block", "http://x.unknown/": "allow", "http://99.9.0.1/": "allow"}
    pages = spark.createDataFrame([*enumerate([u for u, _ in seen] + list(new))], "page_id BIGINT, url STRING")
    outcomes = spark.createDataFrame([(i, bad) for i, (_, bad) in enumerate(seen)], "page_id BIGINT, bad INT")
    judged = {r.page_id: r.verdict for r in url_reputation.judge_urls(pages, outcomes, []).collect()}
    assert {u: judged[len(seen) + i] for i, u in enumerate(new)} == new
    assert len(judged) == pages.count()


def test_new_hosts_of_a_mixed_domain_are_allowed(spark):
    # Hosts of mixed.net are wholly bad or wholly good; all of bad.net are bad. Made up for the test.
    seen = [(f"http://h{i % 50}.mixed.net/{i}", int(i % 50 < 30)) for i in range(1000)]
    seen += [(f"http://h{i % 50}.bad.net/{i}", 1) for i in range(1000)]
    new = {"http://new.mixed.net/": "allow", "http://new.bad.net/": "block", "http://h1.mixed.net/": "block",
           "http://h40.mixed.net/": "allow", "http://other.net/": "allow"}
    pages = spark.createDataFrame([*enumerate([u for u, _ in seen] + list(new))], "page_id BIGINT, url STRING")
    outcomes = spark.createDataFrame([(i, bad) for i, (_, bad) in enumerate(seen)], "page_id BIGINT, bad INT")
    judged = {r.page_id: r for r in url_reputation.judge_urls(pages, outcomes, []).collect()}
    assert {u: judged[len(seen) + i].verdict for i, u in enumerate(new)} == new


def test_posterior_rates_against_plain_arithmetic(spark):
    pages = {"a.x.net": (9, 10), "b.x.net": (1, 20), "c.y.net": (0, 5), "d.z.org": (7, 7), "e.z.org": (2, 8)}
    rows = [(h, int(i < bad)) for h, (bad, n) in pages.items() for i in range(n)]

    def shrink(units, priors):
        noise = sum(p * (1 - p) for p in priors.values())
        room = sum(priors[u] * (1 - priors[u]) * (n - 1) for u, (_, n) in units.items())
        alike = (sum((b - n * priors[u]) ** 2 / n for u, (b, n) in units.items()) - noise) / room
        strength = min(1e4, max(1, 1 / alike - 1)) if alike > 0 else 1e4
        return {u: (b + strength * priors[u]) / (n + strength) for u, (b, n) in units.items()}

    def summed(parts):
        out = {}
        for h, (b, n) in pages.items():
            key = ".".join(h.split(".")[-parts:])
            out[key] = (out.get(key, (0, 0))[0] + b, out.get(key, (0, 0))[1] + n)
        return out

    total = sum(b for b, _ in pages.values()) / sum(n for _, n in pages.values())
    suffixes = shrink(summed(1), {u: total for u in summed(1)})
    domains = shrink(summed(2), {u: suffixes[u.split(".")[-1]] for u in summed(2)})
    hosts = shrink(pages, {u: domains[u.split(".", 1)[1]] for u in pages})
    found = url_reputation.reputation(spark.createDataFrame(rows, "host STRING, bad INT"))
    for got, want in zip(found, (hosts, domains, suffixes)):
        rates = {r[0]: r.bad_rate for r in got.collect()}
        assert rates.keys() == want.keys() and all(abs(rates[u] - want[u]) < 1e-9 for u in want)


def test_sites_under_a_public_suffix_have_their_own_rates(spark):
    hosts = ["a.shop.co.uk", "shop.co.uk", "co.uk", "x.uk", "a.b.example.com", "me.city.kawasaki.jp", "localhost", "10.0.0.1:80"]
    suffix, domain = url_reputation.domain_parts(url_reputation.F.col("host"), ["co.uk", "city.kawasaki.jp"])
    parts = spark.createDataFrame([(h,) for h in hosts], "host STRING").select(suffix, domain).collect()
    assert [tuple(p) for p in parts] == [
        ("co.uk", "shop.co.uk"), ("co.uk", "shop.co.uk"), ("co.uk", "co.uk"), ("uk", "x.uk"), ("com", "example.com"),
        ("city.kawasaki.jp", "me.city.kawasaki.jp"), ("localhost", "localhost"), ("10.0.0.1", "10.0.0.1"),
    ]
    seen = [(f"http://h{i % 8}.bad.co.uk/{i}", 1) for i in range(400)]
    seen += [(f"http://h{i % 8}.site{i % 5}.co.uk/{i}", 0) for i in range(400)]
    new = {"http://new.bad.co.uk/": "block", "http://new.site1.co.uk/": "allow", "http://other.co.uk/": "allow"}
    pages = spark.createDataFrame([*enumerate([u for u, _ in seen] + list(new))], "page_id BIGINT, url STRING")
    outcomes = spark.createDataFrame([(i, bad) for i, (_, bad) in enumerate(seen)], "page_id BIGINT, bad INT")
    judged = url_reputation.judge_urls(pages, outcomes, [], public_suffixes=["co.uk"]).where(f"page_id >= {len(seen)}")
    assert [r.verdict for r in judged.orderBy("page_id").collect()] == list(new.values())


def test_samples_are_the_smallest_hashes(spark):
    rows = spark.range(30_000).withColumnRenamed("id", "doc_id")
    hashes = {r.doc_id: r.h for r in rows.selectExpr("doc_id", "xxhash64(doc_id) AS h").collect()}
    for size in (0, 1, 500, 29_990, 40_000):
        got = {r.doc_id for r in hashed_sample(rows, "doc_id", size).collect()}
        assert got == set(sorted(hashes, key=hashes.get)[:size])


def test_empty_tables_give_empty_results(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert repeated_text.remove_repeats(docs).count() == 0
    assert packing.pack_documents(docs, read_tokenizer(tokenizer_file), 1, 64).count() == 0
    assert quality.judge_quality(docs, labels).count() == 0
    assert toxicity.score_texts(docs, toxicity.train(docs, labels)).count() == 0
    vectors = spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    assert vector_search.nearest_neighbours(vectors, vectors).count() == 0
