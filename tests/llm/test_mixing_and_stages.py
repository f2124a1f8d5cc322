"""Rates of the source mix against a plain solution, and pipeline stages that keep every column."""

import math
import os

import corpus_pipeline
import pytest
from millrace.llm import mixing


def _documents(spark, sizes):
    """Made-up documents of the given word counts per source."""
    rows = [(f"{s}", "w " * n) for s, counts in sizes.items() for n in counts]
    return spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(rows)], "doc_id BIGINT, text STRING, source STRING")


@pytest.mark.parametrize("sizes", [
    {"a": [10] * 139}, {"a": [100] * 10, "b": [100] * 20, "c": [100] * 30}, {"a": [7, 20, 400], "b": [5] * 60},
])
def test_every_source_reaches_its_target(spark, sizes):
    mixed = mixing.mix_sources(_documents(spark, sizes), (1, 2, 3)).collect()
    for source, counts in sizes.items():
        rows = [r for r in mixed if r.source == source]
        assert len(rows) == len(counts) and rows[0].source_size == sum(counts)
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(counts)
    whole = {s: sum(c) for s, c in sizes.items()}
    if len(sizes) == 1:
        assert sum(r.taken for r in mixed) == sum(whole.values())


def test_tilts_equal_a_plain_solution(spark):
    sizes, goal, most = [1, 2, 3, 10, 50, 50, 80], 260.0, 3
    classes = spark.createDataFrame([(0, n, 1) for n in sizes], "source_no INT, size BIGINT, docs BIGINT")
    sources = spark.createDataFrame([("a", 0, sum(sizes), goal)], mixing.SOURCE_FIELDS)
    row = mixing.solve_tilts(classes, sources, most).first()
    low, high, mean = -60.0, 60.0, sum(sizes) / len(sizes)
    for _ in range(200):
        middle = (low + high) / 2
        words = sum(n * min(most, math.exp(min(50.0, middle * n / mean))) for n in sizes)
        low, high = (middle, high) if words < goal else (low, middle)
    assert abs(row.tilt - low) < 1e-3


@pytest.fixture(scope="module")
def tagged(spark, corpus):
    """The made-up corpus with columns named like those that stages add."""
    extra = [
        "doc_id % 7 AS score", "'kept as is' AS size", "array(doc_id) AS ranges", "doc_id AS _text_key",
        "'k' AS text_key", "1 AS kept",
    ]
    return corpus.drop("score").selectExpr(
        "doc_id", "text", "'en' AS lang", "source", "length(text) AS n_chars", *extra
    )


@pytest.mark.parametrize("place", range(4))
def test_stages_keep_every_column(spark, tagged, data_root, place):
    name, stage = corpus_pipeline.STAGES[place]
    tables = os.path.join(data_root, "sf0.001")
    before = {r.doc_id: r for r in tagged.collect()}
    after = stage(spark, tagged, tables).collect()
    assert after and list(after[0].asDict()) == tagged.columns, name
    for r in after:
        old = before[r.doc_id]
        assert (r.score, r.size, r.ranges, r._text_key, r.text_key, r.kept) == (
            old.score, old["size"], old.ranges, old._text_key, old.text_key, old.kept
        )
    if name != "source mix":  # which may leave out any document
        assert {"one", "Zwölf Öfen 北京 😀 ok"} <= {r.text for r in after}


def test_a_single_source_is_kept_whole(spark, tagged):
    one = tagged.selectExpr("doc_id", "text", "lang", "'only' AS source", "n_chars")
    assert corpus_pipeline.STAGES[3][1](spark, one, "").count() == one.count()
