"""Merging small landed files: no row is lost or repeated, whoever reads and whenever."""

import pytest
from pyspark.sql import functions as F

from millrace.sources import compaction as c

SCHEMA = "id BIGINT, note STRING, year INT, month INT, day INT"


def land(spark, prefix, rows, files):
    spark.createDataFrame(rows, SCHEMA).repartition(files).write.mode("append").partitionBy("year", "month", "day").parquet(prefix)


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rows_stay_equal_and_files_fall_to_the_plan(spark, tmp_path):
    prefix = f"{tmp_path}/landing zone"
    rows = [(i % 50, "é" * (i % 7), 2026, 1, 1 + i % 2) for i in range(400)] + [(None, None, 2026, 2, 3)]
    land(spark, prefix, rows, 12)
    schema = spark.createDataFrame([], SCHEMA).schema
    c.start_compaction(spark, prefix)
    before = c.current_files(spark, prefix).groupBy("month", "day").agg(F.count("file"), F.sum("bytes")).collect()
    target = 4000
    assert c.compact_landing(spark, prefix, schema, target) == 24
    assert sorted_rows(c.read_compacted(spark, prefix, schema)) == sorted(rows, key=repr)
    after = {(r.month, r.day): r[2] for r in c.current_files(spark, prefix).groupBy("month", "day").count().collect()}
    for month, day, files, size in before:
        assert after[month, day] <= min(files, 1 + 2 * size / target)
    assert max(r.bytes for r in c.current_files(spark, prefix).collect()) <= 2 * target
    # Readers of the plain folder are not disturbed.
    plain = spark.read.schema(schema).parquet(prefix)
    assert sorted_rows(plain.select(*schema.names)) == sorted(rows, key=repr)

    # More files land in a merged day; the next merge takes them in.
    more = [(1000 + i, "late", 2026, 1, 1) for i in range(30)]
    land(spark, prefix, more, 5)
    for _ in range(2):
        assert sorted_rows(c.read_compacted(spark, prefix, schema)) == sorted(rows + more, key=repr)
        c.compact_landing(spark, prefix, schema, target)


def test_a_merge_that_stops_before_its_log_entry_changes_nothing(spark, tmp_path, monkeypatch):
    prefix = str(tmp_path / "landing")
    rows = [(i, "x", 2026, 1, 1) for i in range(10, 50)]
    land(spark, prefix, rows, 4)
    schema = spark.createDataFrame([], SCHEMA).schema
    c.start_compaction(spark, prefix)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        # ``coalesce`` is first called for the log entry, when the merged files are complete.
        patched.setattr(type(spark.range(1)), "coalesce", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            c.compact_landing(spark, prefix, schema)
    assert c.current_files(spark, prefix).count() == 4
    assert sorted_rows(c.read_compacted(spark, prefix, schema)) == rows
    assert c.compact_landing(spark, prefix, schema) == 4
    assert c.current_files(spark, prefix).count() == 1
    assert sorted_rows(c.read_compacted(spark, prefix, schema)) == rows
    assert c.compact_landing(spark, prefix, schema) == 0
