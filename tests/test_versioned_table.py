"""Tables in buckets: merges by key, versions and going back, on small rows built here."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.plans.versioned_table import VersionedTable

FIELDS = "k BIGINT, v INT, at INT"


@pytest.fixture
def store(spark, tmp_path):
    schema = T.StructType.fromDDL(FIELDS)
    return lambda buckets=4, new=False: VersionedTable(spark, str(tmp_path / "t"), schema, "k", buckets, new)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merge_keeps_the_greatest_row_of_every_key(spark, store):
    days = [[(1, 5, 1), (2, 5, 1), (None, 1, 1)], [(1, 4, 2), (2, 9, 0), (3, 1, 1)], [(None, None, 9), (None, 2, None), (3, 1, 1)]]
    table = store(new=True)
    for day in days:
        table.merge(spark.createDataFrame(day, FIELDS), ["at", "v"])
    best = {}
    for k, v, at in (r for day in days for r in day):
        rank = (at is not None, at or 0, v is not None, v or 0)
        if k not in best or rank > best[k][0]:
            best[k] = rank, (k, v, at)
    assert rows(table.read()) == sorted((r for _, r in best.values()), key=repr)
    assert rows(store().read()) == rows(table.read())  # a table opened anew
    for day in days:
        assert table.merge(spark.createDataFrame(day, FIELDS), ["at", "v"]) == 0
    assert table.version == 3 and table.merge(spark.createDataFrame([], FIELDS), ["at", "v"]) == 0


def test_merge_rewrites_only_touched_buckets(spark, store):
    table = store(16, new=True)
    table.merge(spark.range(200).select(F.col("id").alias("k"), F.lit(1).alias("v"), F.lit(1).alias("at")), ["at", "v"])
    before = dict(table.folders)
    update = spark.createDataFrame([(7, 2, 2)], FIELDS)
    assert len(before) == 16 and table.merge(update, ["at", "v"]) == 1
    changed = {b for b, folder in table.folders.items() if before[b] != folder}
    assert changed == table.touched_buckets(update) and len(changed) == 1
    assert table.read().count() == 200 and table.read().where("k = 7").first().v == 2


def test_given_rows_win_without_an_order(spark, store):
    table = store(new=True)
    table.merge(spark.createDataFrame([(1, 9, 9), (2, 1, 1)], FIELDS))
    table.merge(spark.createDataFrame([(1, 0, 0)], FIELDS))
    assert rows(table.read()) == [(1, 0, 0), (2, 1, 1)]


def test_versions_stay_readable_and_can_be_switched(spark, store):
    table = store(new=True)
    for n in range(3):
        assert table.replace(spark.createDataFrame([(k, n, n) for k in range(n)], FIELDS)) == n + 1
    table.switch(2)
    again = store()
    assert again.version == 2 and rows(again.read()) == [(0, 1, 1)] and again.versions() == [1, 2, 3]
    assert [again.read(v).count() for v in (1, 2, 3)] == [0, 1, 2]
    assert again.replace(spark.createDataFrame([(5, 5, 5)], FIELDS)) == 4 and again.read(3).count() == 2
    with pytest.raises(ValueError, match="no version 9"):
        again.switch(9)
    with pytest.raises(Exception, match="already exists"):
        store(new=True).replace(spark.createDataFrame([], FIELDS))


def test_a_stopped_write_is_never_seen(spark, store):
    table = store(new=True)
    table.merge(spark.createDataFrame([(1, 1, 1)], FIELDS), ["at", "v"])
    half = spark.createDataFrame([(1, 7, 7), (2, 7, 7)], FIELDS).withColumn("__bucket", F.lit(0))
    table._write(half)  # the files are there, but no entry names them
    assert rows(store().read()) == [(1, 1, 1)]
    again = store()
    again.merge(spark.createDataFrame([(2, 2, 2)], FIELDS), ["at", "v"])
    assert rows(store().read()) == [(1, 1, 1), (2, 2, 2)]


def test_merges_in_steps_equal_single_merges_but_write_once(spark, store, tmp_path):
    days = [[(1, 5, 1), (2, 5, 1), (None, 1, 1)], [(1, 4, 1)], [(1, 4, 2), (1, 3, 2), (2, 9, 0), (3, 1, 1)], [(None, None, 9), (3, 1, 1)]]
    steps = spark.createDataFrame([(*row, n) for n, day in enumerate(days, 1) for row in day], FIELDS + ", n INT")
    table = store(new=True)
    table.merge(spark.createDataFrame([(9, 9, 9)], FIELDS), ["at", "v"])
    single = VersionedTable(spark, str(tmp_path / "single"), table.schema, "k", 4, new=True)
    single.merge(spark.createDataFrame([(9, 9, 9)], FIELDS), ["at", "v"])
    changed = [single.merge(spark.createDataFrame(day, FIELDS), ["at", "v"]) for day in days]
    assert table.merge_steps(steps, F.col("n"), 4, ["at", "v"]) == changed == [3, 0, 2, 1]
    assert table.versions() == single.versions() and len(list((tmp_path / "t" / "data").iterdir())) == 2
    for version in single.versions():
        assert rows(store().read(version)) == rows(single.read(version))
    assert table.merge_steps(steps, F.col("n"), 4, ["at", "v"]) == [0] * 4 and table.version == single.version
    # An older version made current again is what later merges start from.
    for t in (table, single):
        t.switch(2)
        t.merge(spark.createDataFrame([(3, 7, 7)], FIELDS), ["at", "v"])
    assert rows(table.read()) == rows(single.read())


def test_every_bucket_has_a_task_of_its_own(spark, store):
    rows = spark.range(400).select(F.col("id").alias("k"), F.lit(1).alias("v"), F.lit(1).alias("at"))
    table = store(16, new=True)
    for write in (table.replace, lambda df: table.merge(df.withColumn("v", F.lit(2)))):
        write(rows)
        files = table.read().select(F.input_file_name().alias("f")).distinct()
        tasks = {r.task for r in files.select(F.regexp_extract("f", r"part-(\d+)", 1).alias("task")).collect()}
        assert len(table.folders) == len(tasks) == 16
