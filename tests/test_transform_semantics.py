"""Cleansing, versioning, modeling and landing semantics on small tables built here."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators import cleansing, modeling, versioning
from millrace.plans.curate import TRANSACTION_VERSION_ORDER
from millrace.sources import landing

T0 = dt.datetime(2026, 9, 1, 6, 0, tzinfo=dt.timezone.utc)


def test_trim_strips_spaces_only(spark):
    df = spark.createDataFrame([(" web ",), ("web\t",), ("   ",), (None,), (" a b ",)], "c STRING")
    assert [r.c for r in cleansing.trim_strings(df).collect()] == ["web", "web\t", "", None, "a b"]


def test_cleanse_collapses_padding_but_not_tabs_case_or_day(spark):
    df = spark.createDataFrame(
        [("web", 1), (" web", 1), ("web ", 1), ("web\t", 1), ("WEB", 1), ("web", 2), (None, 1), (None, 1)],
        "channel STRING, day INT",
    )
    out = cleansing.cleanse(df, T0, "test")
    assert out.count() == 5
    row = out.first()
    assert row._source_env == "test" and row._ingestion_ts.replace(tzinfo=None) == dt.datetime(2026, 9, 1, 6)
    assert out.select("_ingestion_ts").distinct().count() == 1


def test_fill_defaults_replaces_only_missing(spark):
    df = spark.createDataFrame([(None, None), ("", 0), ("\t", 2)], "channel STRING, quantity INT")
    out = cleansing.fill_defaults(df, {"channel": "unknown", "quantity": 1}).collect()
    assert [(r.channel, r.quantity) for r in out] == [("unknown", 1), ("", 0), ("\t", 2)]
    assert dict(cleansing.fill_defaults(df, {"quantity": 1}).dtypes)["quantity"] == "int"


def test_strict_casts(spark):
    df = spark.createDataFrame(
        [(" 42 ", "12.345", "2026-02-28"), ("+7", "$5.00", "2026-02-30"), ("9" * 20, "1,50", "02/03/2026"),
         ("x1", ".5", " 2026-01-05 "), (None, "0.005", None)],
        "product_id STRING, unit_price STRING, launch_date STRING",
    )
    types = {"product_id": T.LongType(), "unit_price": T.DecimalType(18, 2), "launch_date": T.DateType()}
    out = cleansing.cast_to_schema(df, types).collect()
    assert out[0].product_id == 42 and out[0].unit_price == Decimal("12.35")
    assert out[0].launch_date == dt.date(2026, 2, 28)
    assert out[1].product_id == 7 and out[1].unit_price is None and out[1].launch_date is None
    assert out[2].product_id is None and out[2].unit_price is None and out[2].launch_date is None
    assert out[3].product_id is None and out[3].unit_price == Decimal("0.50")
    assert out[3].launch_date == dt.date(2026, 1, 5)
    assert out[4].unit_price == Decimal("0.01")


def test_latest_version_rules(spark):
    df = spark.createDataFrame(
        [
            (1, 10, "a", 5), (1, None, "b", 5), (1, 10, "c", 4),
            (None, 1, "x", 1), (None, 2, "y", 1),
            (2, None, "p", 1), (2, None, "q", 1),
        ],
        "k BIGINT, v INT, tag STRING, _row_num INT",
    )
    out = versioning.deduplicate_latest(df, ["k"], ["v", "tag"])
    rows = {r.k: (r.v, r.tag) for r in out.collect()}
    assert rows == {1: (10, "c"), None: (2, "y"), 2: (None, "q")}
    assert out.columns == df.columns


def test_latest_version_plan_limits_each_side_of_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    plan = versioning.deduplicate_latest(df, ["k"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5) | st.none(), st.integers(0, 3) | st.none(), st.integers(0, 9)),
                max_size=40))
def test_latest_version_is_idempotent_and_partition_independent(spark, rows):
    df = spark.createDataFrame(rows, "k INT, v INT, w INT")
    once = versioning.deduplicate_latest(df, ["k"], ["v", "w"])
    twice = versioning.deduplicate_latest(once, ["k"], ["v", "w"])
    shuffled = versioning.deduplicate_latest(df.repartition(3), ["k"], ["v", "w"])
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
    assert sorted(once.collect(), key=repr) == sorted(shuffled.collect(), key=repr)


def test_scd2_merges_equal_consecutive_days(spark):
    rows = [
        (1, "A", "EU", 2026, 1, 1), (1, "A", "EU", 2026, 1, 2), (1, "A", "US", 2026, 1, 3),
        (1, "A", "EU", 2026, 1, 5), (2, "B", None, 2026, 1, 1), (2, "B", None, 2026, 1, 4), (None, "Z", "EU", 2026, 1, 1),
    ]
    df = spark.createDataFrame(rows, "id BIGINT, name STRING, region STRING, year INT, month INT, day INT")
    out = versioning.scd2_history(df, "id", ["name", "region"], ["name", "region"]).orderBy("id", "valid_from")
    got = [(r.id, r.region, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in out.collect()]
    assert got == [(1, "EU", 1, 3, False), (1, "US", 3, 5, False), (1, "EU", 5, None, True), (2, None, 1, None, True)]


def test_dimension_join_keeps_fact_rows_and_fans_out_on_repeats(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,), (3,)], "product_id BIGINT")
    dim = spark.createDataFrame([(1, "a"), (1, "a2"), (3, "c"), (None, "n")], "product_id BIGINT, product_name STRING")
    out = modeling.enrich_dimension(fact, dim, "product_id", ["product_name"])
    assert sorted(out.collect(), key=repr) == sorted(
        [(1, "a"), (1, "a2"), (2, None), (None, None), (3, "c")], key=repr
    )
    assert out.columns == ["product_id", "product_name"]


def test_daily_aggregates_semantics(spark):
    fact = spark.createDataFrame(
        [
            (1, 7, Decimal("10.00"), 2, dt.datetime(2026, 1, 1, 9), None, "Books"),
            (None, 7, Decimal("20.00"), 1, dt.datetime(2026, 1, 1, 23), None, "Books"),
            (3, None, None, 3, dt.datetime(2026, 1, 1, 1), None, "Books"),
        ],
        "transaction_id BIGINT, customer_id BIGINT, transaction_amount DECIMAL(18,2), quantity INT, "
        "transaction_date TIMESTAMP_NTZ, region STRING, category STRING",
    ).withColumn("total_revenue", modeling.revenue())
    r = modeling.daily_aggregates(fact).first()
    assert r.region is None and r.daily_revenue == Decimal("40.00") and r.transaction_count == 2
    assert r.unique_customers == 1 and r.avg_order_value == 15.0 and r.max_order_value == Decimal("20.00")


def test_landing_rerun_and_empty_rerun(spark, tmp_path):
    prefix = str(tmp_path / "landing")
    day1, day2 = dt.date(2026, 3, 7), dt.date(2026, 3, 8)
    rows = spark.createDataFrame([(1,), (2,)], "v INT")
    landing.land_day(rows, prefix, day1, "src", T0)
    landing.land_day(rows, prefix, day2, "src", T0)
    m = landing.land_day(rows.limit(1), prefix, day1, "src", T0).first()
    assert m.record_count == 1 and m.target.endswith("year=2026/month=03/day=07") and m.file_size_bytes > 0
    landing.land_day(rows.limit(0), prefix, day2, "src", T0)
    back = landing.read_landing(spark, prefix)
    assert dict(back.dtypes)["month"] == "int"
    assert [(r.day, r["count"]) for r in back.groupBy("day").count().collect()] == [(7, 1)]


def test_landing_schema_merge_and_window_pruning(spark, tmp_path):
    prefix = str(tmp_path / "landing")
    landing.land_day(spark.createDataFrame([(1,)], "a INT"), prefix, dt.date(2026, 1, 1), "s", T0)
    landing.land_day(spark.createDataFrame([(2, "x")], "a INT, b STRING"), prefix, dt.date(2026, 2, 1), "s", T0)
    merged = landing.read_landing(spark, prefix, merge_schema=True)
    assert sorted(merged.select("a", "b").collect(), key=repr) == sorted([(1, None), (2, "x")], key=repr)
    window = landing.read_landing(spark, prefix, first_day=dt.date(2026, 1, 15), last_day=dt.date(2026, 3, 1))
    assert [r.a for r in window.collect()] == [2]
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_building_transforms_starts_no_job(spark, tmp_path):
    from millrace.plans.curate import curate_daily_revenue, curate_fact

    txn = spark.createDataFrame([], "transaction_id BIGINT, customer_id BIGINT, product_id BIGINT, "
                                "transaction_amount DECIMAL(18,2), quantity INT, transaction_date TIMESTAMP_NTZ, "
                                "updated_at TIMESTAMP_NTZ")
    cust = spark.createDataFrame([], "customer_id BIGINT, customer_name STRING, region STRING, email STRING, "
                                 "updated_at TIMESTAMP_NTZ, year INT, month INT, day INT")
    prod = spark.createDataFrame([], "product_id BIGINT, product_name STRING, category STRING, "
                                 "year INT, month INT, day INT")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("lazy-check", "lazy-check")
    curate_daily_revenue(curate_fact(txn, cust, prod, T0), T0)
    assert tracker.getJobIdsForGroup("lazy-check") == []


def test_replace_dates_clears_a_date_left_without_rows(spark, tmp_path):
    from millrace.plans.incremental import read_aggregate_by_date, replace_dates, write_aggregate_by_date

    path = str(tmp_path / "by_date")
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    schema = "date DATE, region STRING, daily_revenue DECIMAL(38,2)"
    write_aggregate_by_date(spark.createDataFrame([(d1, "EU", Decimal("1")), (d2, "EU", Decimal("2"))], schema), path)
    moved = spark.createDataFrame([(d2, "EU", Decimal("3"))], schema)
    replace_dates(moved, [d1, d2], path)
    back = read_aggregate_by_date(spark, path).collect()
    assert [(r.date, r.daily_revenue) for r in back] == [(d2, Decimal("3.00"))]


def test_failed_landing_leaves_the_day_as_it_was(spark, tmp_path):
    prefix = str(tmp_path / "landing")
    day = dt.date(2026, 3, 7)
    landing.land_day(spark.createDataFrame([(1,), (2,)], "v INT"), prefix, day, "src", T0)
    broken = spark.range(5).select(
        F.when(F.col("id") < 4, F.col("id").cast("int")).otherwise(F.raise_error(F.lit("source failed"))).alias("v")
    )
    with pytest.raises(Exception):
        landing.land_day(broken, prefix, day, "src", T0)
    assert sorted(r.v for r in landing.read_landing(spark, prefix).collect()) == [1, 2]


def test_streamed_latest_versions_survive_compaction(spark, tmp_path):
    from millrace.streaming import continuous as s

    rows = [(k % 7, k, f"v{k}") for k in range(60)] + [(None, 100, "n1"), (None, 5, "n2")]
    src = tmp_path / "src"
    for i in range(0, len(rows), 8):
        spark.createDataFrame(rows[i:i + 8], "k INT, v INT, tag STRING").coalesce(1).write.parquet(str(src / f"p{i}"))
    schema = "k INT, v INT, tag STRING"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(src / "*"))
    table, ckpt = str(tmp_path / "latest"), str(tmp_path / "ckpt")
    s.run_with_restart(lambda: s.maintain_latest(stream, "k", ["v", "tag"], table, ckpt, compact_every=2))
    got = sorted(s.read_latest(spark, table, "k", ["v", "tag"], ["k", "v", "tag"]).collect(), key=repr)
    best = {}
    for k, v, t in rows:
        if k not in best or (v, t) > best[k]:
            best[k] = (v, t)
    assert got == sorted([(k, v, t) for k, (v, t) in best.items()], key=repr)
    assert s._latest_base(spark, table, None) is not None


def test_streamed_versions_take_no_memory_between_batches(spark, tmp_path):
    from millrace.streaming import continuous as s

    spark.range(20).selectExpr("id % 4 AS k", "id AS v").write.parquet(str(tmp_path / "src"))
    stream = s.file_stream(spark, str(tmp_path / "src"), "k BIGINT, v BIGINT")
    query = s.maintain_latest(stream, "k", ["v"], str(tmp_path / "latest"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert query.recentProgress and not any(p.stateOperators for p in query.recentProgress)
    assert s.read_latest(spark, str(tmp_path / "latest"), "k", ["v"], ["k", "v"]).count() == 4


@pytest.mark.parametrize("order, day", [(TRANSACTION_VERSION_ORDER, 2), (("quantity", "updated_at"), 1)])
def test_streamed_revenue_follows_the_version_order(spark, tmp_path, order, day):
    from millrace.streaming import continuous as s

    schema = """transaction_id BIGINT, customer_id BIGINT, product_id BIGINT, transaction_amount DECIMAL(18,2), quantity INT,
                transaction_date TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"""
    for n in (1, 2):  # made up: the second version moves the sale to the next day, with fewer pieces
        at = dt.datetime(2026, 8, n)
        row = (1, 7, 7, Decimal(10), 5 - n, at, at)
        spark.createDataFrame([row], schema).write.mode("append").parquet(str(tmp_path / "src"))
    days = "year INT, month INT, day INT"
    customers = spark.createDataFrame([], f"customer_id BIGINT, customer_name STRING, region STRING, updated_at TIMESTAMP_NTZ, {days}")
    products = spark.createDataFrame([], f"product_id BIGINT, product_name STRING, category STRING, {days}")
    stream = s.file_stream(spark, str(tmp_path / "src"), spark.read.parquet(str(tmp_path / "src")).schema)
    folders = [str(tmp_path / name) for name in ("latest", "revenue", "ckpt")]
    s.maintain_daily_revenue(stream, customers, products, order, *folders, T0).awaitTermination()
    got = [(r.date, r.daily_revenue) for r in s.read_daily_revenue(spark, folders[1]).collect()]
    assert got == [(dt.date(2026, 8, day), 10 * (5 - day))]
