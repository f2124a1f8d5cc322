"""Incremental refreshes and backfills on small tables built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from millrace.functions.columns import landing_date
from millrace.operators.modeling import daily_aggregates
from millrace.plans import fact_history
from millrace.plans import incremental as inc
from millrace.plans.curate import curate_daily_revenue, curate_fact
from millrace.plans.versioned_table import VersionedTable

T0 = dt.datetime(2026, 9, 1, 6, 0, tzinfo=dt.timezone.utc)
TXN = (
    "transaction_id BIGINT, customer_id BIGINT, product_id BIGINT, transaction_amount DECIMAL(18,2), "
    "quantity INT, transaction_date TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, year INT, month INT, day INT"
)


def ts(d, h=12):
    return dt.datetime(2026, 1, d, h)


def tables(spark):
    txn = spark.createDataFrame(
        [
            (1, 10, 100, Decimal("5.00"), 1, ts(1), ts(1), 2026, 1, 1),
            (2, 10, 100, Decimal("7.00"), 2, ts(2), ts(2), 2026, 1, 2),
            (3, 11, 100, Decimal("9.00"), 1, ts(3), ts(3), 2026, 1, 3),
            (5, 11, 100, Decimal("2.00"), 1, ts(5), ts(3), 2026, 1, 3),
            # Day 4 lands: transaction 2 moves to Jan 3, transaction 4 is new on Jan 1.
            (2, 10, 100, Decimal("8.00"), 2, ts(3), ts(4), 2026, 1, 4),
            (4, 11, 100, Decimal("1.00"), 3, ts(1), ts(4), 2026, 1, 4),
        ],
        TXN,
    )
    cust = spark.createDataFrame(
        [(10, "A", "EU", ts(1), 2026, 1, 1), (11, "B", "US", ts(1), 2026, 1, 1)],
        "customer_id BIGINT, customer_name STRING, region STRING, updated_at TIMESTAMP_NTZ, year INT, month INT, day INT",
    )
    prod = spark.createDataFrame(
        [(100, "Mug", "Home", 2026, 1, 1)], "product_id BIGINT, product_name STRING, category STRING, year INT, month INT, day INT"
    )
    return txn, cust, prod


def check_refresh(spark, tmp_path, txn, cust, prod, new_day):
    """Refresh from the state before ``new_day``; returns the stored fact, and the dates
    rewritten by a first and a second run. Fact and aggregate must equal a full recompute."""
    path = str(tmp_path / "agg")
    previous = curate_fact(*[df.where(landing_date() < F.lit(new_day)) for df in (txn, cust, prod)], T0)
    fact = VersionedTable(spark, str(tmp_path / "fact"), previous.schema, "transaction_id", 4, new=True)
    fact.replace(previous)
    inc.write_aggregate_by_date(curate_daily_revenue(fact.read(), T0), path)
    untouched = data_files(spark, path, "2026-01-05")
    dates = [
        inc.refresh_daily_revenue(fact, txn, cust, prod, new_day, T0, path, str(tmp_path / run))
        for run in ("first", "again")
    ]
    full = curate_fact(txn, cust, prod, T0)
    assert sorted(fact.read().collect(), key=repr) == sorted(full.collect(), key=repr)
    got = inc.read_aggregate_by_date(spark, path).drop("_processed_ts")
    want = daily_aggregates(full).select(*got.columns)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    assert data_files(spark, path, "2026-01-05") == untouched
    return dates


def data_files(spark, path, date):
    folder = spark.read.parquet(f"{path}/date={date}")
    return sorted(r[0] for r in folder.select("_metadata.file_path").distinct().collect())


def test_refresh_rewrites_only_touched_dates_and_matches_full_recompute(spark, tmp_path):
    # Jan 2 lost its only fact row and is emptied; Jan 1 and Jan 3 changed; Jan 5 is untouched.
    first, again = check_refresh(spark, tmp_path, *tables(spark), dt.date(2026, 1, 4))
    assert sorted(d.day for d in first) == [1, 2, 3] and again == []


def test_refresh_follows_dimensions_and_rows_without_key_or_date(spark, tmp_path):
    txn, cust, prod = tables(spark)
    late = [
        (None, 10, 100, Decimal("4.00"), 1, ts(1), ts(3), 2026, 1, 3),
        (6, 10, 100, Decimal("6.00"), 1, None, ts(3), 2026, 1, 3),
        # On day 4 the row without a key moves, and so does the one without a date.
        (None, 10, 100, Decimal("4.50"), 1, ts(6), ts(4), 2026, 1, 4),
        (6, 10, 100, Decimal("6.00"), 1, ts(6), ts(4), 2026, 1, 4),
        (7, None, None, Decimal("3.00"), None, None, ts(4), 2026, 1, 4),
    ]
    txn = txn.unionByName(spark.createDataFrame(late, TXN))
    # Customer 10 moves to another region on day 4.
    cust = cust.unionByName(spark.createDataFrame([(10, "A", "US", ts(4), 2026, 1, 4)], cust.schema))
    first, again = check_refresh(spark, tmp_path, txn, cust, prod, dt.date(2026, 1, 4))
    assert {d and d.day for d in first} == {None, 1, 2, 3, 6} and again == []


def test_backfill_matches_day_by_day_recompute(spark):
    txn, cust, prod = tables(spark)
    landed = txn.select(landing_date().alias("run_date")).distinct()
    totals = fact_history.totals_by_day(fact_history.fact_changes(txn, cust, prod), landed)
    got = {r.run_date: (r.fact_rows, r.total_revenue) for r in totals.collect()}
    rows = txn.collect()
    for day in sorted({dt.date(r.year, r.month, r.day) for r in rows}):
        landed = [r for r in rows if dt.date(r.year, r.month, r.day) <= day]
        best = {}
        for r in landed:
            key = (r.updated_at, r.customer_id, r.product_id, r.transaction_amount, r.quantity, r.transaction_date)
            if r.transaction_id not in best or key > best[r.transaction_id][0]:
                best[r.transaction_id] = (key, r.transaction_amount * r.quantity)
        assert got[day] == (len(best), sum(v for _, v in best.values()))
