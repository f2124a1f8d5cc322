"""Daily-run jobs agree with SQL statements of their results."""

import pytest
from pyspark.sql import functions as F

from millrace.functions.columns import landing_date
from millrace.jobs import runs
from millrace.jobs.context import table
from millrace.operators.versioning import deduplicate_latest
from millrace.plans import incremental
from millrace.plans.curate import TRANSACTION_FULL_ORDER, curate_fact
from millrace.plans.versioned_table import VersionedTable
from tests.support import assert_same, duck

CASES = [
    (runs.validate_and_publish_fact, runs.FACT_GATE_REPORT_SQL),
    (runs.load_warehouses, runs.WAREHOUSE_LOADS_SQL),
    (runs.backfill_daily_runs, runs.BACKFILL_TOTALS_SQL),
    (runs.incremental_daily_aggregates, runs.DAILY_REVENUE_WITHOUT_TS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_upserts_of_all_days_match_latest_versions(spark, odd):
    tables = odd  # one merge per landing day takes minutes at any scale
    assert_same(runs.upsert_fact_by_day(spark, tables), duck(tables), runs.UPSERTED_TRANSACTIONS_SQL)


def test_days_merged_one_by_one_equal_the_latest_versions(spark, sf0001, tmp_path):
    txn = table(spark, sf0001, "txn_landing")
    days = [r[0] for r in txn.select(landing_date().alias("d")).distinct().orderBy("d").limit(6).collect()]
    landed = txn.where(landing_date() <= F.lit(days[-1])).cache()
    target = VersionedTable(spark, str(tmp_path / "latest"), txn.schema, "transaction_id", 4, new=True)
    changed = incremental.merge_days(landed, target, TRANSACTION_FULL_ORDER)
    assert list(changed) == days and all(changed.values()) and target.version == len(days)
    want = deduplicate_latest(landed, ["transaction_id"], TRANSACTION_FULL_ORDER)
    assert sorted(target.read().collect(), key=repr) == sorted(want.collect(), key=repr)
    again = incremental.merge_days(landed.where(landing_date() == F.lit(days[2])), target, TRANSACTION_FULL_ORDER)
    assert again == {days[2]: 0} and target.version == len(days)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fact_changes_match_a_recompute_of_every_day(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    assert_same(runs.fact_change_feed(spark, tables), duck(tables), runs.FACT_CHANGES_SQL)


def test_months_are_published_as_versions(spark, sf0001):
    rows = runs.monthly_fact_versions(spark, sf0001).orderBy("version").collect()
    tables = [table(spark, sf0001, t) for t in ("txn_landing", "customer_snapshots", "product_catalog")]
    assert [r.version for r in rows] == list(range(1, len(rows) + 1))
    assert [r.version for r in rows if r.is_current] == [len(rows) - 1]
    for r in (rows[0], rows[-1]):
        landed = [df.where(landing_date() <= F.lit(r.landed_until)) for df in tables]
        valid = curate_fact(*landed, runs.RUN_TS).where(runs.VALID_FACT_ROWS)
        assert (r["rows"], r.revenue) == tuple(valid.agg(F.count(F.lit(1)), F.sum("total_revenue")).first())


def test_a_bucket_of_a_stored_table_fits_one_task(spark, sf0001):
    schema = table(spark, sf0001, "txn_landing").schema
    assert runs._new_table(spark, "buckets", schema, 4_000_000).buckets >= 8
