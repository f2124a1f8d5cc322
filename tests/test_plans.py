"""Physical plan shapes: scans, pruning, join strategy and shuffles."""

import contextlib
import datetime as dt
import io

from millrace.jobs import checks, curation, reconciliation
from millrace.jobs.context import table
from millrace.operators import modeling
from millrace.plans.curate import TRANSACTION_VERSION_ORDER, curate_daily_revenue
from millrace.plans.fact_history import fact_changes, latest_intervals

T0 = dt.datetime(2026, 9, 1, 6, 0, tzinfo=dt.timezone.utc)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def scans_of(plan: str, table: str) -> int:
    return sum(1 for line in plan.splitlines() if "FileScan parquet" in line and f"/{table}.parquet" in line)


def test_rule_suite_reads_the_table_once(spark, sf0001):
    plan = plan_text(checks.run_rules(spark, sf0001))
    assert scans_of(plan, "txn_landing") == 1
    assert scans_of(plan, "product_catalog") == 1


def test_reconciliation_reads_each_side_once(spark, sf0001):
    plan = plan_text(reconciliation.reconcile(spark, sf0001))
    assert scans_of(plan, "txn_landing") == 1 and scans_of(plan, "warehouse_facts") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_curated_fact_prunes_unused_columns(spark, sf0001):
    plan = plan_text(curation.curated_fact(spark, sf0001))
    txn_scan = next(line for line in plan.splitlines() if "/txn_landing.parquet" in line)
    assert "memo" not in txn_scan and "channel" not in txn_scan
    assert plan.count("WindowGroupLimit") >= 6


def test_hinted_dimension_join_broadcasts(spark):
    fact = spark.range(1000).selectExpr("id % 10 AS product_id", "id AS transaction_id")
    dim = spark.range(10).selectExpr("id AS product_id", "CAST(id AS STRING) AS product_name")
    plan = plan_text(modeling.enrich_dimension(fact, dim, "product_id", ["product_name"], broadcast=True))
    assert "BroadcastHashJoin" in plan


def test_hot_keys_of_daily_aggregates_pass_joins_unsorted(spark, sf0001):
    plan = plan_text(curation.daily_aggregates(spark, sf0001))
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan


def test_hot_keys_of_curated_revenue_pass_joins_unsorted(spark, sf0001):
    plan = plan_text(curate_daily_revenue(curation.curated_fact(spark, sf0001), T0))
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan


def test_versions_of_a_key_are_shuffled_once(spark, sf0001):
    txn = table(spark, sf0001, "txn_landing")
    plan = plan_text(latest_intervals(txn, "transaction_id", TRANSACTION_VERSION_ORDER))
    assert plan.count("Exchange hashpartitioning") == 1


def test_revenue_is_not_shuffled_with_the_history_of_the_fact(spark, sf0001):
    tables = [table(spark, sf0001, name) for name in ("txn_landing", "customer_snapshots", "product_catalog")]
    plan = plan_text(fact_changes(*tables))
    assert "AS total_revenue" in plan and "AS total_revenue" not in plan[plan.index("Window"):]
