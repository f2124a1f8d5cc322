"""Jobs over whole daily runs: validate and publish, warehouse loads, the
per-day backfill, the daily upsert replay and the incremental aggregate.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.columns import col, landing_date
from millrace.jobs.context import RUN_DATE, RUN_TS, table, work_folder
from millrace.jobs.curation import CURATED_DAILY_REVENUE_SQL, CURATED_FACT_SQL, TRIMMED_TXN_COLUMNS, curated_fact
from millrace.operators import cleansing
from millrace.operators import quality as q
from millrace.plans import daily, fact_history, incremental
from millrace.plans.curate import TRANSACTION_FULL_ORDER, curate_daily_revenue, curate_fact
from millrace.plans.versioned_table import VersionedTable
from millrace.sources import landing

_FACT_GATE = f"""
gate AS (
  SELECT count(*) FILTER (WHERE transaction_id IS NULL) AS f1,
         count(*) - count(DISTINCT transaction_id) AS f2,
         count(*) FILTER (WHERE transaction_amount < 0 OR transaction_amount > 1000000) AS f3
  FROM ({CURATED_FACT_SQL}) AS fact)
"""

FACT_GATE_REPORT_SQL = f"""
WITH {_FACT_GATE}
SELECT 'fact_transactions' AS dataset, 3 AS total_rules,
       (f1 = 0)::INT + (f2 = 0)::INT + (f3 = 0)::INT AS passed,
       (f1 <> 0)::INT + (f2 <> 0)::INT + (f3 <> 0)::INT AS failed,
       CAST(((20000 * ((f1 = 0)::INT + (f2 = 0)::INT + (f3 = 0)::INT) + 3) // 6) AS DOUBLE) / 10000 AS pass_rate,
       (f1 <> 0)::INT + (f2 <> 0)::INT + (f3 <> 0)::INT AS critical_errors,
       f1 = 0 AND f2 = 0 AND f3 = 0 AS published
FROM gate
"""

WAREHOUSE_LOADS_SQL = f"""
WITH {_FACT_GATE},
sizes AS (SELECT 'FACT_TRANSACTIONS' AS table_name, (SELECT count(*) FROM ({CURATED_FACT_SQL}) AS f) AS n
          UNION ALL
          SELECT 'AGG_DAILY_REVENUE', (SELECT count(*) FROM ({CURATED_DAILY_REVENUE_SQL}) AS a)),
targets(target) AS (VALUES ('warehouse_primary'), ('warehouse_replica'))
SELECT target, table_name, CASE WHEN f1 = 0 AND f2 = 0 AND f3 = 0 THEN n ELSE 0 END AS rows_loaded
FROM targets, sizes, gate
"""

BACKFILL_TOTALS_SQL = """
WITH days AS (SELECT DISTINCT make_date(year, month, day) AS d FROM txn_landing),
v AS (
  SELECT days.d AS run_date, t.transaction_amount * t.quantity AS rev,
         row_number() OVER (
           PARTITION BY days.d, t.transaction_id
           ORDER BY t.updated_at DESC NULLS LAST, t.customer_id DESC NULLS LAST, t.product_id DESC NULLS LAST,
                    t.transaction_amount DESC NULLS LAST, t.quantity DESC NULLS LAST,
                    t.transaction_date DESC NULLS LAST) AS rn
  FROM days JOIN txn_landing t ON make_date(t.year, t.month, t.day) <= days.d)
SELECT run_date, count(*) AS fact_rows, CAST(sum(rev) AS DECIMAL(38,2)) AS total_revenue
FROM v WHERE rn = 1
GROUP BY run_date
"""

UPSERTED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, product_id, transaction_amount, quantity, channel, transaction_date, updated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
             transaction_amount DESC NULLS LAST, quantity DESC NULLS LAST, transaction_date DESC NULLS LAST,
             channel DESC NULLS LAST, memo DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST,
             day DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT {TRIMMED_TXN_COLUMNS} FROM txn_landing) AS c) AS v
WHERE rn = 1
"""

DAILY_REVENUE_WITHOUT_TS_SQL = f"""
SELECT date, region, category, daily_revenue, transaction_count, unique_customers, avg_order_value,
       max_order_value
FROM ({CURATED_DAILY_REVENUE_SQL}) AS a
"""

FACT_CHANGES_SQL = """
WITH t AS (SELECT *, make_date(year, month, day) AS landed FROM txn_landing),
c AS (SELECT *, make_date(year, month, day) AS landed FROM customer_snapshots),
p AS (SELECT *, make_date(year, month, day) AS landed FROM product_catalog),
days AS (SELECT landed AS d FROM t UNION SELECT landed FROM c UNION SELECT landed FROM p),
tx AS (SELECT * FROM days JOIN t ON landed <= d QUALIFY row_number() OVER (
  PARTITION BY d, transaction_id
  ORDER BY updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
           transaction_amount DESC NULLS LAST, quantity DESC NULLS LAST, transaction_date DESC NULLS LAST) = 1),
cu AS (SELECT * FROM days JOIN c ON landed <= d QUALIFY row_number() OVER (
  PARTITION BY d, customer_id
  ORDER BY landed DESC, updated_at DESC NULLS LAST, customer_name DESC NULLS LAST, region DESC NULLS LAST) = 1),
pr AS (SELECT * FROM days JOIN p ON landed <= d QUALIFY row_number() OVER (
  PARTITION BY d, product_id ORDER BY landed DESC, product_name DESC NULLS LAST, category DESC NULLS LAST) = 1),
states AS (
  SELECT tx.d AS run_date, transaction_id,
         row(tx.customer_id, tx.product_id, customer_name, product_name, category, transaction_amount, quantity,
             transaction_date, region) AS state,
         tx.customer_id, tx.product_id, customer_name, product_name, category, transaction_amount, quantity,
         transaction_date, region, transaction_amount * quantity AS total_revenue
  FROM tx LEFT JOIN cu ON cu.d = tx.d AND cu.customer_id = tx.customer_id
  LEFT JOIN pr ON pr.d = tx.d AND pr.product_id = tx.product_id),
steps AS (SELECT *, lag(state) OVER w AS before, row_number() OVER w AS n FROM states
          WINDOW w AS (PARTITION BY transaction_id ORDER BY run_date))
SELECT run_date, transaction_id, CASE WHEN n = 1 THEN 'insert' ELSE 'update' END AS change, customer_id, product_id,
       customer_name, product_name, category, transaction_amount, quantity, transaction_date, region, total_revenue
FROM steps WHERE n = 1 OR state IS DISTINCT FROM before
"""

# Fact rows that the daily run would not quarantine.
VALID_FACT_ROWS = "transaction_id IS NOT NULL AND coalesce(transaction_amount BETWEEN 0 AND 1000000, true)"

# Transactions in one bucket of a stored table, about. One task sorts and writes a bucket.
BUCKET_ROWS = 500_000

UPSERT_COLUMNS = (
    "transaction_id", "customer_id", "product_id", "transaction_amount", "quantity", "channel",
    "transaction_date", "updated_at",
)


def _tables(spark, tables_dir):
    return (
        table(spark, tables_dir, "txn_landing"),
        table(spark, tables_dir, "customer_snapshots"),
        table(spark, tables_dir, "product_catalog"),
    )


def _publish(spark: SparkSession, tables_dir: str) -> tuple[str, dict | None]:
    base = work_folder(spark, "daily_publish")
    try:
        report = daily.validate_and_publish(
            curated_fact(spark, tables_dir), RUN_TS, f"{base}/staging", f"{base}/published", f"{base}/report"
        )
    except q.QualityGateError:
        report = None
    return base, report


def validate_and_publish_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage and validate the curated fact; publish fact and aggregate only
    when no ERROR rule fails. Returns the validation report as written."""
    base, _ = _publish(spark, tables_dir)
    return daily.read_report(spark, f"{base}/report")


WAREHOUSE_TARGETS = ("warehouse_primary", "warehouse_replica")


def load_warehouses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the published fact and aggregate into every warehouse target, or
    nothing when the gate failed. Each target is a database private to this process."""
    base, report = _publish(spark, tables_dir)
    tables = [daily.FACT_TABLE, daily.AGGREGATE_TABLE]
    if report is None:
        return daily.skipped_loads(spark, tables, WAREHOUSE_TARGETS)
    targets = {t: {"url": f"jdbc:derby:memory:{t}_{uuid.uuid4().hex};create=true"} for t in WAREHOUSE_TARGETS}
    return daily.load_warehouses(
        {daily.FACT_TABLE: report["fact"], daily.AGGREGATE_TABLE: report["aggregate"]}, targets, f"{base}/ledger",
        RUN_TS, daily.AUDIT_COLUMNS,
    )


def _new_table(spark: SparkSession, purpose: str, schema: StructType, rows: int) -> VersionedTable:
    """An empty table of transactions by transaction_id, with buckets for about ``rows`` of them."""
    return VersionedTable(spark, work_folder(spark, purpose), schema, "transaction_id", 1 + rows // BUCKET_ROWS, new=True)


def _stored_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated fact's history, computed once and kept."""
    folder = work_folder(spark, "fact_history")
    fact_history.fact_changes(*_tables(spark, tables_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def fact_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact rows that each landing day added or changed, for warehouses that
    take over changes instead of the whole history."""
    changes = fact_history.fact_changes(*_tables(spark, tables_dir))
    return changes.select(*fact_history.CHANGE_COLUMNS)


def backfill_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact size and revenue after the daily run of every landing day. Each run's
    fact follows from the one before it and the changes of its day."""
    days = table(spark, tables_dir, "txn_landing").select(landing_date().alias("run_date")).distinct()
    return fact_history.totals_by_day(_stored_changes(spark, tables_dir), days)


def monthly_fact_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid fact of every month end, published as versions of one table that is
    then set back to the version before the last. Reports what each version holds."""
    changes = _stored_changes(spark, tables_dir)
    month_end = F.last_day(landing_date()).alias("day")
    ends = sorted(r.day for r in table(spark, tables_dir, "txn_landing").select(month_end).distinct().collect())
    schema = fact_history.fact_as_of(changes, RUN_DATE).schema
    published = _new_table(spark, "fact_transactions", schema, changes.where("change = 'insert'").count())
    for day in ends:
        published.replace(fact_history.fact_as_of(changes, day).where(VALID_FACT_ROWS))
    if len(ends) > 1:
        published.switch(published.versions()[-2])
    reports = []
    for version, day in enumerate(ends, 1):
        totals = published.read(version).agg(F.count(F.lit(1)).alias("rows"), F.sum("total_revenue").alias("revenue"))
        reports.append(totals.select(
            F.lit(version).alias("version"), F.lit(day).alias("landed_until"), "rows",
            F.col("revenue").cast("decimal(38,2)").alias("revenue"), F.lit(version == published.version).alias("is_current"),
        ))
    return reduce(DataFrame.unionByName, reports)


def upsert_fact_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-version transaction table after merging every landing day
    into it by transaction_id, in landing order.

    A day's rows are trimmed before they are merged. Exact copies need no step of
    their own: the merge keeps one row per key.
    """
    folder = work_folder(spark, "transactions_by_day")
    txn = cleansing.trim_strings(table(spark, tables_dir, "txn_landing"))
    landing.land_partitioned(txn, folder)
    landed = landing.read_landing(spark, folder, schema=txn.schema)
    target = _new_table(spark, "latest_transactions", txn.schema, txn.count())
    incremental.merge_days(landed, target, TRANSACTION_FULL_ORDER)
    return target.read().select(*[col(c) for c in UPSERT_COLUMNS])


def incremental_daily_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue refreshed for the dates touched by the last landing day only."""
    txn, customers, products = _tables(spark, tables_dir)
    last = txn.agg(F.max(landing_date())).first()[0]
    base = work_folder(spark, "incremental_revenue")
    path = f"{base}/agg_daily_revenue"
    # The previous run: its fact and aggregate as stored before the last landing day.
    before = curate_fact(*[df.where(landing_date() < F.lit(last)) for df in (txn, customers, products)], RUN_TS)
    fact = _new_table(spark, "fact_transactions", before.schema, txn.count())
    fact.replace(before)
    incremental.write_aggregate_by_date(curate_daily_revenue(fact.read(), RUN_TS), path)
    incremental.refresh_daily_revenue(fact, txn, customers, products, last, RUN_TS, path, f"{base}/changed")
    return incremental.read_aggregate_by_date(spark, path).drop("_processed_ts")
