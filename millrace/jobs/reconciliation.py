"""Reconciliation and descriptive-report jobs: landing against warehouse,
fact against landing, aggregates against the fact, dimension coverage,
repeated warehouse loads, transaction versions, late arrivals and key fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.context import RUN_TS, RUN_TS_SQL, table
from millrace.jobs.curation import CURATED_DAILY_REVENUE_SQL, CURATED_FACT_SQL, curated_fact
from millrace.operators import profiling, reconcile as rec
from millrace.plans import curate

CHECKSUM_COLUMNS = ("transaction_id", "customer_id", "product_id", "transaction_amount", "quantity", "transaction_date")


def _pct_sql(s: str, t: str, unit: int = 100) -> str:
    a = f"CAST(abs({s} - {t}) * {unit} AS HUGEINT)"
    b = f"CAST(abs({s}) * {unit} AS HUGEINT)"
    return (
        f"CASE WHEN {s} = 0 AND {t} = 0 THEN 0.0 WHEN {s} = 0 THEN NULL "
        f"ELSE CAST((({a}) * 2000000 + ({b})) // (2 * ({b})) AS DOUBLE) / 10000 END"
    )


def _match_sql(s: str, t: str) -> str:
    return f"CASE WHEN {s} = 0 THEN {t} = 0 ELSE abs({s} - {t}) < 0.001 * abs({s}) END"


LANDING_WAREHOUSE_COUNTS_SQL = """
SELECT 'record_count' AS "check", s AS source_count, t AS target_count, s = t AS match,
       abs(s - t) AS difference
FROM (SELECT count(*) AS s FROM txn_landing) AS a, (SELECT count(*) AS t FROM warehouse_facts) AS b
"""

_SUMS_CTE = """
sums AS (
  SELECT (SELECT count(*) FROM {src}) AS sc, (SELECT count(*) FROM {tgt}) AS tc,
         coalesce((SELECT sum(transaction_amount) FROM {src}), 0) AS sa,
         coalesce((SELECT sum(transaction_amount) FROM {tgt}), 0) AS ta,
         coalesce((SELECT sum(CAST(quantity AS HUGEINT)) FROM {src}), 0) AS sq,
         coalesce((SELECT sum(CAST(quantity AS HUGEINT)) FROM {tgt}), 0) AS tq)
"""

LANDING_WAREHOUSE_AMOUNT_SUMS_SQL = f"""
WITH {_SUMS_CTE.format(src='txn_landing', tgt='warehouse_facts')}
SELECT 'aggregate_sum_transaction_amount' AS "check", CAST(sa AS DOUBLE) AS source_sum,
       CAST(ta AS DOUBLE) AS target_sum, {_pct_sql('sa', 'ta')} AS difference_pct,
       {_match_sql('sa', 'ta')} AS match
FROM sums
"""


def _reconcile_sql(src: str, tgt: str, with_index: bool) -> str:
    idx = ["1 AS check_index, ", "2 AS check_index, ", "3 AS check_index, "] if with_index else ["", "", ""]
    ts = f", {RUN_TS_SQL} AS timestamp" if with_index else ""
    overall = (
        f"CASE WHEN sc = tc AND ({_match_sql('sa', 'ta')}) AND ({_match_sql('sq', 'tq')}) "
        "THEN 'PASS' ELSE 'FAIL' END"
    )
    return f"""
WITH {_SUMS_CTE.format(src=src, tgt=tgt)}
SELECT {idx[0]}'record_count' AS "check", sc AS source_count, tc AS target_count, abs(sc - tc) AS difference,
       CAST(NULL AS DOUBLE) AS source_sum, CAST(NULL AS DOUBLE) AS target_sum,
       CAST(NULL AS DOUBLE) AS difference_pct, sc = tc AS match, {overall} AS overall_status{ts}
FROM sums
UNION ALL
SELECT {idx[1]}'aggregate_sum_transaction_amount', NULL, NULL, NULL, CAST(sa AS DOUBLE), CAST(ta AS DOUBLE),
       {_pct_sql('sa', 'ta')}, {_match_sql('sa', 'ta')}, {overall}{ts}
FROM sums
UNION ALL
SELECT {idx[2]}'aggregate_sum_quantity', NULL, NULL, NULL, CAST(sq AS DOUBLE), CAST(tq AS DOUBLE),
       {_pct_sql('sq', 'tq', 1)}, {_match_sql('sq', 'tq')}, {overall}{ts}
FROM sums
"""


LANDING_WAREHOUSE_RECONCILIATION_SQL = _reconcile_sql("txn_landing", "warehouse_facts", True)

FACT_WAREHOUSE_RECONCILIATION_SQL = (
    f"WITH fact AS ({CURATED_FACT_SQL}), " + _reconcile_sql("fact", "warehouse_facts", False).strip()[5:]
)


def _hash_sql(columns) -> str:
    parts = []
    for c in columns:
        text = (
            f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')" if c == "transaction_date" else f"CAST({c} AS VARCHAR)"
        )
        parts.append(f"CASE WHEN {c} IS NULL THEN 'N;' ELSE 'V' || length({text}) || ':' || {text} || ';' END")
    body = " || ".join(parts)
    return f"CAST(('0x' || substr(md5({body}), 1, 15)) AS BIGINT)"


LANDING_WAREHOUSE_CHECKSUMS_SQL = f"""
WITH s AS (SELECT count(*) AS n, coalesce(sum(CAST({_hash_sql(CHECKSUM_COLUMNS)} AS HUGEINT)), 0) AS h
           FROM txn_landing),
     t AS (SELECT count(*) AS n, coalesce(sum(CAST({_hash_sql(CHECKSUM_COLUMNS)} AS HUGEINT)), 0) AS h
           FROM warehouse_facts)
SELECT s.n AS source_rows, t.n AS target_rows, CAST(s.h AS DECIMAL(38,0)) AS source_checksum,
       CAST(t.h AS DECIMAL(38,0)) AS target_checksum, s.h = t.h AS match
FROM s, t
"""

FACT_WAREHOUSE_BY_DAY_SQL = f"""
WITH fact AS ({CURATED_FACT_SQL}),
s AS (SELECT CAST(transaction_date AS DATE) AS d, count(*) AS n, sum(transaction_amount) AS a
      FROM fact GROUP BY 1),
t AS (SELECT CAST(transaction_date AS DATE) AS d, count(*) AS n, sum(transaction_amount) AS a
      FROM warehouse_facts GROUP BY 1),
j AS (SELECT coalesce(s.d, t.d) AS date, coalesce(s.n, 0) AS sc, coalesce(t.n, 0) AS tc,
             CAST(coalesce(s.a, 0) AS DECIMAL(38,2)) AS sa, CAST(coalesce(t.a, 0) AS DECIMAL(38,2)) AS ta
      FROM s FULL OUTER JOIN t ON s.d = t.d)
SELECT date, sc AS source_count, tc AS target_count, sa AS source_sum, ta AS target_sum,
       sc = tc AND ({_match_sql('sa', 'ta')}) AS match
FROM j
"""

LANDING_KEYS_TO_FACT_SQL = f"""
WITH fact AS ({CURATED_FACT_SQL}),
u AS (SELECT DISTINCT transaction_id AS k, 1 AS landed, 0 AS n FROM txn_landing
      UNION ALL
      SELECT transaction_id, 0, count(*) FROM fact GROUP BY transaction_id),
j AS (SELECT k, max(landed) = 1 AS landed, sum(n) AS n FROM u GROUP BY k)
SELECT count(*) FILTER (WHERE landed) AS landing_keys, CAST(sum(n) AS BIGINT) AS fact_rows,
       count(*) FILTER (WHERE landed AND n = 0) AS missing_keys,
       CAST(sum(CASE WHEN landed THEN greatest(n - 1, 0) ELSE n END) AS BIGINT) AS extra_rows,
       count(*) FILTER (WHERE landed AND n = 0) = 0
         AND sum(CASE WHEN landed THEN greatest(n - 1, 0) ELSE n END) = 0 AS match
FROM j
"""

AGGREGATES_TO_FACT_SQL = f"""
WITH fact AS ({CURATED_FACT_SQL}), agg AS ({CURATED_DAILY_REVENUE_SQL}),
f AS (SELECT CAST(transaction_date AS DATE) AS d, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS r,
             count(transaction_id) AS c FROM fact GROUP BY 1),
a AS (SELECT date AS d, CAST(sum(daily_revenue) AS DECIMAL(38,2)) AS r,
             CAST(sum(transaction_count) AS BIGINT) AS c FROM agg GROUP BY 1)
SELECT coalesce(f.d, a.d) AS date, f.r AS fact_revenue, a.r AS agg_revenue,
       coalesce(f.c, 0) AS fact_count, coalesce(a.c, 0) AS agg_count,
       coalesce(f.r, 0) = coalesce(a.r, 0) AND coalesce(f.c, 0) = coalesce(a.c, 0) AS match
FROM f FULL OUTER JOIN a ON f.d = a.d
"""

DIMENSION_COVERAGE_SQL = f"""
WITH fact AS ({CURATED_FACT_SQL})
SELECT key_kind, fact_rows, null_keys, unmatched,
       CASE WHEN fact_rows = 0 THEN 1.0
            ELSE CAST(((20000 * (fact_rows - null_keys - unmatched) + fact_rows) // (2 * fact_rows)) AS DOUBLE)
                 / 10000 END AS coverage
FROM (
  SELECT 'customer_id' AS key_kind, count(*) AS fact_rows,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
         count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN
           (SELECT customer_id FROM customer_snapshots WHERE customer_id IS NOT NULL)) AS unmatched
  FROM fact
  UNION ALL
  SELECT 'product_id', count(*), count(*) FILTER (WHERE product_id IS NULL),
         count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN
           (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL))
  FROM fact) AS c
"""

ORPHAN_FACT_KEYS_SQL = f"""
WITH fact AS ({CURATED_FACT_SQL})
SELECT 'customer_id' AS key_kind, customer_id AS key_value, count(*) AS fact_rows,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue
FROM fact
WHERE customer_id IS NULL OR customer_id NOT IN
  (SELECT customer_id FROM customer_snapshots WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'product_id', product_id, count(*), CAST(sum(total_revenue) AS DECIMAL(38,2))
FROM fact
WHERE product_id IS NULL OR product_id NOT IN
  (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
GROUP BY product_id
"""

WAREHOUSE_REPEATED_LOADS_SQL = """
SELECT transaction_id, count(*) AS copies, list(DISTINCT load_batch_id ORDER BY load_batch_id) AS batches,
       count(DISTINCT transaction_amount) > 1
         OR (count(transaction_amount) > 0 AND count(transaction_amount) < count(*)) AS amounts_differ
FROM warehouse_facts
GROUP BY transaction_id
HAVING count(*) >= 2
"""

TRANSACTION_VERSIONS_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM txn_landing WHERE transaction_id IS NOT NULL
           GROUP BY ALL),
m AS (SELECT transaction_id, max(updated_at) AS top FROM d GROUP BY 1)
SELECT d.transaction_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(DISTINCT updated_at) AS distinct_updates,
       count(*) FILTER (WHERE updated_at = m.top) >= 2 AS tied_latest,
       min(make_date(year, month, day)) AS first_landing, max(make_date(year, month, day)) AS last_landing
FROM d JOIN m ON d.transaction_id = m.transaction_id
GROUP BY d.transaction_id
HAVING sum(copies) >= 2
"""

LATE_ARRIVALS_SQL = """
SELECT make_date(year, month, day) AS landing_date, count(*) AS rows,
       count(*) FILTER (WHERE make_date(year, month, day) - CAST(transaction_date AS DATE) > 2) AS late_rows,
       CAST(max(make_date(year, month, day) - CAST(transaction_date AS DATE)) AS INTEGER) AS max_lag_days,
       min(CAST(transaction_date AS DATE)) AS oldest_sale_date
FROM txn_landing
GROUP BY 1
"""

DIMENSION_KEY_FANOUT_SQL = """
SELECT 'customer_snapshots' AS table_name, customer_id AS key_value, make_date(year, month, day) AS landing_date,
       count(DISTINCT (customer_id, customer_name, email, region, updated_at, year, month, day)) AS distinct_rows,
       count(*) AS total_rows
FROM customer_snapshots WHERE customer_id IS NOT NULL
GROUP BY customer_id, year, month, day
HAVING count(DISTINCT (customer_id, customer_name, email, region, updated_at, year, month, day)) >= 2
UNION ALL
SELECT 'product_catalog', product_id, make_date(year, month, day),
       count(DISTINCT (product_id, product_name, category, unit_price, launch_date, year, month, day)),
       count(*)
FROM product_catalog WHERE product_id IS NOT NULL
GROUP BY product_id, year, month, day
HAVING count(DISTINCT (product_id, product_name, category, unit_price, launch_date, year, month, day)) >= 2
"""


def _landing(spark, tables_dir):
    return table(spark, tables_dir, "txn_landing")


def _warehouse(spark, tables_dir):
    return table(spark, tables_dir, "warehouse_facts")


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the landed transactions against the warehouse copy."""
    return rec.reconcile_counts(_landing(spark, tables_dir), _warehouse(spark, tables_dir))


def reconcile_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction amount sums of the landing against the warehouse copy."""
    return rec.reconcile_sums(_landing(spark, tables_dir), _warehouse(spark, tables_dir), "transaction_amount")


def reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and amount and quantity sums of landing against warehouse, with a verdict."""
    return rec.reconcile(
        _landing(spark, tables_dir), _warehouse(spark, tables_dir), ["transaction_amount", "quantity"], RUN_TS
    )


def reconcile_checksum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-independent checksums of landing and warehouse rows."""
    return rec.reconcile_checksum(_landing(spark, tables_dir), _warehouse(spark, tables_dir), CHECKSUM_COLUMNS)


def reconcile_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated fact reconciled with the warehouse copy."""
    out = rec.reconcile(curated_fact(spark, tables_dir), _warehouse(spark, tables_dir),
                        ["transaction_amount", "quantity"])
    return out.select("check", "source_count", "target_count", "difference", "source_sum", "target_sum",
                      "difference_pct", "match", "overall_status")


def reconcile_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated fact against the warehouse copy per sale day."""
    return rec.reconcile_by_day(curated_fact(spark, tables_dir), _warehouse(spark, tables_dir))


def reconcile_landing_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the curated fact holds exactly one row per landed transaction key."""
    return rec.key_coverage(_landing(spark, tables_dir), curated_fact(spark, tables_dir))


def reconcile_aggregates_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the daily aggregate adds up to the curated fact per day."""
    fact = curated_fact(spark, tables_dir)
    return rec.aggregates_to_fact(fact, curate.curate_daily_revenue(fact, RUN_TS))


def _dimensions(spark, tables_dir):
    return [
        ("customer_id", table(spark, tables_dir, "customer_snapshots")),
        ("product_id", table(spark, tables_dir, "product_catalog")),
    ]


def reconcile_dimension_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose customer or product found no dimension row."""
    return rec.dimension_coverage(curated_fact(spark, tables_dir), _dimensions(spark, tables_dir))


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys with no dimension row, with the rows and revenue affected."""
    return rec.orphan_keys(curated_fact(spark, tables_dir), _dimensions(spark, tables_dir))


def warehouse_double_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that warehouse loads appended more than once."""
    return rec.repeated_loads(_warehouse(spark, tables_dir))


def transaction_version_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions landed in several versions: rows, versions, landing days."""
    return profiling.transaction_versions(_landing(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day, how many transactions landed more than two days after the sale."""
    return profiling.late_arrivals(_landing(spark, tables_dir), 2)


def dimension_key_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys with several different rows on one landing day."""
    return profiling.key_fanout(
        [
            ("customer_snapshots", table(spark, tables_dir, "customer_snapshots"), "customer_id"),
            ("product_catalog", table(spark, tables_dir, "product_catalog"), "product_id"),
        ]
    )


WAREHOUSE_BATCHES_SQL = """
WITH f AS (SELECT *, min(load_batch_id) OVER (PARTITION BY transaction_id) AS first_batch FROM warehouse_facts)
SELECT load_batch_id, count(*) AS rows, count(DISTINCT transaction_id) AS distinct_transactions,
       count(DISTINCT CASE WHEN first_batch < load_batch_id THEN transaction_id END) AS reappended_transactions,
       CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS total_amount,
       count(*) FILTER (WHERE transaction_amount IS NULL) AS null_amounts,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM f
GROUP BY load_batch_id
"""


def warehouse_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per warehouse load batch: size, re-appended transactions and amount totals."""
    return profiling.load_batches(_warehouse(spark, tables_dir))
