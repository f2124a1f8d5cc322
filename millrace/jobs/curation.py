"""Jobs that prepare and curate the landed retail tables: cleansing steps,
latest versions, dimensions, the star-schema fact and its daily aggregates.

Each ``*_SQL`` constant states the job's result as standard SQL over the
tables registered as views under their own names; tests compare each job
with its query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.columns import col
from millrace.jobs.context import ENV, RUN_TS, RUN_TS_SQL, table, work_folder
from millrace.operators import cleansing, modeling, versioning
from millrace.plans import curate
from millrace.plans.publish import write_fact, write_daily_revenue

TXN_COLUMNS = (
    "transaction_id, customer_id, product_id, transaction_amount, quantity, channel, memo, "
    "transaction_date, updated_at, year, month, day"
)
TRIMMED_TXN_COLUMNS = (
    "transaction_id, customer_id, product_id, transaction_amount, quantity, "
    "trim(channel, ' ') AS channel, trim(memo, ' ') AS memo, "
    "transaction_date, updated_at, year, month, day"
)

TRIMMED_TRANSACTIONS_SQL = f"SELECT {TRIMMED_TXN_COLUMNS} FROM txn_landing"

AUDITED_TRANSACTIONS_SQL = (
    f"SELECT {TXN_COLUMNS}, {RUN_TS_SQL} AS _ingestion_ts, '{ENV}' AS _source_env FROM txn_landing"
)

CLEANSED_TRANSACTIONS_SQL = f"""
SELECT *, {RUN_TS_SQL} AS _ingestion_ts, '{ENV}' AS _source_env
FROM (SELECT DISTINCT {TRIMMED_TXN_COLUMNS} FROM txn_landing) AS t
"""

DISTINCT_CUSTOMER_SNAPSHOTS_SQL = "SELECT DISTINCT * FROM customer_snapshots"

LATEST_TRANSACTION_VERSIONS_SQL = f"""
SELECT {TXN_COLUMNS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
             transaction_amount DESC NULLS LAST, quantity DESC NULLS LAST,
             transaction_date DESC NULLS LAST, channel DESC NULLS LAST, memo DESC NULLS LAST,
             year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST) AS rn
  FROM txn_landing) AS v
WHERE rn = 1
"""

TRANSACTIONS_WITH_PRODUCTS_SQL = f"""
SELECT t.transaction_id, t.customer_id, t.product_id, t.transaction_amount, t.quantity, t.channel,
       t.memo, t.transaction_date, t.updated_at, t.year, t.month, t.day, p.product_name, p.category
FROM txn_landing t LEFT JOIN product_catalog p ON t.product_id = p.product_id
"""

TRANSACTIONS_WITH_DEFAULTS_SQL = """
SELECT transaction_id, customer_id, product_id, transaction_amount, coalesce(quantity, 1) AS quantity,
       coalesce(channel, 'unknown') AS channel, coalesce(memo, '') AS memo,
       transaction_date, updated_at, year, month, day
FROM txn_landing
"""

RAW_STAR_FACT_SQL = f"""
WITH cleansed AS ({CLEANSED_TRANSACTIONS_SQL})
SELECT t.transaction_id, t.customer_id, t.product_id, c.customer_name, p.product_name, p.category,
       t.transaction_amount, t.quantity, t.transaction_date, c.region,
       t.transaction_amount * t.quantity AS total_revenue, t._ingestion_ts
FROM cleansed t
LEFT JOIN customer_snapshots c ON t.customer_id = c.customer_id
LEFT JOIN product_catalog p ON t.product_id = p.product_id
"""


def _daily_sql(fact_sql: str, with_ts: bool = True) -> str:
    ts = f", {RUN_TS_SQL} AS _processed_ts" if with_ts else ""
    return f"""
WITH fact AS ({fact_sql})
SELECT CAST(transaction_date AS DATE) AS date, region, category,
       sum(total_revenue) AS daily_revenue,
       count(transaction_id) AS transaction_count,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(transaction_amount) AS DOUBLE) / count(transaction_amount) AS avg_order_value,
       max(total_revenue) AS max_order_value{ts}
FROM fact
GROUP BY CAST(transaction_date AS DATE), region, category
"""


RAW_STAR_DAILY_AGGREGATES_SQL = _daily_sql(RAW_STAR_FACT_SQL)

CURATED_FACT_SQL = f"""
WITH t AS (
  SELECT transaction_id, customer_id, product_id, transaction_amount, quantity, transaction_date,
         row_number() OVER (
           PARTITION BY transaction_id
           ORDER BY updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                    transaction_amount DESC NULLS LAST, quantity DESC NULLS LAST,
                    transaction_date DESC NULLS LAST) AS rn
  FROM txn_landing),
c AS (
  SELECT customer_id, customer_name, region,
         row_number() OVER (
           PARTITION BY customer_id
           ORDER BY year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST,
                    updated_at DESC NULLS LAST, customer_name DESC NULLS LAST,
                    region DESC NULLS LAST) AS rn
  FROM customer_snapshots),
p AS (
  SELECT product_id, product_name, category,
         row_number() OVER (
           PARTITION BY product_id
           ORDER BY year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST,
                    product_name DESC NULLS LAST, category DESC NULLS LAST) AS rn
  FROM product_catalog)
SELECT t.transaction_id, t.customer_id, t.product_id, c.customer_name, p.product_name, p.category,
       t.transaction_amount, t.quantity, t.transaction_date, c.region,
       t.transaction_amount * t.quantity AS total_revenue, {RUN_TS_SQL} AS _ingestion_ts
FROM t
LEFT JOIN c ON t.customer_id = c.customer_id AND c.rn = 1
LEFT JOIN p ON t.product_id = p.product_id AND p.rn = 1
WHERE t.rn = 1
"""

CURATED_DAILY_REVENUE_SQL = _daily_sql(CURATED_FACT_SQL)

LATEST_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, email, region, updated_at, year, month, day FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST,
             updated_at DESC NULLS LAST, customer_name DESC NULLS LAST, email DESC NULLS LAST,
             region DESC NULLS LAST) AS rn
  FROM customer_snapshots) AS v
WHERE rn = 1
"""

LATEST_PRODUCTS_SQL = """
SELECT product_id, product_name, category, unit_price, launch_date, year, month, day FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_id
    ORDER BY year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST,
             product_name DESC NULLS LAST, category DESC NULLS LAST, unit_price DESC NULLS LAST,
             launch_date DESC NULLS LAST) AS rn
  FROM product_catalog) AS v
WHERE rn = 1
"""

CUSTOMER_VALIDITY_INTERVALS_SQL = """
WITH daily AS (
  SELECT customer_id, make_date(year, month, day) AS d, customer_name, email, region,
         row_number() OVER (
           PARTITION BY customer_id, year, month, day
           ORDER BY updated_at DESC NULLS LAST, customer_name DESC NULLS LAST,
                    email DESC NULLS LAST, region DESC NULLS LAST) AS rn
  FROM customer_snapshots WHERE customer_id IS NOT NULL),
states AS (
  SELECT customer_id, d, customer_name, email, region,
         lag(d) OVER w AS prev_d, lag(customer_name) OVER w AS prev_name,
         lag(email) OVER w AS prev_email, lag(region) OVER w AS prev_region
  FROM daily WHERE rn = 1
  WINDOW w AS (PARTITION BY customer_id ORDER BY d)),
starts AS (
  SELECT * FROM states
  WHERE prev_d IS NULL OR prev_name IS DISTINCT FROM customer_name
     OR prev_email IS DISTINCT FROM email OR prev_region IS DISTINCT FROM region)
SELECT customer_id, customer_name, email, region, d AS valid_from,
       lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS valid_to,
       lead(d) OVER (PARTITION BY customer_id ORDER BY d) IS NULL AS is_current
FROM starts
"""


def _txn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "txn_landing")


def trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transactions with spaces stripped from both ends of every string column."""
    return cleansing.trim_strings(_txn(spark, tables_dir))


def add_audit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transactions stamped with the run's ingestion time and environment."""
    return cleansing.add_audit_columns(_txn(spark, tables_dir), RUN_TS, ENV)


def cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transactions trimmed, without exact duplicates, with audit columns."""
    return cleansing.cleanse(_txn(spark, tables_dir), RUN_TS, ENV)


def drop_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed customer records without whole-row copies."""
    return cleansing.drop_exact_duplicates(table(spark, tables_dir, "customer_snapshots"))


def deduplicate_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each landed transaction under a total row order."""
    return versioning.deduplicate_latest(
        _txn(spark, tables_dir), ["transaction_id"], curate.TRANSACTION_FULL_ORDER
    )


def enrich_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transactions left-joined to the landed product catalog as it is."""
    return modeling.enrich_dimension(
        _txn(spark, tables_dir), table(spark, tables_dir, "product_catalog"), "product_id",
        ["product_name", "category"],
    )


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transactions with missing channel, quantity and memo defaulted."""
    return cleansing.fill_defaults(_txn(spark, tables_dir), {"channel": "unknown", "quantity": 1, "memo": ""})


def build_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed transactions star-joined with the raw customer and product landings."""
    txn = cleansing.cleanse(_txn(spark, tables_dir), RUN_TS, ENV)
    return modeling.build_fact_table(
        txn, table(spark, tables_dir, "customer_snapshots"), table(spark, tables_dir, "product_catalog")
    )


def daily_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue by region and category over the raw star join."""
    return modeling.daily_aggregates(build_fact_table(spark, tables_dir), RUN_TS)


def curated_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated fact as a lazy plan over the landed tables (not written)."""
    return curate.curate_fact(
        _txn(spark, tables_dir),
        table(spark, tables_dir, "customer_snapshots"),
        table(spark, tables_dir, "product_catalog"),
        RUN_TS,
    )


def curate_fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the curated fact, write it partitioned by region, and read it back."""
    target = work_folder(spark, "fact_transactions")
    return write_fact(curated_fact(spark, tables_dir), target)


def curate_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue over the curated fact, written unpartitioned and read back."""
    target = work_folder(spark, "agg_daily_revenue")
    return write_daily_revenue(curate.curate_daily_revenue(curated_fact(spark, tables_dir), RUN_TS), target)


def latest_customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current customer dimension: the latest landed record per customer."""
    return curate.latest_customers(table(spark, tables_dir, "customer_snapshots"))


def latest_product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current product dimension: the latest landed record per product."""
    return curate.latest_products(table(spark, tables_dir, "product_catalog"))


def customer_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer validity intervals over landing days (type-2 history)."""
    return versioning.scd2_history(
        table(spark, tables_dir, "customer_snapshots"),
        "customer_id",
        ["customer_name", "email", "region"],
        ["updated_at", "customer_name", "email", "region"],
    ).select(
        col("customer_id"), col("customer_name"), col("email"), col("region"),
        col("valid_from"), col("valid_to"), col("is_current"),
    )
