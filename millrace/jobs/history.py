"""Jobs over the history of sales: restated revenue, attributes valid on the day
of sale, and a fact curated from the raw sources' own records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.context import RUN_TS, table, work_folder
from millrace.plans import dashboard, history, raw_dimensions
from millrace.plans.curate import curate_fact
from millrace.plans.publish import write_fact
from millrace.sources import landing

REVENUE_RESTATEMENTS_SQL = """
WITH days AS (SELECT DISTINCT make_date(year, month, day) AS d FROM txn_landing),
v AS (
  SELECT days.d, t.transaction_id, CAST(t.transaction_date AS DATE) AS sale_date,
         t.transaction_amount * t.quantity AS rev,
         row_number() OVER (
           PARTITION BY days.d, t.transaction_id
           ORDER BY t.updated_at DESC NULLS LAST, t.customer_id DESC NULLS LAST, t.product_id DESC NULLS LAST,
                    t.transaction_amount DESC NULLS LAST, t.quantity DESC NULLS LAST,
                    t.transaction_date DESC NULLS LAST) AS rn
  FROM days JOIN txn_landing t ON make_date(t.year, t.month, t.day) <= days.d),
known AS (
  SELECT d, sale_date, sum(rev) AS revenue, count(transaction_id) AS n FROM v WHERE rn = 1 GROUP BY d, sale_date),
figures AS (
  SELECT s.sale_date, days.d, CAST(coalesce(k.revenue, 0) AS DECIMAL(38,2)) AS revenue, coalesce(k.n, 0) AS n
  FROM days CROSS JOIN (SELECT DISTINCT CAST(transaction_date AS DATE) AS sale_date FROM txn_landing) AS s
  LEFT JOIN known k ON k.d = days.d AND k.sale_date = s.sale_date),
steps AS (
  SELECT sale_date, d AS landing_date, coalesce(lag(revenue) OVER w, 0) AS revenue_before,
         revenue AS revenue_after, coalesce(lag(n) OVER w, 0) AS transactions_before, n AS transactions_after
  FROM figures WINDOW w AS (PARTITION BY sale_date ORDER BY d))
SELECT * FROM steps WHERE revenue_before <> revenue_after OR transactions_before <> transactions_after
"""

FACT_AS_OF_SALE_SQL = """
WITH t AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
             transaction_amount DESC NULLS LAST, quantity DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn
  FROM txn_landing),
c AS (
  SELECT customer_id, region, make_date(year, month, day) AS d, row_number() OVER (
    PARTITION BY customer_id, year, month, day
    ORDER BY updated_at DESC NULLS LAST, customer_name DESC NULLS LAST, email DESC NULLS LAST,
             region DESC NULLS LAST) AS rn
  FROM customer_snapshots),
p AS (
  SELECT product_id, category, unit_price, make_date(year, month, day) AS d, row_number() OVER (
    PARTITION BY product_id, year, month, day
    ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, unit_price DESC NULLS LAST,
             launch_date DESC NULLS LAST) AS rn
  FROM product_catalog),
placed AS (
  SELECT t.transaction_id, c.region, row_number() OVER (
    PARTITION BY t.transaction_id
    ORDER BY c.d <= CAST(t.transaction_date AS DATE) DESC,
             CASE WHEN c.d <= CAST(t.transaction_date AS DATE) THEN c.d END DESC, c.d) AS rn
  FROM t JOIN c ON t.customer_id = c.customer_id AND c.rn = 1 WHERE t.rn = 1),
priced AS (
  SELECT t.transaction_id, p.category, p.unit_price, row_number() OVER (
    PARTITION BY t.transaction_id
    ORDER BY p.d <= CAST(t.transaction_date AS DATE) DESC,
             CASE WHEN p.d <= CAST(t.transaction_date AS DATE) THEN p.d END DESC, p.d) AS rn
  FROM t JOIN p ON t.product_id = p.product_id AND p.rn = 1 WHERE t.rn = 1)
SELECT t.transaction_id, t.customer_id, t.product_id, t.transaction_date, placed.region, priced.category,
       priced.unit_price, t.transaction_amount * t.quantity AS total_revenue
FROM t
LEFT JOIN placed ON placed.transaction_id IS NOT DISTINCT FROM t.transaction_id AND placed.rn = 1
LEFT JOIN priced ON priced.transaction_id IS NOT DISTINCT FROM t.transaction_id AND priced.rn = 1
WHERE t.rn = 1
"""


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each sale day's revenue was restated by later landings."""
    return history.revenue_restatements(table(spark, tables_dir, "txn_landing"))


def curate_fact_as_of_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated sales with the region, category and list price valid on the sale day."""
    names = ("txn_landing", "customer_snapshots", "product_catalog")
    return history.fact_as_of_sale(*(table(spark, tables_dir, n) for n in names))


def curate_fact_from_raw_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated fact, with customers from API responses and products from CSV
    files landed first and weighed together with the dimension snapshots."""
    base = work_folder(spark, "raw_sources")
    customers = raw_dimensions.customers_from_api(table(spark, tables_dir, "api_payloads"))
    products = raw_dimensions.products_from_csv(table(spark, tables_dir, "csv_files"))
    dimensions = []
    for name, rows in (("customer_snapshots", customers), ("product_catalog", products)):
        landing.land_partitioned(rows, f"{base}/{name}")
        landed = landing.read_landing(spark, f"{base}/{name}")
        dimensions.append(table(spark, tables_dir, name).unionByName(landed))
    fact = curate_fact(table(spark, tables_dir, "txn_landing"), *dimensions, RUN_TS)
    return write_fact(fact, f"{base}/fact_transactions")


def dashboard_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, transactions and distinct customers per day, week and month, with
    subtotals, of the valid sales curated from all raw sources."""
    fact = curate_fact_from_raw_sources(spark, tables_dir)
    valid = fact.where("transaction_id IS NOT NULL AND coalesce(transaction_amount BETWEEN 0 AND 1000000, true)")
    folder = work_folder(spark, "dashboard")
    dashboard.store_daily_figures(valid, folder)
    return dashboard.period_figures(spark, folder)
