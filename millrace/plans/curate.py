"""Curation of the landed retail tables into the transaction fact and its
daily revenue aggregate.

The fact holds one row per transaction key: the latest cleansed version,
enriched with the current customer and product attributes. Everything here is
lazy; writers live in :mod:`millrace.plans.publish`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from millrace.functions.columns import col
from millrace.operators.cleansing import add_audit_columns
from millrace.operators.modeling import FACT_COLUMNS, build_fact_table, daily_aggregates
from millrace.operators.versioning import deduplicate_latest

LANDING_DAY = ("year", "month", "day")

# Total version order of a transaction for the fact: later update first, then
# the remaining fact columns, so ties never depend on partitioning.
TRANSACTION_VERSION_ORDER = (
    "updated_at",
    "customer_id",
    "product_id",
    "transaction_amount",
    "quantity",
    "transaction_date",
)

# Full-row version order of a landed transaction (every column but the key).
TRANSACTION_FULL_ORDER = TRANSACTION_VERSION_ORDER + ("channel", "memo") + LANDING_DAY

CUSTOMER_ORDER = LANDING_DAY + ("updated_at", "customer_name", "email", "region")
PRODUCT_ORDER = LANDING_DAY + ("product_name", "category", "unit_price", "launch_date")


def latest_customers(customers: DataFrame, columns=None) -> DataFrame:
    """Latest landed record per customer_id (NULL ids form one key), untrimmed."""
    df = customers if columns is None else customers.select(*[col(c) for c in columns])
    order = [c for c in CUSTOMER_ORDER if c in df.columns]
    return deduplicate_latest(df, ["customer_id"], order)


def latest_products(products: DataFrame, columns=None) -> DataFrame:
    """Latest landed record per product_id, untrimmed."""
    df = products if columns is None else products.select(*[col(c) for c in columns])
    order = [c for c in PRODUCT_ORDER if c in df.columns]
    return deduplicate_latest(df, ["product_id"], order)


def latest_transactions(transactions: DataFrame) -> DataFrame:
    """Latest version per transaction_id over the fact's own columns.

    Cleansing would trim ``channel`` and ``memo`` and drop exact copies, but
    neither column reaches the fact and copies tie in every ordered column,
    so both steps are implied by keeping one row per key; skipping them
    saves a full-row shuffle of the largest table.
    """
    narrow = transactions.select(col("transaction_id"), *[col(c) for c in TRANSACTION_VERSION_ORDER])
    return deduplicate_latest(narrow, ["transaction_id"], TRANSACTION_VERSION_ORDER)


def curate_fact(
    transactions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    run_ts: dt.datetime,
    broadcast_dimensions: bool = False,
) -> DataFrame:
    """The curated transaction fact: one row per landed transaction key."""
    txn = latest_transactions(transactions).transform(add_audit_columns, run_ts, env_column=None)
    # Only name and region reach the fact, so email takes no part in the order.
    cust = latest_customers(customers, ["customer_id", *LANDING_DAY, "updated_at", "customer_name", "region"])
    prod = latest_products(products, ["product_id", *LANDING_DAY, "product_name", "category"])
    return build_fact_table(txn, cust, prod, broadcast_dimensions).select(*[col(c) for c in FACT_COLUMNS])


def curate_daily_revenue(fact: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Daily revenue by region and category over a curated fact."""
    return daily_aggregates(fact, run_ts)
