"""Sales as they were known or valid at another time than now.

* :func:`revenue_restatements` shows how later landings changed the revenue
  already reported for a sale day.
* :func:`fact_as_of_sale` gives each sale the customer and product attributes
  valid on its own day, so later dimension changes do not rewrite old reports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import col, landing_date, sale_date
from millrace.operators.modeling import revenue
from millrace.operators.versioning import scd2_history
from millrace.plans.curate import CUSTOMER_ORDER, LANDING_DAY, PRODUCT_ORDER, TRANSACTION_VERSION_ORDER, latest_transactions

MONEY = T.DecimalType(38, 2)


def revenue_restatements(transactions: DataFrame) -> DataFrame:
    """Per sale day, every landing day that changed its revenue or its number of
    transactions, with both figures before and after that landing.

    Each key is reduced to its best version per landing day before any window
    runs, so a window sees at most one row per key and day. Whenever a better
    version lands, the old one is taken off its sale day and the new one added
    to its own; the changes are summed per sale and landing day, then
    accumulated over the landing days.
    """
    version = F.struct(
        *[col(c).alias(c) for c in TRANSACTION_VERSION_ORDER],
        F.coalesce(revenue(), F.lit(0)).cast(MONEY).alias("revenue"),
        col("transaction_id").isNotNull().cast("long").alias("counted"),
    )
    daily = transactions.groupBy(col("transaction_id").alias("key"), landing_date().alias("landing_date")).agg(
        F.max(version).alias("landed")
    )
    by_key = Window.partitionBy("key").orderBy("landing_date")
    known = daily.withColumn("new", F.max("landed").over(by_key)).withColumn("old", F.lag("new").over(by_key))
    changes = known.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        "landing_date", F.explode(F.array(_change("new", 1), _change("old", -1))).alias("change")
    )
    net = (
        changes.where("change.present")
        .groupBy("change.sale_date", "landing_date")
        .agg(F.sum("change.revenue").cast(MONEY).alias("revenue"), F.sum("change.counted").alias("counted"))
        .where("revenue <> 0 OR counted <> 0")
    )
    until = Window.partitionBy("sale_date").orderBy("landing_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = net.withColumn("revenue_after", F.sum("revenue").over(until).cast(MONEY)).withColumn(
        "transactions_after", F.sum("counted").over(until)
    )
    return totals.select(
        "sale_date",
        "landing_date",
        (F.col("revenue_after") - F.col("revenue")).cast(MONEY).alias("revenue_before"),
        "revenue_after",
        (F.col("transactions_after") - F.col("counted")).alias("transactions_before"),
        "transactions_after",
    )


def _change(version: str, sign: int):
    """What a version adds to its sale day, or takes off it with ``sign`` -1."""
    v = F.col(version)
    return F.struct(
        v.isNotNull().alias("present"),
        F.to_date(v["transaction_date"]).alias("sale_date"),
        (v["revenue"] * sign).cast(MONEY).alias("revenue"),
        (v["counted"] * sign).alias("counted"),
    )


def attributes_at(
    sales: DataFrame, snapshots: DataFrame, key: str, attributes: Sequence[str], day_order: Sequence[str]
) -> DataFrame:
    """Add the ``attributes`` valid on each sale's day, from landed snapshots.

    A sale takes the state landed last on or before its day, or the first one
    if all landed later. Equal consecutive states are merged first and validity
    intervals never overlap, so every sale matches one row at most; without a
    match, or with a NULL key, it keeps NULL attributes.
    """
    states = scd2_history(snapshots, key, attributes, day_order)
    first = F.row_number().over(Window.partitionBy(col(key)).orderBy("valid_from")) == 1
    side = states.select(
        col(key).alias("__key"),
        F.when(first, F.make_date(F.lit(1), F.lit(1), F.lit(1))).otherwise(F.col("valid_from")).alias("__from"),
        F.coalesce("valid_to", F.lit(dt.date(9999, 12, 31))).alias("__to"),
        *[col(a) for a in attributes],
    )
    valid = (col(key) == F.col("__key")) & (sale_date() >= F.col("__from")) & (sale_date() < F.col("__to"))
    return sales.join(side, valid, "left").drop("__key", "__from", "__to")


def fact_as_of_sale(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per transaction key, with the customer's region and the product's
    category and list price as they were on the day of the sale."""
    sales = latest_transactions(transactions)
    orders = [[c for c in order if c not in LANDING_DAY] for order in (CUSTOMER_ORDER, PRODUCT_ORDER)]
    placed = attributes_at(sales, customers, "customer_id", ["region"], orders[0])
    priced = attributes_at(placed, products, "product_id", ["category", "unit_price"], orders[1])
    names = ["transaction_id", "customer_id", "product_id", "transaction_date", "region", "category", "unit_price"]
    return priced.select(*[col(n) for n in names], revenue().alias("total_revenue"))
