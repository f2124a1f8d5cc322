"""Star-schema modeling: dimension enrichment, the transaction fact and its
daily aggregates.

Join strategy: dimension joins are shuffled hash joins. A task holds its part
of the dimension in memory and lets the fact rows pass by unsorted, so a hot
fact key (one account placing a tenth of all sales) costs no memory; the
adaptive skew-join rule splits it once it is large. ``broadcast=True`` sends
dimensions whose size the caller has bounded to every task instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import col, fresh_name, sale_date
from millrace.operators.cleansing import audit_timestamp

FACT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "customer_name",
    "product_name",
    "category",
    "transaction_amount",
    "quantity",
    "transaction_date",
    "region",
    "total_revenue",
    "_ingestion_ts",
)

AGGREGATE_COLUMNS = (
    "date",
    "region",
    "category",
    "daily_revenue",
    "transaction_count",
    "unique_customers",
    "avg_order_value",
    "max_order_value",
    "_processed_ts",
)


def enrich_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    attributes: Sequence[str],
    broadcast: bool = False,
) -> DataFrame:
    """Left-join ``fact`` to ``dim`` on ``key``, adding ``attributes``.

    Plain join semantics: each fact row appears once per dimension row with
    an equal key (deduplicate the dimension first to avoid fan-out); NULL or
    unmatched keys keep their row with NULL attributes. Only the key and the
    attributes are read from the dimension.
    """
    k = fresh_name(fact, "dim_key")
    side = dim.select(col(key).alias(k), *[col(a) for a in attributes])
    side = F.broadcast(side) if broadcast else side.hint("shuffle_hash")
    joined = fact.join(side, col(key) == F.col(k), "left")
    return joined.drop(k)


def revenue(amount: str = "transaction_amount", quantity: str = "quantity"):
    """Exact amount x quantity: DECIMAL(18,2) x INT gives DECIMAL(29,2)."""
    return col(amount) * col(quantity)


def build_fact_table(
    transactions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    broadcast: bool = False,
) -> DataFrame:
    """The twelve-column transaction fact with ``total_revenue``.

    ``transactions`` must carry ``_ingestion_ts`` (see ``cleanse``). Customers
    give ``customer_name`` and ``region``, products ``product_name`` and
    ``category``; dimensions are joined as given.
    """
    enriched = (
        transactions.transform(enrich_dimension, customers, "customer_id", ["customer_name", "region"], broadcast)
        .transform(enrich_dimension, products, "product_id", ["product_name", "category"], broadcast)
        .withColumn("total_revenue", revenue())
    )
    return enriched.select(*[col(c) for c in FACT_COLUMNS])


def _daily_measures() -> list:
    return [
        F.sum("total_revenue").alias("daily_revenue"),
        F.count("transaction_id").alias("transaction_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.try_divide(F.sum("transaction_amount").cast("double"), F.count("transaction_amount")).alias("avg_order_value"),
        F.max("total_revenue").alias("max_order_value"),
    ]


def daily_aggregates(fact: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Daily revenue by region and category.

    Groups by the calendar day of ``transaction_date``, ``region`` and
    ``category`` as they are (NULL is its own group). The average is of
    ``transaction_amount``, computed as an exact decimal sum over a count; the
    maximum is of ``total_revenue``. Counts skip NULL ids. Partial
    aggregation runs before the shuffle, so skewed groups are pre-combined.
    With ``run_ts`` the row gets ``_processed_ts``.
    """
    out = fact.groupBy(sale_date().alias("date"), col("region"), col("category")).agg(*_daily_measures())
    out = out.withColumn("transaction_count", F.col("transaction_count").cast("long")).withColumn(
        "unique_customers", F.col("unique_customers").cast("long")
    )
    if run_ts is None:
        return out
    return out.withColumn("_processed_ts", audit_timestamp(run_ts))


def approx_daily_unique_customers(fact: DataFrame, size_bits: int = 12) -> DataFrame:
    """Daily groups with an exact transaction count and a HyperLogLog estimate
    of distinct customers.

    A sketch of 2^12 registers errs by about 1.6%. It starts as a short list
    and only grows with its group, so small groups stay small in the shuffle,
    and no group's set of keys ever travels. Groups without customers give 0.
    """
    return fact.groupBy(sale_date().alias("date"), col("region"), col("category")).agg(
        F.count("transaction_id").cast("long").alias("transaction_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", size_bits)), F.lit(0)).cast("long").alias("approx_unique_customers"),
    )
