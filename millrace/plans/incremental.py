"""Incremental maintenance of the curated tables as landing days arrive.

* :func:`merge_days` merges landing days in order into a latest-version
  table by key (an upsert); merging a day again is a no-op.
* :func:`refresh_daily_revenue` curates only the transactions that a new landing
  day can have changed, merges them into the stored fact, and rewrites the daily
  aggregate only for the sale dates whose fact rows changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from millrace.functions.columns import col, landing_date, sale_date
from millrace.operators.modeling import AGGREGATE_COLUMNS
from millrace.plans.curate import LANDING_DAY, curate_daily_revenue, curate_fact
from millrace.plans.versioned_table import VersionedTable

# Spark's folder name for rows whose partition column is NULL.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def merge_days(landed: DataFrame, target: VersionedTable, order: Sequence[str]) -> dict[dt.date, int]:
    """Merge each landing day of ``landed`` into ``target``, oldest first; returns how
    many rows each day changed.

    A merge keeps the greater row of a key by ``order``. Merging the days in another
    order, or one of them again, therefore ends in the same table. Every day that
    changes something becomes a version of ``target``; all days together cost one
    pass over ``landed`` and the stored rows, however many there are.
    """
    parts = landed.select(*LANDING_DAY).distinct().collect()  # one row per calendar day
    days = sorted(dt.date(*part) for part in parts)
    if not days:
        return {}
    steps = F.create_map(*[F.lit(v) for n, day in enumerate(days, 1) for v in (day, n)])
    return dict(zip(days, target.merge_steps(landed, steps[landing_date()], len(days), order)))


def _with_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows whose transaction is (``left_semi``) or is not (``left_anti``) among ``keys``; NULL is a key too."""
    return df.join(keys, df["transaction_id"].eqNullSafe(keys["__key"]), how)


def affected_keys(
    fact: DataFrame, transactions: DataFrame, customers: DataFrame, products: DataFrame, new_day: dt.date
) -> DataFrame:
    """Transactions, once each as ``__key``, whose rows in ``fact`` can change with what landed on
    ``new_day`` or later: those that landed themselves, and those whose customer or product did."""
    transactions, customers, products = (
        df.where(landing_date() >= F.lit(new_day)) for df in (transactions, customers, products)
    )
    keys = transactions.select("transaction_id")
    for dimension, key in ((customers, "customer_id"), (products, "product_id")):
        changed = dimension.select(key).distinct()
        keys = keys.unionByName(fact.join(changed, key, "left_semi").select("transaction_id"))
    return keys.select(col("transaction_id").alias("__key")).distinct()


def touched_dates(old: DataFrame, new: DataFrame) -> list[dt.date]:
    """Sale dates on which the two sets of fact rows differ, run times aside. They are
    bounded by the calendar, so the list is short."""
    columns = [c for c in new.columns if c != "_ingestion_ts"]
    old, new = old.select(*columns), new.select(*columns)
    differing = old.exceptAll(new).unionByName(new.exceptAll(old))
    return [r.date for r in differing.select(sale_date().alias("date")).distinct().collect()]


def write_aggregate_by_date(aggregate: DataFrame, path: str) -> None:
    """Write daily aggregate rows partitioned by date, replacing only the dates present.

    Rows are rebalanced on the date first, so each date is written by few
    tasks instead of every task writing a small file for every date.
    """
    (
        aggregate.withColumn("date", F.col("date").cast("string"))
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def sold_on(dates: Sequence[dt.date | None]) -> Column:
    """True for rows with one of these sale dates; None stands for rows without a date."""
    found = sale_date().isin([d for d in dates if d is not None])
    return F.coalesce(found, F.lit(None in dates))


def replace_dates(aggregate: DataFrame, dates: Sequence[dt.date | None], path: str) -> None:
    """Rewrite ``dates`` of a date-partitioned aggregate: dates with rows in
    ``aggregate`` are replaced, dates without rows are emptied.

    ``dates`` is a short list (bounded by the calendar). The dates actually
    written are observed during the write, so no second pass is needed to
    find dates whose last fact moved away; dynamic partition overwrite does
    not touch those, so each is overwritten with an empty result on its own.
    """
    if not dates:
        return
    observed = Observation("dates_written")
    folder = F.coalesce(F.col("date").cast("string"), F.lit(NO_DATE))
    write_aggregate_by_date(aggregate.observe(observed, F.collect_set(folder).alias("folders")), path)
    written = set(observed.get["folders"] or [])
    empty = aggregate.limit(0).drop("date")
    for name in sorted({d.isoformat() if d else NO_DATE for d in dates} - written):
        empty.write.mode("overwrite").parquet(f"{path}/date={name}")


def read_aggregate_by_date(spark, path: str) -> DataFrame:
    df = spark.read.parquet(path).withColumn("date", F.col("date").cast("date"))
    return df.select(*[col(c) for c in AGGREGATE_COLUMNS if c in df.columns])


def refresh_daily_revenue(
    fact: VersionedTable,
    transactions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    new_day: dt.date,
    run_ts: dt.datetime,
    path: str,
    staging: str,
) -> list[dt.date]:
    """Bring the stored ``fact`` and the date-partitioned daily aggregate at
    ``path`` up to date with what landed on ``new_day`` or later. Returns the
    sale dates whose aggregate rows were rewritten.

    Only transactions that can have changed are curated; their rows are kept under
    ``staging``, a new folder. The fact is merged last: a run that stopped earlier
    finds the old fact again and rewrites the same dates.
    """
    spark = transactions.sparkSession
    old = fact.read()
    affected_keys(old, transactions, customers, products, new_day).write.parquet(f"{staging}/keys")
    keys = spark.read.parquet(f"{staging}/keys")
    curate_fact(_with_keys(transactions, keys, "left_semi"), customers, products, run_ts).write.parquet(f"{staging}/rows")
    fresh = spark.read.parquet(f"{staging}/rows")
    dates = touched_dates(_with_keys(old, keys, "left_semi"), fresh)
    if dates:
        kept = _with_keys(old.where(sold_on(dates)), keys, "left_anti")
        current = kept.unionByName(fresh.where(sold_on(dates)))
        replace_dates(curate_daily_revenue(current, run_ts), dates, path)
    fact.merge(fresh)
    return dates
