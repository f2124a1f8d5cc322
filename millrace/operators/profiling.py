"""Descriptive reports over landed tables: transaction versions, late
arrivals and dimension keys that would fan out a join.

Exact copies are collapsed first with a counting ``groupBy`` over all
columns (a partial aggregate, so a hot group of copies shrinks before the
shuffle); later steps aggregate the already-reduced rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import col, landing_date, sale_date


def _distinct_with_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))


def transaction_versions(txn: DataFrame, key: str = "transaction_id", order: str = "updated_at") -> DataFrame:
    """Per non-NULL key with two or more rows: rows, distinct rows, distinct
    update times, whether distinct rows tie on the latest update time, and
    the first and last landing dates."""
    distinct = _distinct_with_copies(txn).withColumn("__landing", landing_date())
    per_update = distinct.where(col(key).isNotNull()).groupBy(col(key), col(order)).agg(
        F.count(F.lit(1)).alias("__distinct"),
        F.sum("__copies").alias("__rows"),
        F.min("__landing").alias("__first"),
        F.max("__landing").alias("__last"),
    )
    latest = F.max(F.struct(col(order).alias("t"), F.col("__distinct").alias("n")))
    per_key = per_update.groupBy(col(key)).agg(
        F.sum("__rows").cast("long").alias("rows"),
        F.sum("__distinct").cast("long").alias("distinct_rows"),
        F.count(col(order)).cast("long").alias("distinct_updates"),
        latest.alias("__latest"),
        F.min("__first").alias("first_landing"),
        F.max("__last").alias("last_landing"),
    )
    tied = F.col("__latest.t").isNotNull() & (F.col("__latest.n") >= 2)
    return per_key.where(F.col("rows") >= 2).select(
        col(key), "rows", "distinct_rows", "distinct_updates", tied.alias("tied_latest"),
        "first_landing", "last_landing",
    )


def late_arrivals(txn: DataFrame, allowed_lag_days: int = 2, sale_column: str = "transaction_date") -> DataFrame:
    """Per landing date: rows, rows landed more than the allowed lag after
    their sale day, the greatest lag and the oldest sale date."""
    lag = F.datediff(landing_date(), sale_date(sale_column))
    return txn.groupBy(landing_date().alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > allowed_lag_days).cast("long").alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.min(sale_date(sale_column)).alias("oldest_sale_date"),
    )


def key_fanout(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Dimension keys holding two or more different rows on one landing day.

    ``tables`` lists ``(table_name, df, key)``. Per non-NULL key and landing
    day: ``distinct_rows`` over all columns and ``total_rows`` with copies.
    """
    parts = []
    for name, df, key in tables:
        distinct = _distinct_with_copies(df.where(col(key).isNotNull()))
        parts.append(
            distinct.groupBy(col(key).alias("key_value"), landing_date().alias("landing_date"))
            .agg(
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
                F.sum("__copies").cast("long").alias("total_rows"),
            )
            .where(F.col("distinct_rows") >= 2)
            .select(F.lit(name).alias("table_name"), "key_value", "landing_date", "distinct_rows", "total_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_batches(loads: DataFrame, key: str = "transaction_id", batch: str = "load_batch_id") -> DataFrame:
    """Per warehouse load batch: rows, distinct keys, keys already appended by
    an earlier batch, amount totals and the load time span.

    Rows are first combined per key and batch (map-side), so a key holding
    many rows reaches the shuffle as at most one row per batch; the earliest
    batch of each key is an aggregate of those rows, joined back by key.
    """
    per_key_batch = loads.groupBy(col(key).alias("__key"), col(batch).alias("__batch")).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.sum("transaction_amount").alias("__amount"),
        F.count_if(col("transaction_amount").isNull()).alias("__null_amounts"),
        F.min("loaded_at").alias("__first_at"),
        F.max("loaded_at").alias("__last_at"),
    )
    first = per_key_batch.groupBy("__key").agg(F.min("__batch").alias("__first_batch"))
    flagged = per_key_batch.join(first, per_key_batch["__key"].eqNullSafe(first["__key"]), "left").drop(
        first["__key"]
    )
    return flagged.groupBy(F.col("__batch").alias(batch)).agg(
        F.sum("__rows").cast("long").alias("rows"),
        F.count("__key").cast("long").alias("distinct_transactions"),
        F.count_if(F.col("__key").isNotNull() & (F.col("__first_batch") < F.col("__batch")))
        .cast("long")
        .alias("reappended_transactions"),
        F.sum("__amount").cast("decimal(38,2)").alias("total_amount"),
        F.sum("__null_amounts").cast("long").alias("null_amounts"),
        F.min("__first_at").alias("first_loaded_at"),
        F.max("__last_at").alias("last_loaded_at"),
    )


def value_profile(df: DataFrame, column: str, valid: Column, normalized: Column) -> DataFrame:
    """Per raw value of a text column (NULL one value): rows, whether the raw
    value passes ``valid`` (NULL never does) and its ``normalized`` form."""
    return df.groupBy(col(column).alias("raw_value")).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        "raw_value",
        "rows",
        F.coalesce(valid, F.lit(False)).alias("raw_valid"),
        normalized.alias("normalized_value"),
    )
