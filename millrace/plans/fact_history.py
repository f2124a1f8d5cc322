"""The curated fact on every landing day, as changes from one day to the next.

Curating anew for each day would cost days times the whole history. Instead each
key's versions become intervals of landing days: from the day on which a version
is the latest until a better one lands. Joining transactions with customers and
products where their intervals overlap gives every state that a fact row has had.
The work grows with the versions that exist, not with the number of days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import col, landing_date
from millrace.operators.modeling import FACT_COLUMNS, revenue
from millrace.operators.versioning import deduplicate_latest
from millrace.plans.curate import LANDING_DAY, TRANSACTION_VERSION_ORDER

STATE_COLUMNS = tuple(c for c in FACT_COLUMNS if c not in ("transaction_id", "_ingestion_ts"))
CHANGE_COLUMNS = ("run_date", "transaction_id", "change", *STATE_COLUMNS)


def latest_intervals(landed: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """When each version of a key was the latest: ``key``, the ``order`` columns,
    ``since`` and ``until`` (exclusive, NULL if it still is).

    The latest is the greatest by ``order`` among all rows landed so far, NULL
    lowest. A key is reduced to one row per landing day before its days are compared.
    """
    version = F.struct(*[col(c).alias(c) for c in order])
    # Dealt by key alone, the rows need no second shuffle when the days of a key are compared.
    dealt = landed.select(col(key).alias("__key"), landing_date().alias("since"), version.alias("__version")).repartition("__key")
    daily = dealt.groupBy("__key", "since").agg(F.max("__version").alias("today"))
    by_key = Window.partitionBy("__key").orderBy("since")
    so_far = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = daily.withColumn("best", F.max("today").over(so_far)).withColumn("before", F.lag("best").over(by_key))
    new = best.where(F.col("before").isNull() | (F.col("before") != F.col("best")))
    until = F.lead("since").over(by_key).alias("until")
    return new.select(F.col("__key").alias(key), *[F.col("best")[c].alias(c) for c in order], "since", until)


def _attributes_over_time(states: DataFrame, snapshots: DataFrame, key: str, order: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Join states with the attributes that their key had meanwhile, cutting a state
    where an attribute row changes."""
    versions = latest_intervals(snapshots.where(col(key).isNotNull()), key, order)
    fields = [col(key).alias("__dim"), *map(col, names), F.col("since").alias("__from"), F.col("until").alias("__to")]
    # Before its first landing a key has no attributes.
    first = versions.groupBy(col(key).alias("__dim")).agg(F.min("since").alias("__to"))
    missing = [F.lit(None).cast(snapshots.schema[n].dataType).alias(n) for n in names]
    unseen = first.select("__dim", *missing, F.lit(None).cast("date").alias("__from"), "__to")
    sides = versions.select(*fields).unionByName(unseen)
    overlap = (
        (F.col("__dim") == col(key))
        & (F.col("__to").isNull() | (F.col("since") < F.col("__to")))
        & (F.col("__from").isNull() | F.col("until").isNull() | (F.col("__from") < F.col("until")))
    )
    joined = states.join(sides, overlap, "left")
    # greatest and least skip NULL, which stands for an open end on its own side only.
    return joined.withColumns(
        {"since": F.greatest("since", "__from"), "until": F.least("until", "__to")}
    ).drop("__dim", "__from", "__to")


def fact_changes(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every change of the curated fact between successive landing days.

    One row per landing day (``run_date``) and ``transaction_id`` (NULL is one key)
    whose fact row is new (``change`` = 'insert') or differs from the day before
    ('update'), with the new row's columns and ``previous_revenue``. The last row of
    a key is its row in :func:`~millrace.plans.curate.curate_fact`.
    """
    states = latest_intervals(transactions, "transaction_id", TRANSACTION_VERSION_ORDER).drop("updated_at")
    customer_order = [*LANDING_DAY, "updated_at", "customer_name", "region"]
    states = _attributes_over_time(states, customers, "customer_id", customer_order, ["customer_name", "region"])
    product_order = [*LANDING_DAY, "product_name", "category"]
    states = _attributes_over_time(states, products, "product_id", product_order, ["product_name", "category"])
    by_key = Window.partitionBy("transaction_id").orderBy("since")
    # Revenue follows from the other columns, so it need not travel with them.
    state = F.struct(*[c for c in STATE_COLUMNS if c != "total_revenue"])
    compared = states.withColumn("__before", F.lag(state).over(by_key))
    changed = compared.where(F.col("__before").isNull() | ~F.col("__before").eqNullSafe(state)).withColumn("total_revenue", revenue())
    kind = F.when(F.col("__before").isNull(), "insert").otherwise("update")
    return changed.select(
        F.col("since").alias("run_date"), "transaction_id", kind.alias("change"), *STATE_COLUMNS,
        (F.col("__before.transaction_amount") * F.col("__before.quantity")).alias("previous_revenue"),
    )


def fact_as_of(changes: DataFrame, day: dt.date) -> DataFrame:
    """The curated fact as it was after the landings of ``day``."""
    known = changes.where(F.col("run_date") <= F.lit(day))
    return deduplicate_latest(known, ["transaction_id"], ["run_date"]).select("transaction_id", *STATE_COLUMNS)


def totals_by_day(changes: DataFrame, days: DataFrame) -> DataFrame:
    """Rows and summed revenue of the curated fact after each ``run_date`` in ``days``."""
    zero = F.lit(0).cast(T.DecimalType(29, 2))
    now, before = F.col("total_revenue"), F.col("previous_revenue")
    steps = changes.groupBy("run_date").agg(
        F.sum((F.col("change") == "insert").cast("long")).alias("rows"),
        F.sum(F.coalesce(now, zero) - F.coalesce(before, zero)).alias("revenue"),
        F.sum(now.isNotNull().cast("long") - before.isNotNull().cast("long")).alias("known"),
    )
    every = days.select("run_date", F.lit(True).alias("asked")).join(steps, "run_date", "full")
    # One row per landing day: these sums run over the calendar, not over data rows.
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows, total, known = (F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("rows", "revenue", "known"))
    return every.select(
        "run_date", "asked", rows.cast("long").alias("fact_rows"),
        F.when(known > 0, total).cast(T.DecimalType(38, 2)).alias("total_revenue"),
    ).where("asked").drop("asked")
