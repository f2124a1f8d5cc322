"""Versioned records: keep the latest version per key, or turn daily snapshots
into validity intervals (slowly changing dimension, type 2).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import col, descending_nulls_lowest, fresh_name, landing_date


def deduplicate_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by``, all descending.

    NULL sorts below every value and all NULL keys form one key. Give an
    order that is total over the columns you keep, so the choice never
    depends on partitioning. The plan is a ``row_number() = 1`` filter, which
    Spark turns into a WindowGroupLimit on both sides of the shuffle: every
    map task keeps only its own best row per key, so a hot key ships at most
    one row per input partition. No helper column is left behind.
    """
    rank = fresh_name(df, "version_rank")
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*descending_nulls_lowest(order_by))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def scd2_history(
    snapshots: DataFrame,
    key: str,
    attributes: Sequence[str],
    day_order: Sequence[str],
    date_column: str = "valid_from",
) -> DataFrame:
    """Validity intervals from landed snapshots.

    Rows with a NULL key are dropped. A key's state on one landing day is its
    latest row that day (by ``day_order``). Consecutive days with equal
    attributes (NULL equal to NULL) merge into one version. Returns ``key``,
    the attributes of each version's first day, ``valid_from``, ``valid_to``
    (the next version's start, NULL for the last) and ``is_current``.

    The per-day reduction runs before any per-key window, so a key holds at
    most one row per landing day when the second window runs.
    """
    day = fresh_name(snapshots, "landing_day")
    daily = (
        snapshots.where(col(key).isNotNull())
        .withColumn(day, landing_date())
        .transform(deduplicate_latest, [key, day], list(day_order))
        .select(col(key), col(day), *[col(a) for a in attributes])
    )
    by_key = Window.partitionBy(col(key)).orderBy(col(day))
    prev = fresh_name(daily, "previous_state")
    state = F.struct(*[col(a) for a in attributes])
    changes = (
        daily.withColumn(prev, F.lag(state).over(by_key))
        .where(F.col(prev).isNull() | ~F.col(prev).eqNullSafe(state))
        .drop(prev)
    )
    # The first day of a key always starts a version: lag gives NULL there.
    # A later day whose state struct equals the previous day's is no change.
    return changes.select(
        col(key),
        *[col(a) for a in attributes],
        col(day).alias(date_column),
        F.lead(col(day)).over(by_key).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
