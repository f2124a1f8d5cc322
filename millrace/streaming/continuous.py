"""Structured Streaming versions of the landing, latest-version, daily
revenue, quality-count and quarantine jobs.

Sources are folders of Parquet files read as streams (new files are new
data). Every query keeps its progress in a checkpoint folder, so it can be
stopped after any micro-batch and restarted without loss or duplicates:

* file sinks commit through their metadata log (exactly once);
* ``foreachBatch`` sinks write each batch to a folder named by its batch id
  in overwrite mode, so a batch replayed after a failure replaces its own
  output instead of adding to it.

No rows are dropped for lateness: the latest-version state keeps every key
in files, so it takes no memory of the executors between batches, and
aggregates are recomputed for the dates a batch touches rather than updated
in place, which retracts superseded versions.
The per-batch version folders are compacted every few batches into a base
of one row per key, so reading the current versions stays proportional to
the number of keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from millrace.functions.columns import col, landing_date, missing, present
from millrace.operators import quality as q
from millrace.operators.modeling import AGGREGATE_COLUMNS
from millrace.operators.versioning import deduplicate_latest
from millrace.plans.curate import TRANSACTION_VERSION_ORDER, curate_daily_revenue, curate_fact
from millrace.plans.incremental import read_aggregate_by_date, replace_dates, sold_on
from millrace.sources.landing import DAY_COLUMNS


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files under ``path`` as a stream, at most ``max_files_per_trigger`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def run_with_restart(start: Callable[[], StreamingQuery], stop_after_batches: int = 1) -> None:
    """Start a query, stop it once it has committed ``stop_after_batches``
    micro-batches (or drained its input), then restart it from its
    checkpoint and drain the rest of the input."""
    query = start()
    while query.isActive and len(query.recentProgress) < stop_after_batches:
        query.awaitTermination(0.5)
    query.stop()
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land_stream(
    stream: DataFrame, target: str, checkpoint: str, columns: Sequence[str] = DAY_COLUMNS
) -> StreamingQuery:
    """Land streaming rows into day partitions through the exactly-once file sink."""
    padded = stream.withColumns(
        {c: F.format_string("%04d" if c == "year" else "%02d", col(c)) for c in columns}
    )
    return (
        padded.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*columns)
        .trigger(availableNow=True)
        .start()
    )


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:012d}"


def _base_root(table_path: str) -> str:
    return f"{table_path}_base"


def _latest_base(spark: SparkSession, table_path: str, limit: int | None) -> int | None:
    """The last batch id covered by a compacted base at or before ``limit``, if any."""
    try:
        bases = spark.read.parquet(_base_root(table_path)).select("upto").distinct().collect()
    except AnalysisException:
        return None
    return max((r.upto for r in bases if limit is None or r.upto <= limit), default=None)


def compact_latest(
    spark: SparkSession, table_path: str, key: str, order: Sequence[str], upto: int
) -> None:
    """Fold the newest base and the batches after it, up to ``upto``, into a
    new base holding one row per key. Later reads scan that base plus newer
    batches only; folders already folded are pruned, never deleted."""
    # Read only bases before this one, so a replayed batch never reads the base it rewrites.
    versions = versions_since_base(spark, table_path, upto, base_limit=upto - 1)
    current = deduplicate_latest(versions, [key], order)
    current.write.mode("overwrite").parquet(f"{_base_root(table_path)}/upto={upto:012d}")


def maintain_latest(
    stream: DataFrame,
    key: str,
    order: Sequence[str],
    table_path: str,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Keep the latest version per key up to date as rows stream in.

    Each batch writes the latest of its versions per key to
    ``table_path/batch_id=N`` (overwriting that batch's folder on replay);
    :func:`read_latest` folds the batches into the current table. Every
    ``compact_every`` batches the versions are folded into a base of one row
    per key, so reads stay proportional to the number of keys, not of versions. ``on_batch`` runs
    after the write with the rows written, for downstream maintenance.
    """
    spark = stream.sparkSession
    rest = [c for c in stream.columns if c != key and c not in order]

    def write(batch: DataFrame, batch_id: int) -> None:
        path = _batch_path(table_path, batch_id)
        deduplicate_latest(batch, [key], [*order, *rest]).write.mode("overwrite").parquet(path)
        if on_batch is not None:
            # Read back what was written: each use of ``batch`` would read its source again.
            on_batch(spark.read.schema(batch.schema).parquet(path), batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_latest(spark, table_path, key, order, batch_id)

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def versions_since_base(
    spark: SparkSession, table_path: str, upto: int | None = None, base_limit: int | None = None
) -> DataFrame:
    """The newest compacted base (covering at most ``upto``, or ``base_limit``
    when given) plus every batch after it up to ``upto``.

    The batch filter is on the partition column, so folded batches are not scanned.
    """
    batches = spark.read.parquet(table_path)
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= upto)
    base_id = _latest_base(spark, table_path, base_limit if base_limit is not None else upto)
    if base_id is None:
        return batches.drop("batch_id")
    base = spark.read.parquet(f"{_base_root(table_path)}/upto={base_id:012d}")
    return base.unionByName(batches.where(F.col("batch_id") > base_id).drop("batch_id"))


def read_latest(
    spark: SparkSession,
    table_path: str,
    key: str,
    order: Sequence[str],
    columns: Sequence[str] | None,
    upto: int | None = None,
) -> DataFrame:
    """The current latest-version table from the base and batches written so far."""
    latest = deduplicate_latest(versions_since_base(spark, table_path, upto), [key], order)
    return latest if columns is None else latest.select(*[col(c) for c in columns])


def maintain_daily_revenue(
    stream: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    order: Sequence[str],
    latest_path: str,
    aggregate_path: str,
    checkpoint: str,
    run_ts: dt.datetime,
    compact_every: int = 20,
) -> StreamingQuery:
    """Daily revenue kept current while transactions stream in.

    After each batch updates the latest versions, the sale dates touched by
    the batch (dates of the new versions and of the versions they replace)
    are recomputed from the current latest table joined with the
    dimensions, and only those dates are rewritten. A replaced version thus
    leaves its old date's totals, however late it arrives.
    """
    spark = stream.sparkSession

    def refresh(changed: DataFrame, batch_id: int) -> None:
        keys = changed.select(col("transaction_id").alias("__k")).distinct()
        # Touched dates: those of the new versions and of the versions they replace.
        earlier = versions_since_base(spark, latest_path, batch_id - 1) if batch_id > 0 else changed.limit(0)
        replaced = earlier.join(keys, earlier["transaction_id"].eqNullSafe(F.col("__k")), "left_semi")
        # Sale dates are bounded by the calendar: the touched set is a short list.
        dates = [
            r.date
            for r in changed.select(F.to_date("transaction_date").alias("date"))
            .unionByName(replaced.select(F.to_date("transaction_date").alias("date")))
            .distinct()
            .collect()
        ]
        if not dates:
            return
        versions = versions_since_base(spark, latest_path, batch_id)
        # The fact chooses versions itself, which gives the same rows if ``order`` only adds to its order.
        if tuple(order[: len(TRANSACTION_VERSION_ORDER)]) != TRANSACTION_VERSION_ORDER:
            versions = deduplicate_latest(versions, ["transaction_id"], order)
        fact = curate_fact(versions, customers, products, run_ts)
        touched = fact.where(sold_on(dates))
        replace_dates(curate_daily_revenue(touched, run_ts), dates, aggregate_path)

    return maintain_latest(stream, "transaction_id", order, latest_path, checkpoint, refresh, compact_every)


def read_daily_revenue(spark: SparkSession, aggregate_path: str) -> DataFrame:
    return read_aggregate_by_date(spark, aggregate_path).select(
        *[c for c in AGGREGATE_COLUMNS if c != "_processed_ts"]
    )


def quality_counts(stream: DataFrame, channel_rule: q.Rule, quantity_rule: q.Rule) -> DataFrame:
    """Running data-quality counts per landing day of a transaction stream."""
    amount = present(stream, "transaction_amount")
    return stream.groupBy(landing_date().alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing(stream, "transaction_id")).alias("null_transaction_id"),
        F.count_if(missing(stream, "transaction_amount")).alias("null_amount"),
        F.count_if((amount < 0) | (amount > 1000000)).alias("out_of_range_amount"),
        F.count_if(q.failing_row(stream, channel_rule)).alias("bad_channel"),
        F.count_if(q.failing_row(stream, quantity_rule)).alias("non_positive_quantity"),
    )


def maintain_quality_counts(
    stream: DataFrame, channel_rule: q.Rule, quantity_rule: q.Rule, table_path: str, checkpoint: str
) -> StreamingQuery:
    """Keep the per-day quality counts in a table replaced after each batch
    (complete mode: the table holds one row per landing day)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(table_path, batch_id))

    return (
        quality_counts(stream, channel_rule, quantity_rule)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_quality_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The counts of the last committed batch (each batch holds the full table)."""
    all_batches = spark.read.parquet(table_path)
    last = all_batches.agg(F.max("batch_id")).first()[0]
    return all_batches.where(F.col("batch_id") == last).drop("batch_id").select(
        "landing_date",
        *[F.col(c).cast("long").alias(c) for c in (
            "rows", "null_transaction_id", "null_amount", "out_of_range_amount", "bad_channel",
            "non_positive_quantity")],
    )


def route_stream(
    stream: DataFrame, rules: Sequence[q.Rule], valid_path: str, quarantine_path: str, checkpoint: str,
    run_ts: dt.datetime,
) -> StreamingQuery:
    """Judge each streaming row by the row rules and write it once to the
    valid sink or, with its reasons, to the quarantine sink."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Two sinks read the same batch: keep it once instead of reading the source twice.
        flagged = q.filter_invalid(batch, rules).persist()
        flagged.where(F.col("valid")).drop("valid", "reasons").write.mode("overwrite").parquet(
            _batch_path(valid_path, batch_id)
        )
        flagged.where(~F.col("valid")).drop("valid").withColumn(
            "_quarantined_ts", F.lit(run_ts).cast("timestamp")
        ).write.mode("overwrite").parquet(_batch_path(quarantine_path, batch_id))
        flagged.unpersist()

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_routed(spark: SparkSession, valid_path: str, quarantine_path: str, columns: Sequence[str]) -> DataFrame:
    """Union of both sinks with ``valid`` and ``reasons``, one row per input row."""
    valid = spark.read.parquet(valid_path).drop("batch_id").select(
        *[col(c) for c in columns], F.lit(True).alias("valid"), F.array().cast("array<string>").alias("reasons")
    )
    rejected = spark.read.parquet(quarantine_path).drop("batch_id").select(
        *[col(c) for c in columns], F.lit(False).alias("valid"), F.col("reasons")
    )
    return valid.unionByName(rejected)
