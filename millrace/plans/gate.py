"""Gated publishing and quarantine of rejected rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators import quality as q


def observed_write(df: DataFrame, path: str, partition_cols: Sequence[str] | None = None) -> int:
    """Overwrite ``path`` with ``df`` and return the rows written, counted during the write."""
    obs = Observation("written")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return int(obs.get["rows"])


def gated_write(
    df: DataFrame, rules: Sequence[q.Rule], dataset: str, run_ts: dt.datetime, target: str
) -> tuple[dict, int]:
    """Write ``df`` to ``target`` only when no ERROR rule fails.

    Returns the suite summary and the rows written. A blocked run writes
    nothing, leaves the previous target in place and raises
    :class:`~millrace.operators.quality.QualityGateError` with the summary.
    """
    summary = q.quality_gate(df, rules, dataset, run_ts, lambda d: observed_write(d, target))
    return summary, summary["published_result"]


REASON_COUNT_SCHEMA = T.StructType([T.StructField("reason", T.StringType()), T.StructField("rows", T.LongType())])


def quarantine(df: DataFrame, rules: Sequence[q.Rule], run_ts: dt.datetime, target: str) -> DataFrame:
    """Split rows into a valid table and a quarantine table in one pass and
    return row counts per reason.

    Rows are judged once and written once, partitioned by ``valid``:
    ``<target>/valid=true`` holds the valid rows and ``<target>/valid=false``
    the rejected rows with their reasons; both carry the run time. Every
    input row lands in exactly one table. Counts per reason (a row with two
    reasons counts under both) and of valid rows are observed during the
    write; reasons that never occur are reported with 0.
    """
    flagged = q.filter_invalid(df, rules).withColumn("_judged_ts", F.lit(run_ts).cast("timestamp"))
    obs = Observation("quarantine")
    metrics = [F.count_if(F.array_contains("reasons", r.rule_name)).alias(f"r{i}") for i, r in enumerate(rules)]
    metrics.append(F.count_if(F.col("valid")).alias("valid"))
    (
        flagged.observe(obs, *metrics)
        .write.mode("overwrite")
        .partitionBy("valid")
        .parquet(target)
    )
    counts = obs.get
    rows = [(r.rule_name, int(counts[f"r{i}"])) for i, r in enumerate(rules)] + [("valid", int(counts["valid"]))]
    return df.sparkSession.createDataFrame(rows, REASON_COUNT_SCHEMA)


def valid_rows(spark, target: str) -> DataFrame:
    """The valid table written by :func:`quarantine`."""
    return spark.read.parquet(f"{target}/valid=true").drop("reasons")


def quarantined_rows(spark, target: str) -> DataFrame:
    """The quarantine table written by :func:`quarantine`, with reasons."""
    return spark.read.parquet(f"{target}/valid=false")
