"""The date-partitioned Parquet landing zone.

Layout: ``<prefix>/year=YYYY/month=MM/day=DD/part-*.parquet`` with zero-padded
folder names. Executors write the files directly; nothing passes through the
driver. Reading discovers ``year, month, day`` from the folder names and casts
them to integers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import col, landing_date

DAY_COLUMNS = ("year", "month", "day")

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("file_size_bytes", T.LongType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)


def day_path(prefix: str, day: dt.date) -> str:
    """Folder of one landing day, zero-padded."""
    return f"{prefix.rstrip('/')}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def padded_day_columns(df: DataFrame, columns: Sequence[str] = DAY_COLUMNS) -> DataFrame:
    """Turn integer day columns into zero-padded text for folder names."""
    widths = {"year": 4}
    return df.withColumns(
        {c: F.format_string(f"%0{widths.get(c, 2)}d", col(c)) for c in columns}
    )


def land_partitioned(df: DataFrame, prefix: str, columns: Sequence[str] = DAY_COLUMNS) -> None:
    """Write rows under their own landing day, replacing only the days present.

    Dynamic partition overwrite: a day present in ``df`` replaces that day's
    folder; other days stay. Rows are rebalanced on the day columns first:
    each day's rows meet in few tasks (few files per day), and adaptive
    execution splits a day holding most rows into even-sized pieces.
    """
    (
        padded_day_columns(df, columns)
        .hint("rebalance", *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(prefix)
    )


def land_day(
    df: DataFrame,
    prefix: str,
    day: dt.date,
    source: str,
    run_ts: dt.datetime,
) -> DataFrame:
    """Land every row of ``df`` under one landing day and return its manifest.

    The day is written with dynamic partition overwrite: new files are
    staged and replace the day's folder only when the job commits, so a
    failed run leaves the day as it was, a rerun replaces it, and other days
    are untouched. An empty rerun commits nothing, so the day is then
    cleared explicitly. The record count is observed during the write (no
    second pass); the byte count sums the sizes of the files written.
    Failures raise; the manifest reports ``SUCCESS``.
    """
    spark = df.sparkSession
    target = day_path(prefix, day)
    stamped = df.drop(*[c for c in DAY_COLUMNS if c in df.columns]).withColumns(
        {"year": F.lit(f"{day.year:04d}"), "month": F.lit(f"{day.month:02d}"), "day": F.lit(f"{day.day:02d}")}
    )
    observed = Observation("landed")
    (
        stamped.observe(observed, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*DAY_COLUMNS)
        .parquet(prefix)
    )
    rows = int(observed.get["rows"])
    if rows == 0:
        df.drop(*[c for c in DAY_COLUMNS if c in df.columns]).limit(0).write.mode("overwrite").parquet(target)
    size = written_bytes(spark, target) if rows else 0
    return spark.createDataFrame(
        [(source, target, rows, size, run_ts, "SUCCESS")], MANIFEST_SCHEMA
    )


def written_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the Parquet data files under ``path``.

    Reads only file metadata (``_metadata.file_size`` per distinct file).
    """
    files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size").distinct()
    total = files.agg(F.sum("file_size")).first()[0]
    return int(total or 0)


def read_landing(
    spark: SparkSession,
    prefix: str,
    merge_schema: bool = False,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a landing prefix across landing days.

    ``year, month, day`` come from the folder names as integers. With
    ``merge_schema`` days written with different columns read as the union
    of columns. ``first_day``/``last_day`` bound the landing date inclusively;
    the bound is a filter on partition columns only, so days outside the
    window are pruned at planning time and never listed or scanned.
    """
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(prefix)
    df = df.withColumns({c: col(c).cast("int") for c in DAY_COLUMNS if c in df.columns})
    day = landing_date()
    if first_day is not None:
        df = df.where(day >= F.lit(first_day))
    if last_day is not None:
        df = df.where(day <= F.lit(last_day))
    return df


def rows_per_day(df: DataFrame) -> DataFrame:
    """Row count per landing day of a landing read."""
    return df.groupBy(*[col(c) for c in DAY_COLUMNS]).agg(F.count(F.lit(1)).alias("row_count"))
