"""Compaction of a landing zone: many small files of a day become few larger ones.

The merged files lie in ``<prefix>/_merged``, which readers of the plain folder
ignore; they go on reading the small files. :func:`read_compacted` reads the
merged files in their place. It follows a log that names the small files each
merge stands for. A log entry is one file, which appears whole or not at all, so
a reader sees every row once, also while a merge runs or after one has stopped.

Nothing is deleted. Files that the log names as merged may be removed by the
storage's own retention once no reader of the plain folder is left. One job at
a time may compact a landing zone, while others land new files in it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.sources.landing import DAY_COLUMNS

LOG_FIELDS = "file string, folder string"


def _list(spark: SparkSession, path: str) -> DataFrame:
    """The data files under a folder partitioned by landing day, without opening them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.select(
        "path", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"),
        *[F.col(c).cast("int").alias(c) for c in DAY_COLUMNS],
    )


def _log(spark: SparkSession, prefix: str) -> DataFrame:
    return spark.read.schema(LOG_FIELDS).parquet(f"{prefix}/_merged/log")


def start_compaction(spark: SparkSession, prefix: str) -> None:
    """Begin the log of a landing zone that was never compacted; fails if it has one."""
    spark.createDataFrame([], LOG_FIELDS).coalesce(1).write.mode("error").parquet(f"{prefix}/_merged/log")


def current_files(spark: SparkSession, prefix: str) -> DataFrame:
    """One row per file that holds current rows: its path, size and landing day, and
    the ``folder`` of the merge that wrote it, NULL for a file as landed."""
    log = _log(spark, prefix)
    files = _list(spark, prefix).withColumn("folder", F.lit(None).cast("string"))
    for row in log.select("folder").distinct().collect():  # one row per merge
        files = files.unionByName(_list(spark, f"{prefix}/_merged/{row.folder}").withColumn("folder", F.lit(row.folder)))
    return files.join(log.select("file"), "file", "left_anti").select("path", "file", "bytes", *DAY_COLUMNS, "folder")


def files_per_day(spark: SparkSession, prefix: str) -> DataFrame:
    """Number and total size of the current files of each landing day."""
    return current_files(spark, prefix).groupBy(*DAY_COLUMNS).agg(
        F.count("file").alias("files"), F.sum("bytes").alias("bytes")
    )


def _read(spark: SparkSession, prefix: str, files: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of these files with ``__file``, the file each lies in."""
    paths: dict[str | None, list[str]] = {}
    for row in files.select("path", "folder").collect():  # Spark's own file index holds the same names
        paths.setdefault(row.folder, []).append(row.path)
    rows = spark.createDataFrame([], schema).withColumn("__file", F.lit(None).cast("string"))
    for folder, found in paths.items():
        base = f"{prefix}/_merged/{folder}" if folder else prefix
        part = spark.read.schema(schema).option("basePath", base).parquet(*found)
        rows = rows.unionByName(part.select(*schema.names, F.col("_metadata.file_path").alias("__file")))
    return rows


def read_compacted(spark: SparkSession, prefix: str, schema: T.StructType) -> DataFrame:
    """All rows of a compacted landing zone, those landed since the last merge included."""
    return _read(spark, prefix, current_files(spark, prefix), schema).drop("__file")


def merge_plan(files: DataFrame, target_bytes: int) -> DataFrame:
    """Which files to merge: ``file``, its day and the ``part`` of that day it goes to.

    Files of half the target or more stay. Smaller ones are lined up by name and cut
    wherever their sizes add up to another target. A part therefore takes less than
    1.5 targets, and a day ends with at most 1 + 2 x its size / target files. A file
    that would be alone in its part stays as well.
    """
    line = Window.partitionBy(*DAY_COLUMNS).orderBy("file")
    before = F.sum("bytes").over(line) - F.col("bytes")
    parts = files.where(F.col("bytes") * 2 < target_bytes).withColumn("part", F.floor(before / target_bytes))
    together = F.count(F.lit(1)).over(Window.partitionBy(*DAY_COLUMNS, "part"))
    return parts.withColumn("together", together).where("together > 1").drop("together")


def compact_landing(spark: SparkSession, prefix: str, schema: T.StructType, target_bytes: int = 256 << 20) -> int:
    """Merge the small files of every landing day towards ``target_bytes``; returns how
    many files were merged. Rows and their types stay as they are, repeats included.

    ``schema`` is that of the landed rows with their day columns. A merge that stops
    before its log entry is written leaves the current files as they were.
    """
    folder = uuid.uuid4().hex
    plan = merge_plan(current_files(spark, prefix), target_bytes)
    # The plan is kept: files that land meanwhile must not change it.
    plan.write.parquet(f"{prefix}/_merged/plan-{folder}")
    plan = spark.read.parquet(f"{prefix}/_merged/plan-{folder}")
    merged = plan.count()
    if not merged:
        return 0
    places = plan.select(F.col("file").alias("__file"), F.col("part").alias("__part"))
    rows = _read(spark, prefix, plan, schema).join(places, "__file").drop("__file")
    # One task holds all rows of a part, and so writes them to one file.
    rows.repartition(*DAY_COLUMNS, "__part").write.partitionBy(*DAY_COLUMNS, "__part").parquet(f"{prefix}/_merged/{folder}")
    entry = plan.select("file", F.lit(folder).alias("folder"))
    entry.coalesce(1).write.mode("append").parquet(f"{prefix}/_merged/log")
    return merged
