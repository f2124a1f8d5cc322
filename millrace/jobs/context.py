"""Run parameters and table access shared by the jobs.

A job is a function ``(spark, tables_dir) -> DataFrame`` that reads the landed
tables from ``tables_dir`` (one Parquet dataset per table, named
``<table>.parquet``) and runs one operator or plan with the standard daily-run
parameters below. Jobs that write data use a fresh folder under the session's
``spark.checkpoint.dir``, the shared folder a cluster names for durable
intermediate data.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Standard parameters of a daily run: the run (ingestion) time, its landing
# day and the environment name stamped into audit columns.
RUN_TS = dt.datetime(2026, 9, 1, 6, 0, 0, tzinfo=dt.timezone.utc)
RUN_DATE = RUN_TS.date()
ENV = "dev"

# The same run time as a SQL literal, for the SQL statements of job results.
RUN_TS_SQL = "TIMESTAMP '2026-09-01 06:00:00'"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate data.

    Read from ``spark.checkpoint.dir``, or else the checkpoint directory set on
    the context. A local session without either gets a fresh temporary folder,
    set as its checkpoint directory; a cluster session without one is refused,
    since executor-local folders do not survive executor loss.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return context.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name for one run of one job; nothing else writes there."""
    return f"{work_root(spark)}/millrace/{purpose}-{uuid.uuid4().hex}"
