"""Registering curated tables in the session catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

REGISTRATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("partition_columns", T.ArrayType(T.StringType())),
        T.StructField("location", T.StringType()),
    ]
)


def register_partitioned(df: DataFrame, name: str, path: str, partition_cols: Sequence[str]) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and register it as table ``name``.

    The table is external: its files stay at ``path`` and an earlier
    registration of the same name is replaced. Returns one row with the
    row count read back by name, the partition columns and the location.
    """
    spark = df.sparkSession
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("path", path)
        .partitionBy(*partition_cols)
        .format("parquet")
        .saveAsTable(name)
    )
    rows = spark.table(name).count()
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    return spark.createDataFrame([(name, rows, parts, path)], REGISTRATION_SCHEMA)
