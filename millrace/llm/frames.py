"""DataFrame helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.jobs.context import work_folder

# One word: a run of anything but the six ASCII white space characters.
SPACE = r"[\x20\x09-\x0D]+"

# Makes Spark remove the shuffled data of a query when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later stages read the written table, so that nothing is computed twice
    and a lost executor costs no more than its own tasks. The shuffled data
    behind the table leaves the disks as soon as the table is written.
    """
    spark = df.sparkSession
    folder = work_folder(spark, purpose)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    padded = F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))
    return (F.size(F.split(padded, SPACE)) - 2).cast("long")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The ``rows`` rows with the smallest hashes of ``key``, or all if there are fewer.

    Every task sends its smallest rows to be compared, so the table is first
    thinned to little more than ``rows`` by a bound on the hash. It lies five
    standard deviations above the need; keys that repeat very often may still
    leave the sample somewhat smaller.
    """
    total = df.count()
    value = F.xxhash64(key)
    share = (rows + 5 * rows**0.5) / max(total, 1)
    if share < 1:
        df = df.where(value < int((share - 0.5) * 2**64))
    return df.orderBy(value, key).limit(rows)


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition in which NULL keys match each other."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(right[key])
    return condition


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of every key from 0, in a fixed order.

    A key may hold a third of all rows, so each key is cut into buckets by a
    hash of the order columns. Rows are numbered inside their bucket and
    shifted by the rows of the buckets before it, which are counted first.
    ``df`` is read twice and should be a written table. Rows that are equal
    in ``keys`` and ``order`` get consecutive numbers in any order.
    """
    spark = df.sparkSession
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(shuffle_partitions(spark))))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_shift", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .drop("_rows")
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    numbered = bucketed.withColumn("_place", F.row_number().over(inside))
    joined = numbered.join(shifts, same_keys(numbered, shifts, [*keys, "_bucket"]))
    return joined.select(
        *(numbered[c] for c in df.columns), (F.col("_shift") + F.col("_place") - 1).alias(name)
    )
