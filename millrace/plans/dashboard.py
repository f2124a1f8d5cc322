"""Revenue figures for dashboards per day, week and month, with subtotals.

Daily figures are stored once. Sums of longer periods follow from daily sums, but
numbers of distinct customers don't, since a customer may buy on several days. So
each stored day also holds its customers as bitmaps, one bit per id. Merging the
bitmaps of a period gives its exact number of customers without reading any sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import col, sale_date

ALL = "ALL"
GROUP = ("period", "period_start", "region", "category")


def _label(name: str) -> Column:
    """A group's name in lower case without spaces and tabs around it; NULL if nothing is left."""
    text = F.lower(F.btrim(col(name), F.lit(" \t")))
    return F.when(text != "", text).alias(name)


def store_daily_figures(sales: DataFrame, folder: str) -> None:
    """Write revenue and customers per day, region and category of a fact under ``folder``.

    A bitmap covers 32,768 ids. Equal sales of a customer are reduced to one row
    before the bitmaps are built, so that even the largest group is bounded.
    """
    day = ("date", "region", "category")
    labelled = sales.select(
        sale_date().alias("date"), _label("region"), _label("category"), "total_revenue", "customer_id")
    labelled.groupBy(*day).agg(
        F.sum("total_revenue").alias("revenue"), F.count(F.lit(1)).alias("transactions")
    ).write.parquet(f"{folder}/revenue")
    bits = labelled.where("customer_id IS NOT NULL").select(
        *day,
        F.bitmap_bucket_number("customer_id").alias("bucket"),
        F.bitmap_bit_position("customer_id").alias("bit"),
    )
    bits.distinct().repartition(*day, "bucket").groupBy(*day, "bucket").agg(
        F.bitmap_construct_agg("bit").alias("customers")
    ).write.parquet(f"{folder}/customers")


def _in_periods(daily: DataFrame) -> DataFrame:
    """Each daily row once per period and subtotal that it belongs to."""
    periods = [
        F.struct(F.lit(name).alias("period"), F.trunc("date", name).alias("period_start")) for name in ("week", "month")
    ]
    day = F.struct(F.lit("day").alias("period"), col("date").alias("period_start"))
    groups = [
        F.struct(region.alias("region"), category.alias("category"))
        for region in (col("region"), F.lit(ALL)) for category in (col("category"), F.lit(ALL))
    ]
    values = [c for c in daily.columns if c not in ("date", "region", "category")]
    dated = daily.select(F.inline(F.array(day, *periods)), "region", "category", *values)
    return dated.select("period", "period_start", F.inline(F.array(*groups)), *values)


def period_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, transactions and distinct customers per period, region and category,
    from the stored daily figures alone.

    Subtotals have ``ALL`` in the columns that they sum over; NULL is a group of
    its own. Weeks start on Monday. No sales give no rows.
    """
    revenue = _in_periods(spark.read.parquet(f"{folder}/revenue")).groupBy(*GROUP).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("transactions").alias("transactions"))
    merged = _in_periods(spark.read.parquet(f"{folder}/customers")).groupBy(*GROUP, "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("customers")).alias("unique_customers"))
    customers = merged.groupBy(*GROUP).agg(F.sum("unique_customers").alias("unique_customers"))
    return revenue.unionByName(customers, allowMissingColumns=True).groupBy(*GROUP).agg(
        F.max("revenue").alias("revenue"),
        F.max("transactions").alias("transactions"),
        F.coalesce(F.max("unique_customers"), F.lit(0)).cast("long").alias("unique_customers"),
    )
