"""Conforming source records to a dimension's shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import col
from millrace.operators.versioning import deduplicate_latest

CUSTOMER_COLUMNS = ("customer_id", "customer_name", "email", "region", "updated_at", "year", "month", "day")


def conform_customers(records: DataFrame, landed_at: str = "requested_at") -> DataFrame:
    """Customer dimension rows from CRM API records.

    Records without a customer id are dropped. Names lose surrounding
    spaces; e-mails lose surrounding spaces and are lower-cased; regions
    lose surrounding spaces and take title case (``NORTH AMERICA`` becomes
    ``North America``). The landing day is the day of ``landed_at``. Per
    customer and landing day the latest record is kept, by ``updated_at``,
    then the later request and element (a total order).
    """
    day = F.to_date(col(landed_at))
    shaped = records.where(col("customer_id").isNotNull()).select(
        col("customer_id"),
        F.trim(col("customer_name")).alias("customer_name"),
        F.lower(F.trim(col("email"))).alias("email"),
        F.initcap(F.trim(col("region"))).alias("region"),
        col("updated_at"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        col("request_id"),
        col("element_no"),
    )
    latest = deduplicate_latest(
        shaped, ["customer_id", "year", "month", "day"], ["updated_at", "request_id", "element_no"]
    )
    return latest.select(*[col(c) for c in CUSTOMER_COLUMNS])
