"""Jobs that conform landed source records to dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.context import table
from millrace.operators.conform import conform_customers
from millrace.sources import api


def conform_crm_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension rows from every successful CRM API response, one per
    customer and request day, in the shape of the customer landing."""
    payloads = table(spark, tables_dir, "api_payloads")
    return conform_customers(api.customer_records(payloads, keep=("request_id", "requested_at"), open_envelopes=True))
