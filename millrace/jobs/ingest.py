"""Ingestion jobs: product CSV drops, CRM API responses, the transaction
landing zone, table registration and warehouse appends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import landing_date
from millrace.jobs.context import RUN_DATE, RUN_TS, table, work_folder
from millrace.jobs.curation import CURATED_DAILY_REVENUE_SQL, curated_fact
from millrace.operators.modeling import approx_daily_unique_customers as approx_unique
from millrace.plans import curate
from millrace.plans.catalog import register_partitioned
from millrace.plans.publish import write_daily_revenue
from millrace.sources import api, api_profile, csv_text, landing, warehouse

LANDED_DAYS_SQL = "SELECT year, month, day, count(*) AS row_count FROM txn_landing GROUP BY year, month, day"

RERUN_CLEARED_FIRST_DAY_SQL = """
SELECT year, month, day, count(*) AS row_count FROM txn_landing
WHERE make_date(year, month, day) <> (SELECT min(make_date(year, month, day)) FROM txn_landing)
GROUP BY year, month, day
"""

DOUBLE_APPEND_COUNTS_SQL = (
    f"SELECT count(*) AS rows_after_first, 2 * count(*) AS rows_after_second FROM ({CURATED_DAILY_REVENUE_SQL}) AS a"
)

API_OUTCOMES_SQL = """
SELECT status_code, outcome, count(*) AS requests, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM (
  SELECT status_code, requested_at,
    CASE WHEN status_code NOT BETWEEN 200 AND 299 THEN 'http_error'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'unparsable'
         WHEN json_type(body) = 'ARRAY' AND json_array_length(body) = 0 THEN 'empty'
         WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
              AND json_array_length(body, '$.data') = 0 THEN 'empty'
         ELSE 'ok' END AS outcome
  FROM api_payloads) AS c
GROUP BY status_code, outcome
"""


def _csv_files(spark, tables_dir):
    return table(spark, tables_dir, "csv_files")


def ingest_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every product CSV file as text, mapped by header name."""
    return csv_text.parse_records(_csv_files(spark, tables_dir))


def cast_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed product CSV records cast to their expected types."""
    return csv_text.typed_products(ingest_csv(spark, tables_dir))


def csv_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product CSV file, records whose fields fail to cast."""
    files = _csv_files(spark, tables_dir)
    flags = csv_text.cast_rejects(csv_text.parse_records(files))
    bad = ["bad_product_id", "bad_unit_price", "bad_launch_date"]
    per_file = flags.groupBy("file_id").agg(
        *[F.count_if(F.col(b)).cast("long").alias(b) for b in bad],
        F.count_if(F.col(bad[0]) | F.col(bad[1]) | F.col(bad[2])).cast("long").alias("bad_records"),
    )
    outcomes = csv_text.file_outcomes(files).join(files.select("file_id", "path"), "file_id")
    zero = F.lit(0).cast("long")
    return outcomes.join(per_file, "file_id", "left").select(
        "file_id", "path", F.col("records"),
        *[F.coalesce(F.col(b), zero).alias(b) for b in bad + ["bad_records"]],
    )


def ingest_products_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the records of every product CSV file by landing day and report one
    manifest row per file."""
    from millrace.plans.ingest import land_csv_files

    target = work_folder(spark, "landing_products")
    return land_csv_files(_csv_files(spark, tables_dir), target, RUN_TS)


def infer_csv_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types of the product CSV files, per file and over all of them, and
    the records landed with the common types."""
    from millrace.plans.ingest import land_csv_with_inferred_types

    base = work_folder(spark, "inferred_products")
    return land_csv_with_inferred_types(_csv_files(spark, tables_dir), f"{base}/landing", f"{base}/staging")


def _payloads(spark, tables_dir):
    return table(spark, tables_dir, "api_payloads")


def ingest_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records of every successful CRM API response, with nested fields."""
    return api.customer_records(_payloads(spark, tables_dir))


def api_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API requests by status code and outcome (error, unparsable, empty, ok)."""
    return api.outcome_report(_payloads(spark, tables_dir))


def flatten_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API responses that hold one object, a customer or a page of customers, with
    nested fields as top-level columns named with dots. A page's customers stay a
    list in ``data``; other bodies give NULL fields."""
    customer = (
        "customer_id: STRING, customer_name: STRING, email: STRING, region: STRING, "
        "address: STRUCT<city: STRING, postal_code: STRING, geo: STRUCT<lat: DOUBLE, lon: DOUBLE>>, "
        "tags: ARRAY<STRING>, updated_at: STRING, loyalty_tier: STRING"
    )
    schema = f"{customer}, data: ARRAY<STRUCT<{customer}>>, page: BIGINT, has_more: BOOLEAN"
    payloads = _payloads(spark, tables_dir).select("request_id", "status_code", "body")
    return api.flatten_json(payloads, "body", T.StructType.fromDDL(schema))


def ingest_customers_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the customer records of successful API responses; one manifest row per request."""
    from millrace.plans.ingest import land_api_responses

    target = work_folder(spark, "landing_customers")
    return land_api_responses(_payloads(spark, tables_dir), target, RUN_DATE, RUN_TS)


def _txn(spark, tables_dir):
    return table(spark, tables_dir, "txn_landing")


def land_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all transactions under their own landing days; rows per day read back."""
    target = work_folder(spark, "landing_transactions")
    landing.land_partitioned(_txn(spark, tables_dir), target)
    return landing.rows_per_day(landing.read_landing(spark, target))


def ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every transaction under the run's landing day and report the manifest."""
    target = work_folder(spark, "landing_transactions")
    return landing.land_day(_txn(spark, tables_dir), target, RUN_DATE, "txn_landing", RUN_TS)


def rerun_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every day twice, then rerun the first landing day with no rows; rows per day read back."""
    txn = _txn(spark, tables_dir)
    target = work_folder(spark, "landing_reruns")
    landing.land_partitioned(txn, target)
    landing.land_partitioned(txn, target)
    first = txn.agg(F.min(landing_date())).first()[0]
    landing.land_day(txn.limit(0), target, first, "txn_landing", RUN_TS)
    return landing.rows_per_day(landing.read_landing(spark, target))


def register_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the curated fact by region and register it as ``fact_transactions``."""
    folder = work_folder(spark, "fact_transactions_table")
    return register_partitioned(curated_fact(spark, tables_dir), "fact_transactions", folder, ["region"])


def write_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the daily aggregate twice to a database table private to this process."""
    aggregate = write_daily_revenue(
        curate.curate_daily_revenue(curated_fact(spark, tables_dir), RUN_TS), work_folder(spark, "agg_daily_revenue")
    )
    url = f"jdbc:derby:memory:millrace_{uuid.uuid4().hex};create=true"
    first = warehouse.write_warehouse(aggregate, "AGG_DAILY_REVENUE", url)
    second = first + warehouse.write_warehouse(aggregate, "AGG_DAILY_REVENUE", url)
    back = warehouse.read_warehouse(spark, "AGG_DAILY_REVENUE", url).count()
    schema = T.StructType(
        [T.StructField("rows_after_first", T.LongType()), T.StructField("rows_after_second", T.LongType())]
    )
    if back != second:
        raise RuntimeError(f"warehouse table holds {back} rows after appending {second}")
    return spark.createDataFrame([(first, second)], schema)


def approx_daily_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily groups of the curated fact with an estimated distinct-customer count."""
    return approx_unique(curated_fact(spark, tables_dir))


def api_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field path and JSON type in the API's records, with how many hold it and since when."""
    return api_profile.field_profile(table(spark, tables_dir, "api_payloads"), work_folder(spark, "api_fields"))
