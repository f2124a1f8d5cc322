"""Curation jobs agree with SQL statements of their results on the sf0.01 and odd tables."""

import pytest

from millrace.jobs import curation as c
from tests.support import assert_same, duck

CASES = [
    (c.trim_strings, c.TRIMMED_TRANSACTIONS_SQL),
    (c.add_audit_columns, c.AUDITED_TRANSACTIONS_SQL),
    (c.cleanse, c.CLEANSED_TRANSACTIONS_SQL),
    (c.drop_exact_duplicates, c.DISTINCT_CUSTOMER_SNAPSHOTS_SQL),
    (c.deduplicate_latest, c.LATEST_TRANSACTION_VERSIONS_SQL),
    (c.enrich_dimension, c.TRANSACTIONS_WITH_PRODUCTS_SQL),
    (c.fill_defaults, c.TRANSACTIONS_WITH_DEFAULTS_SQL),
    (c.build_fact_table, c.RAW_STAR_FACT_SQL),
    (c.daily_aggregates, c.RAW_STAR_DAILY_AGGREGATES_SQL),
    (c.curate_fact_transactions, c.CURATED_FACT_SQL),
    (c.curate_daily_revenue, c.CURATED_DAILY_REVENUE_SQL),
    (c.latest_customer_dimension, c.LATEST_CUSTOMERS_SQL),
    (c.latest_product_dimension, c.LATEST_PRODUCTS_SQL),
    (c.customer_history_scd2, c.CUSTOMER_VALIDITY_INTERVALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), duck(tables), sql)
