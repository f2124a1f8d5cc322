"""Sales history jobs against SQL, and dimension rows taken from raw source records."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace.jobs import history as jobs
from millrace.jobs.context import table
from millrace.plans import history
from tests.support import assert_same, duck

CASES = [
    (jobs.revenue_restatements, jobs.REVENUE_RESTATEMENTS_SQL),
    (jobs.curate_fact_as_of_sale, jobs.FACT_AS_OF_SALE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_correction_moves_revenue_to_another_sale_day(spark):
    day = [dt.datetime(2026, 1, d, 12) for d in range(5)[1:]]
    rows = [
        (1, 7, 8, Decimal("5.00"), 2, day[0], day[0], 2026, 1, 1),
        (1, 7, 8, Decimal("5.00"), 2, day[0], day[0], 2026, 1, 2),  # repeated: changes nothing
        (1, 7, 8, Decimal("6.00"), 2, day[1], day[2], 2026, 1, 3),  # corrected, and on another day
        (None, 7, 8, Decimal("1.00"), 1, day[1], day[2], 2026, 1, 4),  # revenue, but not a counted transaction
    ]
    txn = spark.createDataFrame(
        rows,
        "transaction_id BIGINT, customer_id BIGINT, product_id BIGINT, transaction_amount DECIMAL(18,2), quantity INT, "
        "transaction_date TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, year INT, month INT, day INT",
    )
    got = history.revenue_restatements(txn).orderBy("sale_date", "landing_date").collect()
    assert [(r[0].day, r[1].day, *map(int, r[2:])) for r in got] == [
        (1, 1, 0, 10, 0, 1), (1, 3, 10, 0, 1, 0), (2, 3, 0, 12, 0, 1), (2, 4, 12, 13, 1, 1),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fact_from_raw_sources_keeps_one_row_per_transaction(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    fact = jobs.curate_fact_from_raw_sources(spark, tables)
    keys = table(spark, tables, "txn_landing").select("transaction_id").distinct()
    assert fact.count() == keys.count() == fact.select("transaction_id").distinct().count()
    known = fact.agg(F.count("customer_name"), F.count("product_name")).first()
    assert min(known) > 0
