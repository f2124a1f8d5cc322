"""Dashboard figures against plain sums and sets over every sale."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from millrace.jobs import history
from millrace.plans import dashboard


def plain(sales):
    groups = defaultdict(list)
    for s in sales:
        day = s.transaction_date.date()
        starts = {"day": day, "week": day - dt.timedelta(day.weekday()), "month": day.replace(day=1)}
        region, category = ((v or "").strip(" \t").lower() or None for v in (s.region, s.category))
        for period, start in starts.items():
            for r in (region, "ALL"):
                for c in (category, "ALL"):
                    groups[period, start, r, c].append(s)
    return {
        (*key, sum(amounts) if (amounts := [s.total_revenue for s in rows if s.total_revenue is not None]) else None,
         len(rows), len({s.customer_id for s in rows} - {None}))
        for key, rows in groups.items()
    }


def test_figures_of_small_tables(spark, sf0001):
    fact = history.curate_fact_from_raw_sources(spark, sf0001).collect()
    valid = [s for s in fact if s.transaction_id is not None
             and (s.transaction_amount is None or 0 <= s.transaction_amount <= 1_000_000)]
    got = [tuple(r) for r in history.dashboard_revenue(spark, sf0001).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(valid)


def test_odd_groups_and_ids(spark, tmp_path):
    ids = [None, 0, 1, -1, 32767, 32768, 32769, -32768, 2**62, -(2**62), 1]
    rows = [(i, dt.datetime(2026, 1, 30 + n % 2), r, c, None if n % 5 == 0 else Decimal(n))
            for n, i in enumerate(ids) for r, c in (("EU ", "a"), ("\teu", None), ("", "all"), ("us", "A"))]
    sales = spark.createDataFrame(
        rows, "customer_id BIGINT, transaction_date TIMESTAMP_NTZ, region STRING, category STRING, total_revenue DECIMAL(38,2)")
    dashboard.store_daily_figures(sales, f"{tmp_path}/some")
    assert {tuple(r) for r in dashboard.period_figures(spark, f"{tmp_path}/some").collect()} == plain(sales.collect())
    dashboard.store_daily_figures(sales.limit(0), f"{tmp_path}/none")
    assert dashboard.period_figures(spark, f"{tmp_path}/none").count() == 0
