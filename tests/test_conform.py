"""Conformed CRM customers checked against a Python replay of the same rules."""

import datetime as dt

import duckdb
import pytest

from millrace.jobs.conforming import conform_crm_customers
from tests.support import norm
from tests.test_ingest_jobs import expected_customers


def _title(text):
    return " ".join(w[:1].upper() + w[1:].lower() for w in text.split(" "))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conform_crm_customers(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    requested = dict(
        duckdb.sql(f"SELECT request_id, requested_at FROM read_parquet('{tables}/api_payloads.parquet')").fetchall()
    )
    best = {}
    for rid, element, cid, name, email, region, _, _, updated in expected_customers(tables, open_envelopes=True):
        if cid is None:
            continue
        day = requested[rid].date()
        order = (updated is not None, updated or dt.datetime.min.replace(tzinfo=dt.timezone.utc), rid, element)
        row = (
            cid,
            name.strip(" ") if name is not None else None,
            email.strip(" ").lower() if email is not None else None,
            _title(region.strip(" ")) if region is not None else None,
            updated,
            day.year, day.month, day.day,
        )
        if (cid, day) not in best or order > best[(cid, day)][0]:
            best[(cid, day)] = (order, row)
    want = sorted((norm(r) for _, r in best.values()), key=repr)
    got = sorted((norm(tuple(r)) for r in conform_crm_customers(spark, tables).collect()), key=repr)
    assert got == want
