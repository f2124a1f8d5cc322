"""Ingestion jobs checked against independent parsers and SQL statements of their results."""

import csv
import datetime as dt
import decimal
import io
import json
import re

import duckdb
import pytest

from millrace.jobs import ingest
from tests.support import assert_same, duck, norm

SCALES = ["sf0.01", "odd"]


def _files(tables):
    con = duckdb.connect()
    return con.sql(f"SELECT file_id, path, content FROM read_parquet('{tables}/csv_files.parquet')").fetchall()


def _sorted(rows):
    return sorted((norm(tuple(r)) for r in rows), key=repr)


def _cast_id(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v.strip()):
        return None
    n = int(v.strip())
    return n if -(2**63) <= n < 2**63 else None


def _cast_price(v):
    if v is None or not re.fullmatch(r"[+-]?([0-9]{1,16}(\.[0-9]*)?|\.[0-9]+)", v.strip()):
        return None
    return decimal.Decimal(v.strip()).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def _cast_date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v.strip()):
        return None
    try:
        return dt.date.fromisoformat(v.strip())
    except ValueError:
        return None


def _payload_rows(tables):
    con = duckdb.connect()
    return con.sql(
        f"SELECT request_id, status_code, body FROM read_parquet('{tables}/api_payloads.parquet')"
    ).fetchall()


def _body(status, body):
    if not 200 <= status <= 299 or body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, (list, dict)) else None


def _text(obj, key):
    v = obj.get(key) if isinstance(obj, dict) else None
    return v if isinstance(v, str) else None


def _num(obj, key):
    v = obj.get(key) if isinstance(obj, dict) else None
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def expected_customers(tables, open_envelopes=False):
    out = []
    for rid, status, body in _payload_rows(tables):
        value = _body(status, body)
        if value is None:
            continue
        if open_envelopes and isinstance(value, dict) and isinstance(value.get("data"), list):
            value = value["data"]
        for i, e in enumerate(value if isinstance(value, list) else [value]):
            e = e if isinstance(e, dict) else {}
            cid = e.get("customer_id")
            if isinstance(cid, bool) or not isinstance(cid, (int, str)):
                cid = None
            elif isinstance(cid, str):
                cid = int(cid) if re.fullmatch(r"[0-9]+", cid) else None
            addr = e.get("address")
            if isinstance(addr, dict):
                geo = addr.get("geo")
                geo = (_num(geo, "lat"), _num(geo, "lon")) if isinstance(geo, dict) else None
                addr = (_text(addr, "city"), _text(addr, "postal_code"), geo)
            else:
                addr = None
            tags = e.get("tags")
            tags = [t if isinstance(t, str) else None for t in tags] if isinstance(tags, list) else None
            ts = _text(e, "updated_at")
            ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00")) if ts else None
            out.append((rid, i, cid, _text(e, "customer_name"), _text(e, "email"), _text(e, "region"),
                        addr, tags, ts))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_api_matches_python_json(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = _sorted(ingest.ingest_api(spark, tables).collect())
    assert got == _sorted(expected_customers(tables))


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_json_keeps_customers_and_pages(spark, data_root, scale):
    def customer(obj):
        geo = (obj.get("address") or {}).get("geo")
        address = obj.get("address") and (obj["address"]["city"], obj["address"]["postal_code"], geo and (geo["lat"], geo["lon"]))
        number = obj.get("customer_id")
        return (None if number is None else str(number), *(obj.get(k) for k in ("customer_name", "email", "region")),
                address, obj.get("tags"), obj.get("updated_at"), obj.get("loyalty_tier"))

    tables, want = f"{data_root}/{scale}", []
    for rid, status, body in _payload_rows(tables):
        value = _body(200, body)
        value = value if isinstance(value, dict) else {}
        *first, address, tags, updated, tier = customer(value)
        city, code, geo = address or (None, None, None)
        data = value.get("data")
        want.append((rid, status, *first, city, code, *(geo or (None, None)), tags, updated, tier,
                     data if data is None else [customer(c) for c in data], value.get("page"), value.get("has_more")))
    rows = ingest.flatten_json(spark, tables)
    assert rows.columns[-5:] == ["updated_at", "loyalty_tier", "data", "page", "has_more"]
    assert any(w[-3] for w in want) and _sorted(rows.collect()) == _sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_customers_api_manifest(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    want = []
    for rid, status, body in _payload_rows(tables):
        value = _body(status, body)
        if value is None:
            want.append((rid, "FAILED", None))
        else:
            want.append((rid, "SUCCESS", len(value) if isinstance(value, list) else 1))
    got = [(r.request_id, r.status, r.record_count) for r in ingest.ingest_customers_api(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


SQL_CASES = [
    (ingest.api_error_report, ingest.API_OUTCOMES_SQL),
    (ingest.land_partitioned, ingest.LANDED_DAYS_SQL),
    (ingest.rerun_landing_day, ingest.RERUN_CLEARED_FIRST_DAY_SQL),
    (ingest.write_warehouse, ingest.DOUBLE_APPEND_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("scale", SCALES)
def test_job_matches_sql(spark, data_root, job, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_ingest_manifest_counts_rows_and_bytes(spark, sf001):
    row = ingest.ingest_manifest(spark, sf001).first()
    n = duckdb.sql(f"SELECT count(*) FROM read_parquet('{sf001}/txn_landing.parquet')").fetchall()[0][0]
    assert row.record_count == n and row.file_size_bytes > 0 and row.status == "SUCCESS"
    assert row.target.endswith("year=2026/month=09/day=01")
    assert spark.read.parquet(row.target).count() == n


def test_register_table_reads_back_by_name(spark, sf001):
    row = ingest.register_table(spark, sf001).first()
    assert row.table_name == "fact_transactions" and row.partition_columns == ["region"]
    from millrace.jobs.curation import curated_fact

    assert row.row_count == curated_fact(spark, sf001).count() == spark.table("fact_transactions").count()


def test_approx_unique_customers_within_bounds(spark, sf001):
    from millrace.jobs.curation import curated_fact
    from millrace.operators.modeling import daily_aggregates

    exact = {
        (r.date, r.region, r.category): (r.unique_customers, r.transaction_count)
        for r in daily_aggregates(curated_fact(spark, sf001)).collect()
    }
    approx = ingest.approx_daily_unique_customers(spark, sf001).collect()
    assert len(approx) == len(exact)
    within5 = 0
    for r in approx:
        n, count = exact[(r.date, r.region, r.category)]
        assert r.transaction_count == count
        assert abs(r.approx_unique_customers - n) <= 0.15 * n
        within5 += abs(r.approx_unique_customers - n) <= 0.05 * n
    assert within5 >= 0.95 * len(approx)
