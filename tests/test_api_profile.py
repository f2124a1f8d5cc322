"""The profile of API fields against a plain walk over parsed JSON."""

import datetime as dt
import json

import pytest

from millrace.jobs import ingest
from millrace.jobs.context import table

TYPES = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def walk(value, path=""):
    children = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else [(f"{path}[]", v) for v in value]
    for name, child in children:
        yield name, TYPES[type(child)]
        if isinstance(child, (dict, list)):
            yield from walk(child, name)


def plain(rows):
    found = {}
    for r in rows:
        if not 200 <= r.status_code <= 299 or r.body is None:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        records = body if isinstance(body, list) else body["data"] if isinstance(body, dict) and isinstance(body.get("data"), list) else [body]
        for record in records:
            for key in set(walk(record)) if isinstance(record, dict) else ():
                found.setdefault(key, []).append(r.requested_at)
    return sorted((*k, len(v), min(v), max(v)) for k, v in found.items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_of_landed_responses(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = sorted(map(tuple, ingest.api_field_profile(spark, tables).collect()))
    assert got == plain(table(spark, tables, "api_payloads").collect()) and got
