"""Values survive parsing, warehouse writes and comparisons exactly. All rows are made up for the test."""

import csv
import io
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from millrace.operators import quality, reconcile


def test_sides_of_different_types_are_summed_exactly(spark):
    whole = spark.createDataFrame([(1,), (1,)], "v INT")
    exact = spark.createDataFrame([(Decimal("1.40"),), (Decimal("1.40"),)], "v DECIMAL(18,2)")
    row = reconcile.reconcile_sums(whole, exact, "v").first()
    assert (row.source_sum, row.target_sum, row.match) == (2.0, 2.8, False)
    finer = exact.select(exact.v.cast("decimal(38,4)").alias("v"))
    assert reconcile.reconcile_sums(exact, finer, "v", tolerance=1e-12).first().match
    assert "match" in reconcile.reconcile_checksum(exact, finer, ["v"]).columns
    assert reconcile.reconcile_checksum(exact, finer, ["v"]).first().match


def test_word_characters_are_letters_digits_and_underscore(spark):
    names = spark.createDataFrame([("jos\u00e9@x.org",), ("jose\u0301@x.org",), ("a\u203fb@x.org",)], "email STRING")
    kept = names.where(names.email.rlike(quality.anchored(r"^[\w\.-]+@[\w\.-]+\.\w+$"))).collect()
    assert [r.email for r in kept] == ["jos\u00e9@x.org"]
