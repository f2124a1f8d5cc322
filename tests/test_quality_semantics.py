"""Check and reconciliation semantics on small tables built here."""

import datetime as dt
import math

import pytest

from millrace.operators import quality as q
from millrace.operators import reconcile as rec

T0 = dt.datetime(2026, 9, 1, 6, 0, tzinfo=dt.timezone.utc)
EMAIL = r"^[\w\.-]+@[\w\.-]+\.\w+$"


@pytest.fixture(scope="module")
def sample(spark):
    # Made-up people and addresses for the test.
    return spark.createDataFrame(
        [
            (1, "Alice", 100.0, "alice@example.com"),
            (2, "Bob", 250.5, "bob@example.com"),
            (3, "Charlie", 50.0, "charlie@example.com"),
            (4, "David", 999.9, "david@example.com"),
            (5, "Eve", 300.0, "eve@example.com"),
        ],
        "id BIGINT, name STRING, amount DOUBLE, email STRING",
    )


@pytest.fixture(scope="module")
def with_nulls(spark):
    return spark.createDataFrame(
        [(1, "Alice", 100.0), (2, None, 250.5), (None, "Charlie", 50.0), (4, "David", None), (5, "Eve", 300.0)],
        "id BIGINT, name STRING, amount DOUBLE",
    )


@pytest.fixture(scope="module")
def with_duplicates(spark):
    return spark.createDataFrame(
        [(1, "Alice", 100.0), (1, "Alice", 100.0), (2, "Bob", 250.5), (3, "Charlie", 50.0), (3, "Charlie", 50.0)],
        "id BIGINT, name STRING, amount DOUBLE",
    )


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_not_null_passes_on_sample(sample):
    r = one(q.check_not_null(sample, "id", T0))
    assert r.passed and r.failed_count == 0 and r.total_count == 5 and r.pass_rate == 1.0
    assert r.rule_name == "not_null_id" and r.details == "0 null values found in 'id'"


def test_not_null_counts_missing(with_nulls):
    r = one(q.check_not_null(with_nulls, "id", T0))
    assert not r.passed and r.failed_count == 1 and r.pass_rate == 0.8


def test_nan_counts_as_missing_but_empty_text_does_not(spark):
    df = spark.createDataFrame([(1.0, ""), (float("nan"), " "), (None, None)], "x DOUBLE, s STRING")
    assert one(q.check_not_null(df, "x", T0)).failed_count == 2
    assert one(q.check_not_null(df, "s", T0)).failed_count == 1


def test_unique_counts_every_repeat_and_every_missing(with_duplicates, sample, spark):
    assert one(q.check_unique(sample, "id", T0)).passed
    r = one(q.check_unique(with_duplicates, "id", T0))
    assert r.failed_count == 2 and r.pass_rate == 0.6
    lone_null = spark.createDataFrame([(1,), (None,)], "id BIGINT")
    assert one(q.check_unique(lone_null, "id", T0)).failed_count == 1
    nan = spark.createDataFrame([(1.0,), (float("nan"),), (float("nan"),)], "id DOUBLE")
    assert one(q.check_unique(nan, "id", T0)).failed_count == 2


def test_range_is_inclusive_and_missing_passes(sample, spark):
    assert one(q.check_range(sample, "amount", 0, 1000, T0)).passed
    r = one(q.check_range(sample, "amount", 0, 100, T0))
    assert r.failed_count == 3 and r.pass_rate == 0.4
    assert r.rule_name == "range_amount_0_100" and r.details == "3 values outside [0, 100] in 'amount'"
    edge = spark.createDataFrame([(0.0,), (100.0,), (None,), (float("nan"),), (100.01,)], "v DOUBLE")
    assert one(q.check_range(edge, "v", 0, 100, T0)).failed_count == 1


def test_regex_anchors_at_start_and_null_fails(sample, spark):
    assert one(q.check_regex(sample, "email", EMAIL, T0)).passed
    # Made-up addresses for the test.
    df = spark.createDataFrame(
        [("ok@mail.com",), ("x y@mail.com",), ("ok@mail.com\n",), ("ok@mail.com\n\n",), (None,), ("münz@mail.de",)],
        "email STRING",
    )
    r = one(q.check_regex(df, "email", EMAIL, T0))
    assert r.failed_count == 3 and r.severity == "WARNING"
    assert r.details == "3 values in 'email' don't match pattern '" + EMAIL + "'"


def test_referential_counts_rows_and_ignores_null_parents(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (9,)], "k BIGINT")
    parent = spark.createDataFrame([(1,), (2,), (None,)], "k BIGINT")
    r = one(q.check_referential(child, "k", parent, "k", T0))
    assert r.failed_count == 2 and r.rule_name == "referential_k"


def test_custom_predicate_fails_on_false_and_unknown(spark):
    df = spark.createDataFrame([(1,), (0,), (None,), (-1,)], "quantity INT")
    r = one(q.check_custom(df, "positive_quantity", "quantity > 0", T0, "WARNING"))
    assert r.failed_count == 3 and r.rule_name == "positive_quantity" and r.severity == "WARNING"


def test_rates_round_half_up(spark):
    df = spark.createDataFrame([(i if i else None,) for i in range(32)], "id BIGINT")
    # 31 of 32 present: 0.96875 rounds half-up to 0.9688.
    assert one(q.check_not_null(df, "id", T0)).pass_rate == 0.9688
    empty = spark.createDataFrame([], "id BIGINT")
    r = one(q.check_not_null(empty, "id", T0))
    assert r.pass_rate == 1.0 and r.passed and r.total_count == 0


def test_suite_runs_all_rule_types_in_order(sample, spark):
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id BIGINT")
    rules = [
        q.not_null("id"), q.unique("id"), q.in_range("amount", 0, 9999), q.matches("email", EMAIL),
        q.references("id", parent, "id", "WARNING"), q.custom("small", "amount < 500", "WARNING", label="s"),
    ]
    rows = q.run_rules(sample, rules, T0).orderBy("rule_index").collect()
    assert [r.rule_index for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r.failed_count for r in rows] == [0, 0, 0, 0, 2, 1]
    assert rows[3].severity == "ERROR" and rows[5].label == "s"
    summary = one(q.validation_summary(q.run_rules(sample, rules, T0), "sample", T0))
    assert (summary.total_rules, summary.passed, summary.failed, summary.critical_errors) == (6, 4, 2, 0)
    assert summary.pass_rate == 0.6667 and [r.rule_index for r in summary.results] == [1, 2, 3, 4, 5, 6]


def test_summary_of_two_passing_rules(sample):
    summary = one(q.validation_summary(q.run_rules(sample, [q.not_null("id"), q.unique("id")], T0), "s", T0))
    assert summary.passed == 2 and summary.failed == 0


def test_unknown_rule_type_or_severity_raises():
    with pytest.raises(ValueError):
        q.Rule("bogus", "id")
    with pytest.raises(ValueError):
        q.Rule("not_null", "id", severity="INFO")


def test_empty_suite_and_empty_summary(sample):
    assert q.run_rules(sample, [], T0).count() == 0
    summary = one(q.validation_summary(q.run_rules(sample, [], T0), "none", T0))
    assert summary.total_rules == 0 and summary.pass_rate == 1.0 and summary.results == []


def test_gate_blocks_on_error_and_publishes_on_warning(sample, tmp_path):
    from millrace.plans.gate import gated_write

    target = str(tmp_path / "gated")
    summary, rows = gated_write(sample, [q.in_range("amount", 0, 100, "WARNING")], "s", T0, target)
    assert rows == 5 and summary["critical_errors"] == 0
    with pytest.raises(q.QualityGateError) as blocked:
        gated_write(sample.limit(2), [q.in_range("amount", 0, 100, "ERROR")], "s", T0, target)
    assert blocked.value.summary["critical_errors"] == 1
    assert sample.sparkSession.read.parquet(target).count() == 5


def test_filter_invalid_keeps_every_row_with_reasons(spark):
    df = spark.createDataFrame([(1, "web"), (None, "web"), (2, "fax"), (None, None)], "id BIGINT, ch STRING")
    flagged = q.filter_invalid(df, [q.not_null("id"), q.matches("ch", "(web|app)$")])
    rows = {(r.id, r.ch): (r.valid, r.reasons) for r in flagged.collect()}
    assert rows[(1, "web")] == (True, [])
    assert rows[(None, "web")] == (False, ["not_null_id"])
    assert rows[(2, "fax")] == (False, ["regex_ch"])
    assert rows[(None, None)] == (False, ["not_null_id", "regex_ch"])


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None)], "x DOUBLE, s STRING")
    rows = q.null_profile(df).orderBy("column_index").collect()
    assert [(r.column_name, r.null_count, r.null_rate) for r in rows] == [("x", 1, 0.5), ("s", 1, 0.5)]


def test_reconciliation_of_copies_and_subsets(sample):
    counts = one(rec.reconcile_counts(sample, sample))
    assert counts.match and counts.difference == 0
    part = one(rec.reconcile_counts(sample, sample.limit(3)))
    assert not part.match and part.difference == 2
    sums = one(rec.reconcile_sums(sample, sample, "amount"))
    assert sums.match and math.isclose(sums.source_sum, 1700.4) and sums.difference_pct == 0.0
    full = rec.reconcile(sample, sample, ["amount", "id"], T0).collect()
    assert {r.overall_status for r in full} == {"PASS"} and len(full) == 3


def test_sum_tolerance_uses_absolute_source(spark):
    def pair(s, t):
        a = spark.createDataFrame([(s,)], "v DECIMAL(18,2)")
        b = spark.createDataFrame([(t,)], "v DECIMAL(18,2)")
        return one(rec.reconcile_sums(a, b, "v"))

    from decimal import Decimal as D

    zero = pair(D("0"), D("0"))
    assert zero.match and zero.difference_pct == 0.0
    only_source_zero = pair(D("0"), D("5"))
    assert not only_source_zero.match and only_source_zero.difference_pct is None
    negative = pair(D("-1000"), D("-1000.50"))
    assert negative.match and negative.difference_pct == 0.05
    exactly_tenth_percent = pair(D("1000"), D("1001"))
    assert not exactly_tenth_percent.match and exactly_tenth_percent.difference_pct == 0.1


def test_all_null_column_sums_to_zero(spark):
    df = spark.createDataFrame([(None,), (None,)], "v DOUBLE")
    r = one(rec.reconcile_sums(df, df, "v"))
    assert r.source_sum == 0.0 and r.match


def test_checksum_sees_null_positions_repeats_and_ignores_order(spark):
    a = spark.createDataFrame([("a", None), (None, "a")], "x STRING, y STRING")
    b = spark.createDataFrame([("a", None), ("a", None)], "x STRING, y STRING")
    assert not one(rec.reconcile_checksum(a, b, ["x", "y"])).match
    rows = [(i, f"v{i % 7}") for i in range(200)]
    c = spark.createDataFrame(rows, "x INT, y STRING")
    d = spark.createDataFrame(list(reversed(rows)), "x INT, y STRING").repartition(5)
    assert one(rec.reconcile_checksum(c, d, ["x", "y"])).match
    assert not one(rec.reconcile_checksum(c, d.unionByName(d.limit(1)), ["x", "y"])).match


def test_quarantine_writes_each_row_once_with_counts(spark, tmp_path):
    from millrace.plans.gate import quarantine, quarantined_rows, valid_rows

    df = spark.createDataFrame([(1, "web"), (None, "web"), (2, "fax"), (None, None), (3, "app")], "id BIGINT, ch STRING")
    rules = [q.not_null("id"), q.matches("ch", "(web|app)$")]
    target = str(tmp_path / "q")
    counts = {r.reason: r.rows for r in quarantine(df, rules, T0, target).collect()}
    assert counts == {"not_null_id": 2, "regex_ch": 2, "valid": 2}
    assert sorted(r.id for r in valid_rows(spark, target).collect()) == [1, 3]
    rejected = quarantined_rows(spark, target).collect()
    assert len(rejected) == 3 and all(r.reasons for r in rejected)
