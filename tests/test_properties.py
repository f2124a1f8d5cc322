"""Properties that must hold for any input, checked on generated rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.operators import cleansing, quality as q
from millrace.operators import reconcile as rec

T0 = dt.datetime(2026, 9, 1, 6, 0, tzinfo=dt.timezone.utc)

rows = st.lists(
    st.tuples(
        st.integers(-3, 3) | st.none(),
        st.decimals(min_value=-50, max_value=50, places=2, allow_nan=False) | st.none(),
        st.sampled_from(["web", " web", "app\t", "FAX", ""]) | st.none(),
    ),
    max_size=30,
)
SCHEMA = "k BIGINT, amount DECIMAL(18,2), channel STRING"


@settings(max_examples=6, deadline=None)
@given(rows)
def test_table_reconciles_with_a_shuffled_copy(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    copy = spark.createDataFrame(list(reversed(data)), SCHEMA).repartition(4)
    checks = rec.reconcile(df, copy, ["amount", "k"]).collect()
    assert {r.overall_status for r in checks} == {"PASS"}
    assert rec.reconcile_checksum(df, copy, ["k", "amount", "channel"]).first().match


@settings(max_examples=6, deadline=None)
@given(rows)
def test_valid_plus_rejected_equals_input(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    flagged = q.filter_invalid(df, [q.not_null("k"), q.in_range("amount", 0, 40), q.matches("channel", "(web|app)$")])
    valid, rejected = q.split_valid(flagged)
    back = valid.unionByName(rejected).select("k", "amount", "channel")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert all((len(r.reasons) == 0) == r.valid for r in flagged.collect())


@settings(max_examples=6, deadline=None)
@given(rows)
def test_exact_duplicate_removal_is_idempotent(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    once = cleansing.drop_exact_duplicates(df)
    twice = cleansing.drop_exact_duplicates(once)
    assert once.count() == len(set(data)) == twice.count()


fields = st.text(alphabet=['a', 'b', ' ', ',', '"', '\n', '\t', 'N', 'A', 'é'], max_size=6) | st.sampled_from(
    ["NA", "null", "", "None", "x,y"]
)
csv_rows = st.lists(st.tuples(fields, fields, fields), min_size=0, max_size=6)
