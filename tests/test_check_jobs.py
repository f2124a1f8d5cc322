"""Quality and reconciliation jobs agree with SQL statements of their results."""

import pytest

from millrace.jobs import checks as k
from millrace.jobs import reconciliation as r
from tests.support import assert_same, duck

CASES = [
    (k.check_not_null, k.EMAIL_NOT_NULL_CHECK_SQL),
    (k.check_unique, k.TRANSACTION_ID_UNIQUE_CHECK_SQL),
    (k.check_range, k.AMOUNT_RANGE_CHECK_SQL),
    (k.check_regex, k.EMAIL_PATTERN_CHECK_SQL),
    (k.check_referential, k.CUSTOMER_REFERENCE_CHECK_SQL),
    (k.check_custom, k.POSITIVE_QUANTITY_CHECK_SQL),
    (k.run_rules, k.TRANSACTION_SUITE_RESULTS_SQL),
    (k.validation_summary, k.TRANSACTION_SUITE_SUMMARY_SQL),
    (k.filter_invalid, k.FLAGGED_TRANSACTIONS_SQL),
    (k.quarantine_transactions, k.QUARANTINE_REASON_COUNTS_SQL),
    (k.validate_all_datasets, k.ALL_DATASET_SUMMARIES_SQL),
    (k.column_null_profile, k.TRANSACTION_NULL_PROFILE_SQL),
    (k.channel_value_profile, k.CHANNEL_PROFILE_SQL),
    (k.customer_contact_quality, k.CUSTOMER_CONTACT_QUALITY_SQL),
    (r.warehouse_batch_summary, r.WAREHOUSE_BATCHES_SQL),
    (r.reconcile_counts, r.LANDING_WAREHOUSE_COUNTS_SQL),
    (r.reconcile_sums, r.LANDING_WAREHOUSE_AMOUNT_SUMS_SQL),
    (r.reconcile, r.LANDING_WAREHOUSE_RECONCILIATION_SQL),
    (r.reconcile_checksum, r.LANDING_WAREHOUSE_CHECKSUMS_SQL),
    (r.reconcile_warehouse_load, r.FACT_WAREHOUSE_RECONCILIATION_SQL),
    (r.reconcile_by_day, r.FACT_WAREHOUSE_BY_DAY_SQL),
    (r.reconcile_landing_to_fact, r.LANDING_KEYS_TO_FACT_SQL),
    (r.reconcile_aggregates_to_fact, r.AGGREGATES_TO_FACT_SQL),
    (r.reconcile_dimension_coverage, r.DIMENSION_COVERAGE_SQL),
    (r.orphan_fact_keys, r.ORPHAN_FACT_KEYS_SQL),
    (r.warehouse_double_loads, r.WAREHOUSE_REPEATED_LOADS_SQL),
    (r.transaction_version_report, r.TRANSACTION_VERSIONS_SQL),
    (r.late_arrival_report, r.LATE_ARRIVALS_SQL),
    (r.dimension_key_fanout, r.DIMENSION_KEY_FANOUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), duck(tables), sql)
