"""Data-quality jobs over the landed tables: single checks, rule suites,
summaries, the publishing gate, row-level quarantine and null profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.jobs.context import RUN_TS, RUN_TS_SQL, table, work_folder
from millrace.operators import quality as q

# Contact e-mail shape used by the customer suites.
EMAIL_PATTERN = r"^[\w\.-]+@[\w\.-]+\.\w+$"
# Allowed sales channels, matched from the start of the value.
CHANNEL_PATTERN = r"(web|store|app|phone)$"
AMOUNT_MIN, AMOUNT_MAX = 0, 1000000

# The same e-mail shape for engines whose \w is ASCII-only.
EMAIL_PATTERN_UNICODE_CLASSES = r"^[\pL\pN_\.-]+@[\pL\pN_\.-]+\.[\pL\pN_]+$"


def _rate_sql(ok: str, total: str, empty: str = "1.0") -> str:
    return (
        f"CASE WHEN {total} = 0 THEN {empty} "
        f"ELSE CAST(((20000 * ({ok}) + ({total})) // (2 * ({total}))) AS DOUBLE) / 10000 END"
    )


def _check_sql(rule_name: str, failed: str, source: str, severity: str, details_suffix: str) -> str:
    return f"""
SELECT '{rule_name}' AS rule_name, f = 0 AS passed, f AS failed_count, n AS total_count,
       {_rate_sql('n - f', 'n')} AS pass_rate, '{severity}' AS severity,
       CAST(f AS VARCHAR) || '{details_suffix}' AS details, {RUN_TS_SQL} AS timestamp
FROM (SELECT CAST({failed} AS BIGINT) AS f, count(*) AS n FROM {source}) AS c
"""


EMAIL_NOT_NULL_CHECK_SQL = _check_sql(
    "not_null_email", "count(*) FILTER (WHERE email IS NULL)", "customer_snapshots", "ERROR",
    " null values found in ''email''",
)

TRANSACTION_ID_UNIQUE_CHECK_SQL = _check_sql(
    "unique_transaction_id", "count(*) - count(DISTINCT transaction_id)", "txn_landing", "ERROR",
    " duplicate values found in ''transaction_id''",
)

AMOUNT_RANGE_CHECK_SQL = _check_sql(
    "range_transaction_amount_0_1000000",
    "count(*) FILTER (WHERE transaction_amount < 0 OR transaction_amount > 1000000)",
    "txn_landing", "ERROR", " values outside [0, 1000000] in ''transaction_amount''",
)

EMAIL_PATTERN_CHECK_SQL = _check_sql(
    "regex_email",
    f"count(*) FILTER (WHERE email IS NULL OR NOT regexp_matches(email, '{EMAIL_PATTERN_UNICODE_CLASSES}'))",
    "customer_snapshots", "WARNING",
    f" values in ''email'' don''t match pattern ''{EMAIL_PATTERN}''",
)

CUSTOMER_REFERENCE_CHECK_SQL = _check_sql(
    "referential_customer_id",
    "count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN "
    "(SELECT customer_id FROM customer_snapshots WHERE customer_id IS NOT NULL))",
    "txn_landing", "ERROR", " values in ''customer_id'' not found in reference dataset",
)

POSITIVE_QUANTITY_CHECK_SQL = _check_sql(
    "positive_quantity", "count(*) FILTER (WHERE NOT coalesce(quantity > 0, false))", "txn_landing",
    "WARNING", " rows violate ''quantity > 0''",
)


def _rules_sql(rows: list[tuple[int, str, str, str, str, str]], source: str) -> str:
    """Suite results from (index, label, rule_name, failed expr, severity, details suffix)."""
    parts = []
    for idx, label, name, failed, severity, suffix in rows:
        parts.append(
            f"SELECT {idx} AS rule_index, '{label}' AS label, '{name}' AS rule_name, "
            f"CAST({failed} AS BIGINT) AS f, '{severity}' AS severity, '{suffix}' AS suffix FROM {source}"
        )
    union = " UNION ALL ".join(parts)
    return f"""
WITH r AS ({union}), n AS (SELECT count(*) AS n FROM {source})
SELECT rule_index, label, rule_name, f = 0 AS passed, f AS failed_count, n AS total_count,
       {_rate_sql('n - f', 'n')} AS pass_rate, severity, CAST(f AS VARCHAR) || suffix AS details,
       {RUN_TS_SQL} AS timestamp
FROM r, n
"""


TRANSACTION_SUITE_RESULTS_SQL = _rules_sql(
    [
        (1, "id_present", "not_null_transaction_id", "count(*) FILTER (WHERE transaction_id IS NULL)",
         "ERROR", " null values found in ''transaction_id''"),
        (2, "id_unique", "unique_transaction_id", "count(*) - count(DISTINCT transaction_id)",
         "ERROR", " duplicate values found in ''transaction_id''"),
        (3, "amount_range", "range_transaction_amount_0_1000000",
         "count(*) FILTER (WHERE transaction_amount < 0 OR transaction_amount > 1000000)",
         "ERROR", " values outside [0, 1000000] in ''transaction_amount''"),
        (4, "channel_code", "regex_channel",
         "count(*) FILTER (WHERE channel IS NULL OR NOT regexp_matches(channel, '^(?:(web|store|app|phone)$)'))",
         "ERROR", " values in ''channel'' don''t match pattern ''(web|store|app|phone)$''"),
        (5, "product_known", "referential_product_id",
         "count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN "
         "(SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL))",
         "ERROR", " values in ''product_id'' not found in reference dataset"),
        (6, "positive_quantity", "positive_quantity",
         "count(*) FILTER (WHERE NOT coalesce(quantity > 0, false))", "WARNING",
         " rows violate ''quantity > 0''"),
    ],
    "txn_landing",
)

TRANSACTION_SUITE_SUMMARY_SQL = f"""
WITH r AS ({TRANSACTION_SUITE_RESULTS_SQL})
SELECT 'txn_landing' AS dataset, {RUN_TS_SQL} AS timestamp, count(*) AS total_rules,
       count(*) FILTER (WHERE passed) AS passed, count(*) FILTER (WHERE NOT passed) AS failed,
       {_rate_sql('count(*) FILTER (WHERE passed)', 'count(*)')} AS pass_rate,
       count(*) FILTER (WHERE NOT passed AND severity = 'ERROR') AS critical_errors,
       list({{'rule_index': rule_index, 'label': label, 'rule_name': rule_name, 'passed': passed,
              'failed_count': failed_count, 'total_count': total_count, 'pass_rate': pass_rate,
              'severity': severity, 'details': details, 'timestamp': timestamp}}
            ORDER BY rule_index) AS results
FROM r
"""

_ROW_REASONS = """
list_filter([
  CASE WHEN transaction_id IS NULL THEN 'not_null_transaction_id' END,
  CASE WHEN transaction_amount < 0 OR transaction_amount > 1000000
       THEN 'range_transaction_amount_0_1000000' END,
  CASE WHEN channel IS NULL OR NOT regexp_matches(channel, '^(?:(web|store|app|phone)$)')
       THEN 'regex_channel' END,
  CASE WHEN NOT coalesce(quantity > 0, false) THEN 'positive_quantity' END], lambda x: x IS NOT NULL)
"""

FLAGGED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, product_id, transaction_amount, quantity, channel, memo,
       transaction_date, updated_at, year, month, day, len(reasons) = 0 AS valid, reasons
FROM (SELECT *, {_ROW_REASONS} AS reasons FROM txn_landing) AS t
"""

QUARANTINE_REASON_COUNTS_SQL = f"""
WITH f AS ({FLAGGED_TRANSACTIONS_SQL}),
reasons(reason) AS (VALUES ('not_null_transaction_id'), ('range_transaction_amount_0_1000000'),
                           ('regex_channel'), ('positive_quantity'))
SELECT r.reason, (SELECT count(*) FROM f WHERE list_contains(f.reasons, r.reason)) AS rows FROM reasons r
UNION ALL
SELECT 'valid', count(*) FROM f WHERE valid
"""

TRANSACTION_NULL_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE transaction_id IS NULL) AS c1, count(*) FILTER (WHERE customer_id IS NULL) AS c2,
  count(*) FILTER (WHERE product_id IS NULL) AS c3, count(*) FILTER (WHERE transaction_amount IS NULL) AS c4,
  count(*) FILTER (WHERE quantity IS NULL) AS c5, count(*) FILTER (WHERE channel IS NULL) AS c6,
  count(*) FILTER (WHERE memo IS NULL) AS c7, count(*) FILTER (WHERE transaction_date IS NULL) AS c8,
  count(*) FILTER (WHERE updated_at IS NULL) AS c9, count(*) FILTER (WHERE year IS NULL) AS c10,
  count(*) FILTER (WHERE month IS NULL) AS c11, count(*) FILTER (WHERE day IS NULL) AS c12
  FROM txn_landing)
SELECT i AS column_index, name AS column_name, c AS null_count, n AS total_count,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST(((20000 * c + n) // (2 * n)) AS DOUBLE) / 10000 END AS null_rate
FROM t, LATERAL (VALUES (1, 'transaction_id', c1), (2, 'customer_id', c2), (3, 'product_id', c3),
  (4, 'transaction_amount', c4), (5, 'quantity', c5), (6, 'channel', c6), (7, 'memo', c7),
  (8, 'transaction_date', c8), (9, 'updated_at', c9), (10, 'year', c10), (11, 'month', c11),
  (12, 'day', c12)) AS v(i, name, c)
"""


def _suite_sql(dataset: str, rules: list[tuple[str, str, str]]) -> str:
    """Summary of a suite from (rule_name, failed expr, severity), in suite order."""
    parts = [
        f"SELECT {i} AS idx, '{name}' AS rule_name, CAST({failed} AS BIGINT) AS f, '{sev}' AS severity "
        f"FROM {dataset}"
        for i, (name, failed, sev) in enumerate(rules, 1)
    ]
    union = " UNION ALL ".join(parts)
    return f"""
SELECT '{dataset}' AS dataset, count(*) AS total_rules, count(*) FILTER (WHERE f = 0) AS passed,
       count(*) FILTER (WHERE f <> 0) AS failed,
       {_rate_sql('count(*) FILTER (WHERE f = 0)', 'count(*)')} AS pass_rate,
       count(*) FILTER (WHERE f <> 0 AND severity = 'ERROR') AS critical_errors,
       coalesce(list(rule_name ORDER BY idx) FILTER (WHERE f <> 0), []) AS rule_names
FROM ({union}) AS r
"""


ALL_DATASET_SUMMARIES_SQL = " UNION ALL ".join(
    [
        _suite_sql("txn_landing", [
            ("not_null_transaction_id", "count(*) FILTER (WHERE transaction_id IS NULL)", "ERROR"),
            ("unique_transaction_id", "count(*) - count(DISTINCT transaction_id)", "ERROR"),
        ]),
        _suite_sql("customer_snapshots", [
            ("not_null_customer_id", "count(*) FILTER (WHERE customer_id IS NULL)", "ERROR"),
            ("regex_email", "count(*) FILTER (WHERE email IS NULL OR NOT regexp_matches(email, "
             f"'{EMAIL_PATTERN_UNICODE_CLASSES}'))", "WARNING"),
        ]),
        _suite_sql("product_catalog", [
            ("not_null_category", "count(*) FILTER (WHERE category IS NULL)", "ERROR"),
            ("range_unit_price_0_100000", "count(*) FILTER (WHERE unit_price < 0 OR unit_price > 100000)",
             "ERROR"),
        ]),
        _suite_sql("warehouse_facts", [
            ("unique_transaction_id", "count(*) - count(DISTINCT transaction_id)", "ERROR"),
            ("not_null_transaction_amount", "count(*) FILTER (WHERE transaction_amount IS NULL)", "ERROR"),
        ]),
    ]
)


def _txn(spark, tables_dir):
    return table(spark, tables_dir, "txn_landing")


def _customers(spark, tables_dir):
    return table(spark, tables_dir, "customer_snapshots")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing customer e-mails as a check result."""
    return q.check_not_null(_customers(spark, tables_dir), "email", RUN_TS)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate (or missing) transaction ids as a check result."""
    return q.check_unique(_txn(spark, tables_dir), "transaction_id", RUN_TS)


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction amounts outside 0 to 1,000,000 as a check result."""
    return q.check_range(_txn(spark, tables_dir), "transaction_amount", AMOUNT_MIN, AMOUNT_MAX, RUN_TS)


def check_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer e-mails not shaped like an address, as a warning check result."""
    return q.check_regex(_customers(spark, tables_dir), "email", EMAIL_PATTERN, RUN_TS)


def check_referential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose customer never landed, as a check result."""
    return q.check_referential(
        _txn(spark, tables_dir), "customer_id", _customers(spark, tables_dir), "customer_id", RUN_TS
    )


def check_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions without a positive quantity, as a warning check result."""
    return q.check_custom(_txn(spark, tables_dir), "positive_quantity", "quantity > 0", RUN_TS, "WARNING")


def transaction_rules(products: DataFrame) -> list[q.Rule]:
    """The landed-transaction rule suite (all six rule types)."""
    return [
        q.not_null("transaction_id", label="id_present"),
        q.unique("transaction_id", label="id_unique"),
        q.in_range("transaction_amount", AMOUNT_MIN, AMOUNT_MAX, label="amount_range"),
        q.matches("channel", CHANNEL_PATTERN, label="channel_code"),
        q.references("product_id", products, "product_id", label="product_known"),
        q.custom("positive_quantity", "quantity > 0", "WARNING", label="positive_quantity"),
    ]


def run_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction suite evaluated in one pass, one result row per rule."""
    rules = transaction_rules(table(spark, tables_dir, "product_catalog"))
    return q.run_rules(_txn(spark, tables_dir), rules, RUN_TS)


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of the transaction suite with the nested results."""
    return q.validation_summary(run_rules(spark, tables_dir), "txn_landing", RUN_TS)


def customer_gate_rules() -> list[q.Rule]:
    return [
        q.matches("email", EMAIL_PATTERN, "WARNING"),
        q.not_null("customer_id", "WARNING"),
        q.not_null("year", "ERROR"),
    ]


GATE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("critical_errors", T.LongType()),
        T.StructField("published", T.BooleanType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the customer landing only when its suite has no failed ERROR rule."""
    from millrace.plans.gate import gated_write

    target = work_folder(spark, "customer_snapshots_published")
    summary, rows = gated_write(_customers(spark, tables_dir), customer_gate_rules(), "customer_snapshots",
                                RUN_TS, target)
    return spark.createDataFrame([(summary["critical_errors"], True, rows)], GATE_REPORT_SCHEMA)


def row_rules() -> list[q.Rule]:
    """Row-level rules that decide whether a landed transaction is usable."""
    return [
        q.not_null("transaction_id"),
        q.in_range("transaction_amount", AMOUNT_MIN, AMOUNT_MAX),
        q.matches("channel", CHANNEL_PATTERN),
        q.custom("positive_quantity", "quantity > 0"),
    ]


def filter_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transactions flagged valid or rejected, with the rules they break."""
    return q.filter_invalid(_txn(spark, tables_dir), row_rules())


def quarantine_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid and quarantined transactions apart; count rows per reason."""
    from millrace.plans.gate import quarantine

    target = work_folder(spark, "transactions_quarantine")
    return quarantine(_txn(spark, tables_dir), row_rules(), RUN_TS, target)


def validate_all_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed dataset's suite, one summary row per dataset."""
    suites = [
        ("txn_landing", [q.not_null("transaction_id"), q.unique("transaction_id")]),
        ("customer_snapshots", [q.not_null("customer_id"), q.matches("email", EMAIL_PATTERN, "WARNING")]),
        ("product_catalog", [q.not_null("category"), q.in_range("unit_price", 0, 100000)]),
        ("warehouse_facts", [q.unique("transaction_id"), q.not_null("transaction_amount")]),
    ]
    out = None
    for name, rules in suites:
        summary = q.validation_summary(q.run_rules(table(spark, tables_dir, name), rules, RUN_TS), name, RUN_TS)
        failed_names = F.transform(
            F.filter(F.col("results"), lambda r: ~r["passed"]), lambda r: r["rule_name"]
        )
        part = summary.select(
            "dataset", "total_rules", "passed", "failed", "pass_rate", "critical_errors",
            failed_names.alias("rule_names"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the landed transactions, in one pass."""
    return q.null_profile(_txn(spark, tables_dir))


# A raw channel value normalized: spaces and tabs stripped from both ends, lower case.
CHANNEL_PROFILE_SQL = """
SELECT channel AS raw_value, count(*) AS rows,
       coalesce(regexp_matches(channel, '^(?:(web|store|app|phone)$)'), false) AS raw_valid,
       lower(regexp_replace(channel, '^[ \\t]+|[ \\t]+$', '', 'g')) AS normalized_value
FROM txn_landing
GROUP BY channel
"""


CHANNEL_SPELLINGS_SQL = r"""
SELECT channel AS raw_channel,
       CASE WHEN lower(trim(channel, ' ' || chr(9))) IN ('web', 'store', 'app', 'phone')
            THEN lower(trim(channel, ' ' || chr(9))) END AS channel,
       count(*) AS rows
FROM txn_landing GROUP BY ALL
"""


def normalize_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales channel that each raw spelling stands for (NULL if none), with
    its rows. Case and surrounding spaces and tabs do not matter."""
    name = F.lower(F.regexp_replace("channel", r"\A[ \t]+|[ \t]+\z", ""))
    counts = _txn(spark, tables_dir).groupBy("channel").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        F.col("channel").alias("raw_channel"),
        F.when(name.isin("web", "store", "app", "phone"), name).alias("channel"),
        "rows",
    )


def channel_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw sales-channel spelling: rows, whether it passes the channel
    rule as landed, and its normalized form (padding stripped, lower case)."""
    from millrace.operators.profiling import value_profile

    raw = F.col("raw_value")
    valid = raw.rlike(q.anchored(CHANNEL_PATTERN))
    normalized = F.lower(F.regexp_replace(raw, r"^[ \t]+|[ \t]+$", ""))
    return value_profile(_txn(spark, tables_dir), "channel", valid, normalized)


CUSTOMER_CONTACT_QUALITY_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST, updated_at DESC NULLS LAST,
               customer_name DESC NULLS LAST, email DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM customer_snapshots WHERE customer_id IS NOT NULL) AS v
  WHERE rn = 1)
SELECT region, count(*) AS customers,
       count(*) FILTER (WHERE email IS NULL) AS missing_email,
       count(*) FILTER (WHERE email IS NOT NULL
                        AND NOT regexp_matches(email, '{EMAIL_PATTERN_UNICODE_CLASSES}')) AS malformed_email,
       count(*) FILTER (WHERE email <> lower(email)) AS upper_case_email,
       {_rate_sql("count(*) FILTER (WHERE email IS NOT NULL AND regexp_matches(email, '"
                  + EMAIL_PATTERN_UNICODE_CLASSES + "'))", "count(*)", "0.0")} AS reachable_share
FROM latest
GROUP BY region
"""


def customer_contact_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region of the current customer dimension: customers, missing,
    malformed and upper-case e-mails, and the share reachable by e-mail."""
    from millrace.functions.columns import half_up_ratio
    from millrace.plans.curate import latest_customers

    latest = latest_customers(_customers(spark, tables_dir).where(F.col("customer_id").isNotNull()))
    email = F.col("email")
    shaped = F.coalesce(email.rlike(q.anchored(EMAIL_PATTERN)), F.lit(False))
    counts = latest.groupBy("region").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(email.isNull()).alias("missing_email"),
        F.count_if(email.isNotNull() & ~shaped).alias("malformed_email"),
        F.count_if(email != F.lower(email)).alias("upper_case_email"),
        F.count_if(shaped).alias("__reachable"),
    )
    return counts.select(
        "region",
        *[F.col(c).cast("long").alias(c) for c in ("customers", "missing_email", "malformed_email", "upper_case_email")],
        half_up_ratio(F.col("__reachable"), F.col("customers"), empty=0.0).alias("reachable_share"),
    )
