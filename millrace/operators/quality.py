"""Data-quality rules, their evaluation as one distributed aggregation, suite
summaries and the publishing gate.

A rule yields Spark ``Column`` expressions. A suite of rules over one table is
evaluated in a single scan: each row-level rule becomes a ``count_if``, each
uniqueness rule an exact distinct count, and each referential rule a count per
key, joined to the distinct parent keys. Only
the result rows (one per rule) ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import col, fresh_name, half_up_ratio, missing, present

SEVERITIES = ("ERROR", "WARNING")
RULE_TYPES = ("not_null", "unique", "range", "regex", "referential", "custom")

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("rule_name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("failed_count", T.LongType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("pass_rate", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    """One data-quality rule.

    ``rule_type`` is one of :data:`RULE_TYPES`. Range rules take ``min`` and
    ``max`` params, regex rules ``pattern``, referential rules ``ref`` (a
    DataFrame) and ``ref_column``, custom rules ``predicate`` (a SQL string or
    a Column) and ``name``. ``label`` is a free name carried beside the
    generated ``rule_name``.
    """

    rule_type: str
    column: str | None = None
    params: Mapping[str, object] = field(default_factory=dict)
    severity: str = "ERROR"
    label: str | None = None

    def __post_init__(self) -> None:
        if self.rule_type not in RULE_TYPES:
            raise ValueError(f"unknown rule type {self.rule_type!r}")
        if self.severity not in SEVERITIES:
            raise ValueError(f"unknown severity {self.severity!r}")

    @property
    def rule_name(self) -> str:
        p = self.params
        if self.rule_type == "range":
            return f"range_{self.column}_{p['min']}_{p['max']}"
        if self.rule_type == "custom":
            return str(p["name"])
        return f"{self.rule_type}_{self.column}"

    def details_suffix(self) -> str:
        """Text following the failed count in the result's ``details``."""
        c, p = self.column, self.params
        return {
            "not_null": f" null values found in '{c}'",
            "unique": f" duplicate values found in '{c}'",
            "range": f" values outside [{p.get('min')}, {p.get('max')}] in '{c}'",
            "regex": f" values in '{c}' don't match pattern '{p.get('pattern')}'",
            "referential": f" values in '{c}' not found in reference dataset",
            "custom": f" rows violate '{p.get('predicate')}'",
        }[self.rule_type]


def not_null(column: str, severity: str = "ERROR", label: str | None = None) -> Rule:
    return Rule("not_null", column, {}, severity, label)


def unique(column: str, severity: str = "ERROR", label: str | None = None) -> Rule:
    return Rule("unique", column, {}, severity, label)


def in_range(column: str, min_val, max_val, severity: str = "ERROR", label: str | None = None) -> Rule:
    return Rule("range", column, {"min": min_val, "max": max_val}, severity, label)


def matches(column: str, pattern: str, severity: str = "ERROR", label: str | None = None) -> Rule:
    return Rule("regex", column, {"pattern": pattern}, severity, label)


def references(
    column: str, ref: DataFrame, ref_column: str, severity: str = "ERROR", label: str | None = None
) -> Rule:
    return Rule("referential", column, {"ref": ref, "ref_column": ref_column}, severity, label)


def custom(name: str, predicate: str | Column, severity: str = "ERROR", label: str | None = None) -> Rule:
    return Rule("custom", None, {"name": name, "predicate": predicate}, severity, label)


def unicode_words(pattern: str) -> str:
    """Spell ``\\w`` out as letters, digits and underscore of any script; Java's own
    Unicode class also takes combining marks and connecting punctuation."""
    out, in_class = [], False
    for part in re.findall(r"\\.|.", pattern, re.DOTALL):
        if part == "\\w":
            part = r"\p{L}\p{N}_" if in_class else r"[\p{L}\p{N}_]"
        elif part == "[" and not in_class:
            in_class = True
        elif part == "]":
            in_class = False
        out.append(part)
    return "".join(out)


def anchored(pattern: str) -> str:
    """Match from the first character only, with Unicode ``\\w`` and a ``$``
    that also matches before one final ``\\n`` (and no other line break)."""
    return f"(?Ud)\\A(?:{unicode_words(pattern)})"


def _predicate(p: str | Column) -> Column:
    return F.expr(p) if isinstance(p, str) else p


def failing_row(df: DataFrame, rule: Rule) -> Column:
    """Row-level failure predicate of a not_null, range, regex or custom rule.

    Never NULL: unknown outcomes are decided as each rule defines.
    """
    c = rule.column
    if rule.rule_type == "not_null":
        return missing(df, c)
    if rule.rule_type == "range":
        v = present(df, c)
        lo, hi = rule.params["min"], rule.params["max"]
        return F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))
    if rule.rule_type == "regex":
        text = col(c).cast("string")
        return missing(df, c) | ~F.coalesce(text.rlike(anchored(str(rule.params["pattern"]))), F.lit(False))
    if rule.rule_type == "custom":
        return ~F.coalesce(_predicate(rule.params["predicate"]), F.lit(False))
    raise ValueError(f"{rule.rule_type} is not a row-level rule")


def _timestamp(run_ts: dt.datetime) -> Column:
    return F.lit(run_ts).cast("timestamp")


def _failed_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row: the rows of ``df`` and how many of them fail each rule, in one pass.

    For uniqueness and referential rules, rows are counted per key first, so a
    key that most rows share is one row in what follows.
    """
    keys = {i: f"__key_{i}" for i, r in enumerate(rules) if r.rule_type in ("unique", "referential")}
    parents = {i: key for i, key in keys.items() if rules[i].rule_type == "referential"}
    flags = [i for i in range(len(rules)) if i not in keys]
    failed = {i: f"__failed_{i}" for i in range(len(rules))}
    rows = df.select(
        *[(col(rules[i].column) if i in parents else present(df, rules[i].column)).alias(key) for i, key in keys.items()],
        *[failing_row(df, rules[i]).alias(failed[i]) for i in flags],
    )
    counts = [F.count(F.lit(1)).alias("__total"), *[F.count_if(failed[i]).alias(failed[i]) for i in flags]]
    if not keys:
        return rows.agg(*counts)
    # Every set holds all rows, grouped by one of the keys.
    one_set = [F.grouping(key) == 0 for key in keys.values()]
    key_set = F.coalesce(*[F.when(own, i) for own, i in zip(one_set, keys)]).alias("__set")
    grouped = rows.groupingSets([[F.col(key)] for key in keys.values()], *keys.values()).agg(key_set, *counts)
    # Distinct values are counted before the joins, which then see referential keys only.
    grouped = grouped.groupBy("__set", *parents.values()).agg(
        *[F.sum(c).alias(c) for c in ("__total", *[failed[i] for i in flags])],
        *[F.count(key).alias(key) for i, key in keys.items() if i not in parents],
    )
    for i, key in parents.items():
        known = rules[i].params["ref"].select(col(str(rules[i].params["ref_column"])).alias(f"__parent_{i}")).distinct()
        grouped = grouped.join(known, F.col(key) == F.col(f"__parent_{i}"), "left")

    def total(column: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0))

    first = F.col("__set") == next(iter(keys))
    results = [total("__total", first).alias("__total"), *[total(failed[i], first).alias(failed[i]) for i in flags]]
    for i, key in keys.items():
        if i in parents:
            orphans = (F.col("__set") == i) & F.col(f"__parent_{i}").isNull()
            results.append(total("__total", orphans).alias(failed[i]))
        else:
            results.append((total("__total", first) - total(key, F.col("__set") == i)).alias(failed[i]))
    return grouped.agg(*results)


def run_rules(df: DataFrame, rules: Sequence[Rule], run_ts: dt.datetime) -> DataFrame:
    """Evaluate rules in order over one table, one result row per rule.

    Columns: ``rule_index`` (from 1), ``label``, then the check result columns.
    Every rule type runs; the result depends on nothing but the inputs.
    """
    schema = T.StructType(
        [T.StructField("rule_index", T.IntegerType()), T.StructField("label", T.StringType())]
        + RESULT_SCHEMA.fields
    )
    if not rules:
        return df.sparkSession.createDataFrame([], schema)
    counts = _failed_counts(df, rules)
    ts = _timestamp(run_ts)
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("rule_index"),
            F.lit(rule.label).cast("string").alias("label"),
            F.lit(rule.rule_name).alias("rule_name"),
            F.col(f"__failed_{i}").alias("failed_count"),
            F.lit(rule.severity).alias("severity"),
            F.lit(rule.details_suffix()).alias("suffix"),
        )
        for i, rule in enumerate(rules)
    ]
    exploded = counts.select(F.col("__total").alias("total_count"), F.inline(F.array(*rows)))
    return exploded.select(
        "rule_index",
        "label",
        "rule_name",
        (F.col("failed_count") == 0).alias("passed"),
        "failed_count",
        "total_count",
        half_up_ratio(F.col("total_count") - F.col("failed_count"), F.col("total_count")).alias("pass_rate"),
        "severity",
        F.concat(F.col("failed_count").cast("string"), F.col("suffix")).alias("details"),
        ts.alias("timestamp"),
    )


def run_check(df: DataFrame, rule: Rule, run_ts: dt.datetime) -> DataFrame:
    """One rule as a single check result row (no index or label)."""
    return run_rules(df, [rule], run_ts).select(*RESULT_SCHEMA.fieldNames())


def check_not_null(df, column, run_ts, severity="ERROR"):
    return run_check(df, not_null(column, severity), run_ts)


def check_unique(df, column, run_ts, severity="ERROR"):
    return run_check(df, unique(column, severity), run_ts)


def check_range(df, column, min_val, max_val, run_ts, severity="ERROR"):
    return run_check(df, in_range(column, min_val, max_val, severity), run_ts)


def check_regex(df, column, pattern, run_ts, severity="WARNING"):
    """Direct regex checks default to WARNING; as a suite rule regex defaults to ERROR."""
    return run_check(df, matches(column, pattern, severity), run_ts)


def check_referential(df, column, ref, ref_column, run_ts, severity="ERROR"):
    return run_check(df, references(column, ref, ref_column, severity), run_ts)


def check_custom(df, name, predicate, run_ts, severity="ERROR"):
    return run_check(df, custom(name, predicate, severity), run_ts)


def validation_summary(results: DataFrame, dataset: str, run_ts: dt.datetime) -> DataFrame:
    """One row summarizing suite results (from :func:`run_rules`).

    ``pass_rate`` is the share of passed rules (1.0 with no rules) and
    ``critical_errors`` counts failed ERROR rules. ``results`` nests the rows
    ordered by ``rule_index``; it holds one element per rule, so its size is
    bounded by the suite, not by the data.
    """
    total = F.count(F.lit(1))
    passed = F.count_if(F.col("passed"))
    nested = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in results.columns])))
    agg = results.agg(
        total.alias("total_rules"),
        passed.alias("passed"),
        F.count_if(~F.col("passed") & (F.col("severity") == "ERROR")).alias("critical_errors"),
        nested.alias("results"),
    )
    return agg.select(
        F.lit(dataset).alias("dataset"),
        _timestamp(run_ts).alias("timestamp"),
        F.col("total_rules").cast("long").alias("total_rules"),
        F.col("passed").cast("long").alias("passed"),
        (F.col("total_rules") - F.col("passed")).cast("long").alias("failed"),
        half_up_ratio(F.col("passed"), F.col("total_rules")).alias("pass_rate"),
        F.col("critical_errors").cast("long").alias("critical_errors"),
        F.coalesce(F.col("results"), F.array().cast(agg.schema["results"].dataType)).alias("results"),
    )


class QualityGateError(RuntimeError):
    """Raised when a suite has failed ERROR rules; carries the summary row."""

    def __init__(self, summary: dict):
        self.summary = summary
        super().__init__(
            f"quality gate blocked {summary.get('dataset')!r}: "
            f"{summary.get('critical_errors')} critical error(s)"
        )


def quality_gate(
    df: DataFrame,
    rules: Sequence[Rule],
    dataset: str,
    run_ts: dt.datetime,
    publish: Callable[[DataFrame], object],
) -> dict:
    """Publish ``df`` only when no ERROR rule of the suite fails.

    The suite is evaluated first (one aggregation); only its summary row is
    collected. When ``critical_errors`` is 0 ``publish(df)`` runs and its
    return value is kept under ``published_result``; otherwise nothing is
    written and :class:`QualityGateError` is raised with the summary.
    Failed WARNING rules never block.
    """
    summary_row = validation_summary(run_rules(df, rules, run_ts), dataset, run_ts).first()
    summary = summary_row.asDict(recursive=True)
    if summary["critical_errors"]:
        raise QualityGateError(summary)
    summary["published_result"] = publish(df)
    return summary


def filter_invalid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Flag every row with the names of the row rules it breaks.

    Adds ``valid`` and ``reasons`` (rule names in rule order, empty when
    none); rows are neither dropped nor reordered, so valid plus rejected
    rows always equal the input. Use :func:`split_valid` for two tables.
    """
    reasons = F.filter(
        F.array(*[F.when(failing_row(df, r), F.lit(r.rule_name)) for r in rules]),
        lambda x: x.isNotNull(),
    )
    return df.withColumn("reasons", reasons).select(
        *[col(c) for c in df.columns],
        (F.size("reasons") == 0).alias("valid"),
        F.col("reasons"),
    )


def split_valid(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and rejected rows of a :func:`filter_invalid` result."""
    return flagged.where(F.col("valid")), flagged.where(~F.col("valid"))


def null_profile(df: DataFrame) -> DataFrame:
    """Missing-value profile of every column, computed in one pass.

    One row per column in table order: ``column_index`` (from 1),
    ``column_name``, ``null_count``, ``total_count`` and ``null_rate``
    (half-up to four places, 0.0 on an empty table).
    """
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(missing(df, n)).alias(f"__null_{i}") for i, n in enumerate(names)],
    )
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("column_index"),
            F.lit(n).alias("column_name"),
            F.col(f"__null_{i}").cast("long").alias("null_count"),
        )
        for i, n in enumerate(names)
    ]
    return counts.select(F.col("__total").alias("total_count"), F.inline(F.array(*rows))).select(
        "column_index",
        "column_name",
        "null_count",
        F.col("total_count").cast("long").alias("total_count"),
        half_up_ratio(F.col("null_count"), F.col("total_count"), empty=0.0).alias("null_rate"),
    )
