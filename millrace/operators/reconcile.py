"""Source-to-target reconciliation: row counts, column sums, checksums and
per-key or per-day comparisons.

Source-to-target comparisons measure each side in one aggregation and
combine the sides by ``union`` plus ``groupBy`` on the comparison key, so
the two tables are never joined: a side is a handful of partial aggregates
by the time it reaches the shuffle. Coverage reports join the fact to the
distinct dimension keys only. Sums are exact: integers are summed as
DECIMAL(38,0), decimals widen, and floating columns skip NaN.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import col, half_up_ratio, present, sale_date

DEFAULT_TOLERANCE = 0.001
_SIDE = "__side"


def exact_sum(df: DataFrame, name: str) -> Column:
    """Sum of present values, exact for integer and decimal columns."""
    dtype = df.schema[name].dataType
    v = present(df, name)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        v = v.cast(T.DecimalType(38, 0))
    return F.sum(v)


def _scale(df: DataFrame, name: str) -> int | None:
    """Decimal scale of a column's exact sum, None for floating columns."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DecimalType):
        return dtype.scale
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return None
    return 0


def sums_match(s: Column, t: Column, tolerance: float) -> Column:
    """Relative difference strictly below ``tolerance``, or both sums 0.

    Compared exactly and without division, with the tolerance as a fraction
    num/den: |s - t| x den < |s| x num, both sides at the sums' own scale
    (mixing decimal scales in one comparison can lose the smaller side).
    A zero source matches only a zero target.
    """
    frac = Fraction(str(tolerance))
    lhs = F.abs(s - t) * F.lit(frac.denominator)
    rhs = F.abs(s) * F.lit(frac.numerator)
    return F.when(s == 0, t == 0).otherwise(lhs < rhs)


def difference_pct(s: Column, t: Column, scale: int | None) -> Column:
    """|s - t| / |s| x 100 rounded half-up to four places; 0 when both are 0,
    NULL when only the source is 0. Exact for decimal and integer sums."""
    if scale is None:
        pct = F.round(F.abs(s - t) / F.abs(s) * 100, 4)
    else:
        unit = F.lit(10**scale).cast(T.DecimalType(38, 0))
        a = (F.abs(s - t) * unit).cast(T.DecimalType(38, 0))
        b = (F.abs(s) * unit).cast(T.DecimalType(38, 0))
        num = a * F.lit(2_000_000) + b
        den = b * F.lit(2)
        pct = (num - F.pmod(num, den)) / den / F.lit(10000)
    return F.when((s == 0) & (t == 0), F.lit(0.0)).when(s == 0, F.lit(None)).otherwise(pct).cast("double")


def _side_measures(df: DataFrame, side: str, columns: Sequence[str], scales: Sequence[int | None]) -> DataFrame:
    sums = [exact_sum(df, c).cast(_sum_type(s)).alias(f"__sum_{i}") for i, (c, s) in enumerate(zip(columns, scales))]
    return df.agg(F.count(F.lit(1)).alias("__count"), *sums).withColumn(_SIDE, F.lit(side))


def _common_scale(source: DataFrame, target: DataFrame, name: str) -> int | None:
    """The wider scale of both sides' sums, None if either is floating."""
    scales = (_scale(source, name), _scale(target, name))
    return None if None in scales else max(scales)


def _sum_type(scale: int | None) -> T.DataType:
    return T.DoubleType() if scale is None else T.DecimalType(38, scale)


def _pick(side: str, name: str) -> Column:
    return F.max(F.when(F.col(_SIDE) == side, F.col(name)))


def _paired(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with both sides' counts and exact sums (no join between sides).
    Each side is summed in its own type; the sums then take the wider scale."""
    scales = [_common_scale(source, target, c) for c in columns]
    both = _side_measures(source, "s", columns, scales).unionByName(_side_measures(target, "t", columns, scales))
    picks = [_pick("s", "__count").alias("source_count"), _pick("t", "__count").alias("target_count")]
    for i, _ in enumerate(columns):
        picks += [
            F.coalesce(_pick("s", f"__sum_{i}"), F.lit(0)).alias(f"s_{i}"),
            F.coalesce(_pick("t", f"__sum_{i}"), F.lit(0)).alias(f"t_{i}"),
        ]
    return both.agg(*picks)


_REPORT_FIELDS = [
    ("check", T.StringType()),
    ("source_count", T.LongType()),
    ("target_count", T.LongType()),
    ("difference", T.LongType()),
    ("source_sum", T.DoubleType()),
    ("target_sum", T.DoubleType()),
    ("difference_pct", T.DoubleType()),
    ("match", T.BooleanType()),
]


def reconcile(
    source: DataFrame,
    target: DataFrame,
    columns: Sequence[str],
    run_ts: dt.datetime | None = None,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Record count plus column sums, with an overall PASS or FAIL.

    Rows: ``record_count`` then ``aggregate_sum_<c>`` per column, numbered by
    ``check_index``; columns not applying to a row are NULL. Each side is
    scanned once.
    """
    pair = _paired(source, target, columns)
    null = {name: F.lit(None).cast(t) for name, t in _REPORT_FIELDS}
    count_match = F.col("source_count") == F.col("target_count")
    sum_matches = [
        sums_match(F.col(f"s_{i}"), F.col(f"t_{i}"), tolerance) for i, _ in enumerate(columns)
    ]
    all_match = count_match
    for m in sum_matches:
        all_match = all_match & m
    verdict = F.when(all_match, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("overall_status")
    rows = [
        F.struct(
            F.lit(1).alias("check_index"),
            F.lit("record_count").alias("check"),
            F.col("source_count").cast("long").alias("source_count"),
            F.col("target_count").cast("long").alias("target_count"),
            F.abs(F.col("source_count") - F.col("target_count")).cast("long").alias("difference"),
            null["source_sum"].alias("source_sum"),
            null["target_sum"].alias("target_sum"),
            null["difference_pct"].alias("difference_pct"),
            count_match.alias("match"),
            verdict,
        )
    ]
    for i, c in enumerate(columns):
        s, t = F.col(f"s_{i}"), F.col(f"t_{i}")
        rows.append(
            F.struct(
                F.lit(i + 2).alias("check_index"),
                F.lit(f"aggregate_sum_{c}").alias("check"),
                null["source_count"].alias("source_count"),
                null["target_count"].alias("target_count"),
                null["difference"].alias("difference"),
                s.cast("double").alias("source_sum"),
                t.cast("double").alias("target_sum"),
                difference_pct(s, t, _common_scale(source, target, c)).alias("difference_pct"),
                sum_matches[i].alias("match"),
                verdict,
            )
        )
    out = pair.select(F.inline(F.array(*rows)))
    if run_ts is not None:
        out = out.withColumn("timestamp", F.lit(run_ts).cast("timestamp"))
    return out.withColumn("check_index", F.col("check_index").cast("int"))


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row counts of both sides, whether they are equal and their difference."""
    return reconcile(source, target, []).select("check", "source_count", "target_count", "match", "difference")


def reconcile_sums(
    source: DataFrame, target: DataFrame, column: str, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Exact sums of one column on both sides, compared within a relative tolerance."""
    return (
        reconcile(source, target, [column], tolerance=tolerance)
        .where(F.col("check_index") == 2)
        .select("check", "source_sum", "target_sum", "difference_pct", "match")
    )


def reconcile_by_day(
    source: DataFrame,
    target: DataFrame,
    amount: str = "transaction_amount",
    date_column: str = "transaction_date",
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Per calendar day present on either side: counts and exact amount sums."""
    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(sale_date(date_column).alias("date")).agg(
            F.count(F.lit(1)).alias("__count"),
            exact_sum(df, amount).cast(T.DecimalType(38, 2)).alias("__sum"),
        ).withColumn(_SIDE, F.lit(tag))

    both = side(source, "s").unionByName(side(target, "t"))
    per_day = both.groupBy("date").agg(
        F.coalesce(_pick("s", "__count"), F.lit(0)).cast("long").alias("source_count"),
        F.coalesce(_pick("t", "__count"), F.lit(0)).cast("long").alias("target_count"),
        F.coalesce(_pick("s", "__sum"), F.lit(0)).cast(T.DecimalType(38, 2)).alias("source_sum"),
        F.coalesce(_pick("t", "__sum"), F.lit(0)).cast(T.DecimalType(38, 2)).alias("target_sum"),
    )
    return per_day.withColumn(
        "match",
        (F.col("source_count") == F.col("target_count"))
        & sums_match(F.col("source_sum"), F.col("target_sum"), tolerance),
    )


def row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """A 60-bit hash of the projected row as DECIMAL(38,0).

    Each value is encoded with a NULL marker and a length prefix before the
    MD5, so NULL differs from every value and values cannot shift between
    columns. Timestamps use a fixed microsecond text form.
    """
    parts = []
    for c in columns:
        dtype = df.schema[c].dataType
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            text = F.date_format(col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            text = col(c).cast("string")
        parts.append(
            F.when(col(c).isNull(), F.lit("N;")).otherwise(
                F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text, F.lit(";"))
            )
        )
    digest = F.md5(F.concat(*parts)) if parts else F.md5(F.lit(""))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast(T.DecimalType(38, 0))


def checksum(df: DataFrame, columns: Sequence[str]) -> Column:
    """Order-independent checksum: the sum of row hashes (repeats add up)."""
    return F.coalesce(F.sum(row_hash(df, columns)), F.lit(0)).cast(T.DecimalType(38, 0))


def reconcile_checksum(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare the multisets of projected rows by checksum, one scan per side.

    Row order and partitioning never change a checksum; a changed, missing or
    repeated row changes it except with probability about 2^-60. Numbers whose
    types differ between the sides are compared at the wider scale.
    """
    for c in columns:
        if source.schema[c].dataType != target.schema[c].dataType and isinstance(source.schema[c].dataType, T.NumericType):
            common = _sum_type(_common_scale(source, target, c))
            source, target = (df.withColumn(c, col(c).cast(common)) for df in (source, target))

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("__rows"), checksum(df, columns).alias("__sum")).withColumn(
            _SIDE, F.lit(tag)
        )

    both = side(source, "s").unionByName(side(target, "t"))
    out = both.agg(
        _pick("s", "__rows").cast("long").alias("source_rows"),
        _pick("t", "__rows").cast("long").alias("target_rows"),
        _pick("s", "__sum").alias("source_checksum"),
        _pick("t", "__sum").alias("target_checksum"),
    )
    return out.withColumn("match", F.col("source_checksum") == F.col("target_checksum"))


def key_coverage(
    landing: DataFrame, fact: DataFrame, key: str = "transaction_id"
) -> DataFrame:
    """Whether a fact holds exactly one row per distinct landing key (NULL one key).

    ``missing_keys`` counts landing keys without a fact row; ``extra_rows``
    counts fact rows whose key never landed plus every repeat of a key.
    Both sides are reduced to one row per key before they meet in a
    ``groupBy``, which treats NULL as one key.
    """
    keys = landing.groupBy(col(key).alias("__key")).agg(F.lit(1).alias("__landed"), F.lit(0).alias("__n"))
    facts = fact.groupBy(col(key).alias("__key")).agg(F.lit(0).alias("__landed"), F.count(F.lit(1)).alias("__n"))
    per_key = keys.unionByName(facts).groupBy("__key").agg(
        F.max("__landed").alias("landed"), F.sum("__n").alias("n")
    )
    out = per_key.agg(
        F.count_if(F.col("landed") == 1).cast("long").alias("landing_keys"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("fact_rows"),
        F.count_if((F.col("landed") == 1) & (F.col("n") == 0)).cast("long").alias("missing_keys"),
        F.coalesce(
            F.sum(F.when(F.col("landed") == 1, F.greatest(F.col("n") - 1, F.lit(0))).otherwise(F.col("n"))),
            F.lit(0),
        ).cast("long").alias("extra_rows"),
    )
    return out.withColumn("match", (F.col("missing_keys") == 0) & (F.col("extra_rows") == 0))


def aggregates_to_fact(fact: DataFrame, aggregate: DataFrame) -> DataFrame:
    """Per date: revenue and counts of the fact against its daily aggregate, exactly."""
    f = fact.groupBy(sale_date().alias("date")).agg(
        F.sum("total_revenue").cast(T.DecimalType(38, 2)).alias("__rev"),
        F.count("transaction_id").cast("long").alias("__cnt"),
    ).withColumn(_SIDE, F.lit("f"))
    a = aggregate.groupBy(col("date")).agg(
        F.sum("daily_revenue").cast(T.DecimalType(38, 2)).alias("__rev"),
        F.sum("transaction_count").cast("long").alias("__cnt"),
    ).withColumn(_SIDE, F.lit("a"))
    per_day = f.unionByName(a).groupBy("date").agg(
        _pick("f", "__rev").alias("fact_revenue"),
        _pick("a", "__rev").alias("agg_revenue"),
        F.coalesce(_pick("f", "__cnt"), F.lit(0)).cast("long").alias("fact_count"),
        F.coalesce(_pick("a", "__cnt"), F.lit(0)).cast("long").alias("agg_count"),
    )
    zero = F.lit(0).cast(T.DecimalType(38, 2))
    return per_day.withColumn(
        "match",
        (F.coalesce("fact_revenue", zero) == F.coalesce("agg_revenue", zero))
        & (F.col("fact_count") == F.col("agg_count")),
    )


def _dimension_keys(dim: DataFrame, key: str) -> DataFrame:
    return dim.select(col(key).alias("__dim_key")).where(F.col("__dim_key").isNotNull()).distinct()


def _flag_unmatched(fact: DataFrame, key: str, dim: DataFrame) -> DataFrame:
    keys = _dimension_keys(dim, key).withColumn("__found", F.lit(True))
    return fact.join(keys, col(key) == F.col("__dim_key"), "left").drop("__dim_key")


def dimension_coverage(fact: DataFrame, dimensions: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per key kind: fact rows, NULL keys, keys with no dimension row, coverage."""
    parts = []
    for key, dim in dimensions:
        flagged = _flag_unmatched(fact, key, dim)
        parts.append(
            flagged.agg(
                F.count(F.lit(1)).alias("fact_rows"),
                F.count_if(col(key).isNull()).alias("null_keys"),
                F.count_if(col(key).isNotNull() & F.col("__found").isNull()).alias("unmatched"),
            ).select(F.lit(key).alias("key_kind"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    covered = F.col("fact_rows") - F.col("null_keys") - F.col("unmatched")
    return out.select(
        "key_kind",
        F.col("fact_rows").cast("long").alias("fact_rows"),
        F.col("null_keys").cast("long").alias("null_keys"),
        F.col("unmatched").cast("long").alias("unmatched"),
        half_up_ratio(covered, F.col("fact_rows")).alias("coverage"),
    )


def orphan_keys(fact: DataFrame, dimensions: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Fact keys (NULL included) with no dimension row, with rows and revenue affected."""
    parts = []
    for key, dim in dimensions:
        orphans = fact.join(_dimension_keys(dim, key), col(key) == F.col("__dim_key"), "left_anti")
        parts.append(
            orphans.groupBy(col(key).alias("key_value")).agg(
                F.count(F.lit(1)).cast("long").alias("fact_rows"),
                F.sum("total_revenue").cast(T.DecimalType(38, 2)).alias("revenue"),
            ).select(F.lit(key).alias("key_kind"), "key_value", "fact_rows", "revenue")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_loads(loads: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Keys appended more than once, with their batches and whether amounts differ.

    The batch list holds the distinct batches of one key, which is bounded
    by the number of loads, not by the data.
    """
    amount = col("transaction_amount")
    return (
        loads.groupBy(col(key).alias(key))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_set("load_batch_id")).alias("batches"),
            F.count_distinct(amount).alias("__amounts"),
            F.count(amount).alias("__present"),
        )
        .where(F.col("copies") >= 2)
        .select(
            col(key),
            F.col("copies").cast("long").alias("copies"),
            "batches",
            ((F.col("__amounts") > 1) | ((F.col("__present") > 0) & (F.col("__present") < F.col("copies")))).alias(
                "amounts_differ"
            ),
        )
    )
