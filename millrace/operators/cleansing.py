"""Row-preserving cleansing steps: trimming, audit stamps, exact duplicates,
defaults, typed casts and rule-based splitting of valid and rejected rows.

All functions are lazy DataFrame -> DataFrame transforms usable with
``df.transform``; none of them starts a Spark job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import col, present, string_columns


def trim_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from string columns.

    Tabs and line breaks are kept, so ``'web\\t'`` stays as it is. By default
    every top-level string column is trimmed.
    """
    names = list(columns) if columns is not None else string_columns(df)
    if not names:
        return df
    return df.withColumns({n: F.trim(col(n)) for n in names})


def audit_timestamp(run_ts: dt.datetime) -> Column:
    """One literal run time, so every row and output of a run carries the same value."""
    return F.lit(run_ts).cast("timestamp")


def add_audit_columns(
    df: DataFrame,
    run_ts: dt.datetime,
    env: str = "dev",
    ts_column: str = "_ingestion_ts",
    env_column: str | None = "_source_env",
) -> DataFrame:
    """Stamp rows with the run time and, optionally, the source environment."""
    cols = {ts_column: audit_timestamp(run_ts)}
    if env_column is not None:
        cols[env_column] = F.lit(env).cast("string")
    return df.withColumns(cols)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row per distinct row over all columns; NULL equals NULL.

    The distinct is a hash aggregate with a map-side partial step, so even a
    group of copies holding a large share of the table is collapsed per input
    partition before the shuffle.
    """
    return df.dropDuplicates()


def cleanse(df: DataFrame, run_ts: dt.datetime, env: str = "dev") -> DataFrame:
    """Trim string columns, drop exact duplicates, then add audit columns.

    Trimming first lets rows that differ only in space padding collapse.
    """
    return (
        df.transform(trim_strings)
        .transform(drop_exact_duplicates)
        .transform(add_audit_columns, run_ts, env)
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace missing values of the given columns by defaults, keeping types.

    Only NULL (and NaN in floating columns) is replaced; '' and blank text stay.
    """
    out = {}
    for name, value in defaults.items():
        dtype = df.schema[name].dataType
        out[name] = F.coalesce(present(df, name), F.lit(value).cast(dtype))
    return df.withColumns(out)


# Text that a CSV field must look like before it is cast, so that casts never
# guess: an optionally signed integer, a plain decimal with '.' and at most 16
# integer digits, and an ISO calendar date.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]{1,16}(\.[0-9]*)?|\.[0-9]+)$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_bigint(text: Column) -> Column:
    """Signed decimal digits within the BIGINT range, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """A plain decimal number rounded half-up to ``scale`` places, else NULL."""
    t = F.trim(text)
    wide = t.try_cast(T.DecimalType(38, 20))
    return F.when(t.rlike(DECIMAL_TEXT), wide.try_cast(T.DecimalType(precision, scale)))


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written YYYY-MM-DD, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(ISO_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def cast_text(text: Column, dtype: T.DataType) -> Column:
    """Cast one text column to ``dtype``; a value that does not parse gives NULL."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.LongType):
        return parse_bigint(text)
    if isinstance(dtype, T.DecimalType):
        return parse_decimal(text, dtype.precision, dtype.scale)
    if isinstance(dtype, T.DateType):
        return parse_iso_date(text)
    return F.trim(text).try_cast(dtype)


def cast_to_schema(df: DataFrame, schema: T.StructType | Mapping[str, T.DataType]) -> DataFrame:
    """Cast text columns to target types; values that do not parse become NULL.

    Surrounding spaces are ignored. BIGINT, DECIMAL and DATE use strict text
    shapes; other types fall back to ``try_cast``. Columns absent from the
    schema are left as they are, and the job never fails on a bad value.
    """
    targets = (
        {f.name: f.dataType for f in schema.fields}
        if isinstance(schema, T.StructType)
        else dict(schema)
    )
    out = {n: cast_text(col(n), d) for n, d in targets.items() if not isinstance(d, T.StringType)}
    return df.withColumns(out)
