"""Column helpers shared by every operator.

Column names may contain dots (flattened JSON) or other special characters, so
every operator refers to columns through :func:`col` which back-quotes them.
Missing values follow one rule across the library: a value is missing when it
is NULL, or NaN in a floating-point column; an empty string is present.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)


def col(name: str) -> Column:
    """Reference a top-level column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _FLOATING)


def missing(df: DataFrame, name: str) -> Column:
    """True when the value is NULL, or NaN for floating columns."""
    c = col(name)
    if is_floating(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    """The value, with NaN of floating columns mapped to NULL."""
    c = col(name)
    if is_floating(df, name):
        return F.when(~F.isnan(c), c)
    return c


def half_up_ratio(numerator: Column, denominator: Column, empty: float = 1.0) -> Column:
    """numerator / denominator rounded half-up to four places, exactly.

    Works on integer counts: floor((20000 * n + d) / (2 * d)) / 10000, with the
    floor taken in integer arithmetic so it agrees with any SQL engine; the
    result is ``empty`` when the denominator is 0.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    scaled = F.lit(20000) * n + d
    twice = F.lit(2) * d
    quotient = F.round((scaled - F.pmod(scaled, twice)) / twice)
    return F.when(d == 0, F.lit(empty)).otherwise(quotient / F.lit(10000.0)).cast("double")


def string_columns(df: DataFrame) -> list[str]:
    """Names of the top-level string columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that does not clash with any column of ``df``."""
    taken = set(df.columns)
    name = f"__{stem}"
    i = 0
    while name in taken:
        i += 1
        name = f"__{stem}_{i}"
    return name


def descending_nulls_lowest(names: Iterable[str]) -> list[Column]:
    """Sort keys for 'greatest first' with NULL below every value."""
    return [col(n).desc_nulls_last() for n in names]


def landing_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The landing day as a DATE, from integer partition columns."""
    return F.make_date(col(year), col(month), col(day))


def sale_date(name: str = "transaction_date") -> Column:
    """Calendar day of a timestamp column."""
    return F.to_date(col(name))
