"""Column types of text records that come without a schema.

Each text is tested against every type at once, and the answers are a set of
bits. The types that fit many texts are the bits that all of them share, so the
result does not depend on the order of records, files or partitions, and one
value that does not fit widens its whole column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import col

# From the narrowest type to the widest, each with the shape of its texts.
SHAPES = {
    "BIGINT": r"\A[+-]?[0-9]+\z",
    "DOUBLE": r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "BOOLEAN": r"\A(true|True|TRUE|false|False|FALSE)\z",
    "DATE": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "STRING": None,
}


def fitting_types(text: Column) -> Column:
    """One bit per type of ``SHAPES`` that the text fits without the spaces
    around it; NULL for NULL. Whole numbers must be in range, dates must exist."""
    value = F.trim(text)
    fits = [
        F.lit(True) if shape is None
        else value.rlike(shape) & value.try_cast(name).isNotNull() if name in ("BIGINT", "DATE")
        else value.rlike(shape)
        for name, shape in SHAPES.items()
    ]
    bits = sum((F.when(fit, 1 << i).otherwise(0) for i, fit in enumerate(fits)), F.lit(0))
    return F.when(text.isNotNull(), bits)


def narrowest_type(bits: Column) -> Column:
    """Name of the first type among ``bits``; NULL stays NULL."""
    return F.coalesce(*(F.when(bits.bitwiseAND(1 << i) != 0, F.lit(name)) for i, name in enumerate(SHAPES)))


def types_per_group(records: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """One row per value of ``group``: for each column, the types that all its texts fit, as bits."""
    return records.groupBy(col(group)).agg(*(F.bit_and(fitting_types(col(c))).alias(c) for c in columns))


def common_types(groups: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Type of each column over all groups of :func:`types_per_group`; None where every text is NULL."""
    row = groups.agg(*(narrowest_type(F.bit_and(col(c))).alias(c) for c in columns)).first()
    return row.asDict()


def cast_inferred(records: DataFrame, types: Mapping[str, str | None]) -> DataFrame:
    """Cast text columns to inferred types. Text columns, and those without any value, stay as they are."""
    return records.withColumns(
        {c: F.trim(col(c)).cast(name) for c, name in types.items() if name not in (None, "STRING")}
    )
