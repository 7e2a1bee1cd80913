"""Column expressions shared by the audit operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from parcel_audit import schemas

# Separator of every delimited list the audit prints: space, vertical bar, space.
LIST_SEPARATOR = " | "


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(col(c))


def clean(c: str | Column) -> Column:
    """Code cleaning: trim U+0020 at both ends, then upper-case. NULL stays NULL."""
    return F.upper(F.trim(col(c)))


def normalize_tracking_id(c: str | Column) -> Column:
    """Remove every U+0020 anywhere in the key, then upper-case.

    Tabs, no-break spaces and every other character are kept, so ' kw 12 ' and
    'KW12' agree but a key holding a tab does not.
    """
    return F.upper(F.replace(col(c), F.lit(" "), F.lit("")))


def dec(value: str | Decimal, dtype: DataType | None = None) -> Column:
    """An exact decimal literal (never a float)."""
    lit = F.lit(Decimal(str(value)))
    return lit.cast(dtype) if dtype is not None else lit


def round2(c: Column, dtype: DataType = schemas.AMOUNT) -> Column:
    """Round half away from zero to 2 decimals and fix the output type."""
    return F.round(c, 2).cast(dtype)


def zero_if_null(c: str | Column, dtype: DataType = schemas.AMOUNT) -> Column:
    return F.coalesce(col(c).cast(dtype), dec("0", dtype))


def false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def text(c: str | Column) -> Column:
    """Text of a value for evidence sentences; decimals keep their stored scale."""
    return col(c).cast("string")


def joined_sorted(values: Column) -> Column:
    """Distinct non-NULL values of an array in ascending binary order, joined by the separator.

    NULL when there is no value, as a string aggregate over no rows would give.
    """
    distinct = F.array_sort(F.array_distinct(F.array_compact(values)))
    return F.when(F.size(distinct) > 0, F.array_join(distinct, LIST_SEPARATOR))
