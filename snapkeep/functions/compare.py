"""Typed, null-safe comparison of tracked columns.

A version changes when any tracked column differs.  Comparison is column by
column (never by concatenated text, which can confuse ``('a_b', 'c')`` with
``('a', 'b_c')``).  For text columns NULL and ``''`` are the same value by
default, because source systems flip between the two without a business change;
for every other type NULL equals only NULL.  The result is never NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def same_value(left: Column, right: Column, data_type: DataType, blank_equals_null: bool = True) -> Column:
    if blank_equals_null and isinstance(data_type, StringType):
        return F.coalesce(left, F.lit("")) == F.coalesce(right, F.lit(""))
    return left.eqNullSafe(right)


def same_tracked(left: Column, right: Column, tracked: Sequence[str], types: dict[str, DataType],
                 blank_equals_null: bool = True) -> Column:
    """True when the struct columns ``left`` and ``right`` agree on every tracked field."""
    cond = F.lit(True)
    for name in tracked:
        cond = cond & same_value(left[name], right[name], types[name], blank_equals_null)
    return cond


def blank_text(c: Column) -> Column:
    """Text with NULL shown as ''; used where a report prints a tracked text value."""
    return F.coalesce(c, F.lit(""))
