"""Shape a source extract to an existing target table's schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MissingColumnError(ValueError):
    """The source lacks a column the target needs."""


def align_to_target(df: DataFrame, target: StructType, exclude: Sequence[str] = ()) -> DataFrame:
    """The target's columns, by name and in its order, each cast to the target's type.

    Names match exactly, ignoring case.  Source columns the target lacks are
    dropped; a target column missing from the source is an error.  Columns in
    ``exclude`` (the target's partition columns) are left out.  Casts run under
    the session's ANSI rules, so a value that does not fit fails instead of
    turning into NULL.
    """
    by_lower: dict[str, str] = {}
    for c in df.columns:
        if c.lower() in by_lower:
            raise ValueError(f"source has two columns named {c!r} ignoring case")
        by_lower[c.lower()] = c
    skip = {c.lower() for c in exclude}
    cols = []
    for f in target.fields:
        if f.name.lower() in skip:
            continue
        src = by_lower.get(f.name.lower())
        if src is None:
            raise MissingColumnError(f"source has no column {f.name!r} required by the target")
        cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    return df.select(*cols)
