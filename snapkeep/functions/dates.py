"""Date and instant expressions used by the loads and the history fold.

Everything here is a Spark ``Column`` expression, so it runs inside whole-stage
codegen and never round-trips through Python.  Timestamps are
``timestamp_ntz`` (local wall-clock time without a zone), which keeps results
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business dates are written as eight digits, year first.
BUSINESS_DATE_PATTERN = r"^[0-9]{8}$"
# Stored history bounds: 'yyyy-MM-dd HH:mm:ss' with an optional fraction of up to 6 digits.
BOUND_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# The scheduler's execution date: the first 19 characters must read 'yyyy-MM-ddTHH:mm:ss'.
EXECUTION_HEAD_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Hours added to the execution date to get the business date.
DEFAULT_OFFSET_HOURS = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_day(date_text: Column | str) -> Column:
    """``yyyyMMdd`` text as a ``date``; NULL for anything that is not a real calendar day."""
    t = _col(date_text)
    iso = F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))
    return F.when(t.rlike(BUSINESS_DATE_PATTERN), iso.try_cast("date"))


def opening_instant(date_text: Column | str) -> Column:
    """The instant a version opened by business date D starts: D+1 00:00:00.0."""
    return F.date_add(business_day(date_text), 1).cast("timestamp_ntz")


def closing_instant(date_text: Column | str) -> Column:
    """The instant a version closed by business date D ends: D 23:59:59.9, 100 ms before midnight."""
    return opening_instant(date_text) - F.expr("INTERVAL '0.1' SECOND")


def validate_business_date(date: str) -> str:
    """Check a business date given as a Python string before it is used in a plan or a partition clause."""
    import datetime as _dt
    import re

    if not isinstance(date, str) or not re.fullmatch(r"[0-9]{8}", date):
        raise ValueError(f"business date must be yyyyMMdd text, got {date!r}")
    _dt.datetime.strptime(date, "%Y%m%d")
    return date


def parse_bound_text(text: Column | str) -> Column:
    """Legacy history bound text to ``timestamp_ntz``; NULL when NULL or not in the stored form."""
    t = _col(text)
    return F.when(t.rlike(BOUND_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def business_date_from_execution(execution_date: Column | str,
                                 offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Business date (``yyyyMMdd``) of a scheduler execution date.

    The first 19 characters are read as ``yyyy-MM-ddTHH:mm:ss``; fractions and any
    zone suffix after them are ignored on purpose (the scheduler's clock is taken
    as UTC and shifted by ``offset_hours``).  Text whose head does not parse gives NULL.
    """
    head = F.substring(_col(execution_date), 1, 19)
    local = F.regexp_replace(head, "T", " ").try_cast("timestamp_ntz")
    shifted = local + F.make_dt_interval(hours=F.lit(offset_hours))
    return F.when(head.rlike(EXECUTION_HEAD_PATTERN), F.date_format(shifted, "yyyyMMdd"))
