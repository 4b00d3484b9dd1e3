"""Calendar parts of instants and local date-times, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant (``timestamp``) column."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column | str) -> Column:
    """The UTC year of an instant column."""
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    """The UTC month (1-12) of an instant column."""
    return F.month(utc_date(ts))


def in_period(col: Column | str, start: dt.date, end: dt.date, kind: str) -> Column:
    """``start <= col < end`` with literals of the column's own type.

    ``kind`` is ``date``, ``timestamp`` (an instant, bounds at UTC midnight) or
    ``timestamp_ntz``.  Comparing like with like keeps the predicate pushable
    into the Parquet scan, which a ``year(col) = y`` test is not.
    """
    c = F.col(col) if isinstance(col, str) else col
    if kind == "date":
        lo, hi = F.lit(start), F.lit(end)
    elif kind == "timestamp":
        utc = dt.timezone.utc
        lo = F.lit(dt.datetime(start.year, start.month, start.day, tzinfo=utc))
        hi = F.lit(dt.datetime(end.year, end.month, end.day, tzinfo=utc))
    elif kind == "timestamp_ntz":
        lo = F.lit(start.isoformat()).cast("timestamp_ntz")
        hi = F.lit(end.isoformat()).cast("timestamp_ntz")
    else:
        raise ValueError(f"unknown column kind {kind!r}")
    return (c >= lo) & (c < hi)


def year_bounds(first: int, last: int | None = None) -> tuple[dt.date, dt.date]:
    """First day of ``first`` and first day after ``last`` (default ``first``)."""
    return dt.date(first, 1, 1), dt.date((last or first) + 1, 1, 1)


def parse_timestamp(text: Column | str, fmt: str) -> Column:
    """A timestamp parsed from text such as ``2020/09/17_10:30`` with ``yyyy/MM/dd_HH:mm``; NULL if it does not parse."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(col, F.lit(fmt))


def parse_date(text: Column | str, fmt: str) -> Column:
    """A date parsed from text such as ``20200716`` with ``yyyyMMdd``; NULL if it does not parse."""
    return F.to_date(parse_timestamp(text, fmt))
