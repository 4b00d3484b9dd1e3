"""String-building and arithmetic expressions used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_label(value: Column, width: int = 10) -> Column:
    """Label of the band of ``width`` holding ``value``: 23 gives ``[20-29]``."""
    lower = F.floor(value / F.lit(width)).cast("bigint") * width
    return F.format_string("[%d-%d]", lower, lower + (width - 1))


def join_names(*parts: Column) -> Column:
    """Parts joined by ``_``; a NULL part is skipped with its separator."""
    return F.concat_ws("_", *parts)


def format_result(template: str, *cols: Column) -> Column:
    """Report text from a ``printf``-style template, such as ``max=%.1f_min=%.1f``."""
    return F.format_string(template, *cols)


def variation_pct(hi: Column, lo: Column) -> Column:
    """``(hi - lo) / hi * 100``; NULL when ``hi`` is zero."""
    return F.try_divide(hi - lo, hi) * F.lit(100.0)


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL: after ``://``, up to ``/``, ``?``, ``#`` or ``:``.

    A URL without ``://`` has no host (NULL).
    """
    return F.when(
        F.instr(url, "://") > 0, F.lower(F.regexp_extract(url, "://([^/?#:]*)", 1))
    )


def split_fields(line: Column, schema: str, sep: str = ",") -> Column:
    """Positional fields of a delimited line as a struct typed by ``schema``; bad fields become NULL."""
    return F.from_csv(line, schema, {"sep": sep, "mode": "PERMISSIVE"})
