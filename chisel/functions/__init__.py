"""Column expressions shared by the analyses; none of them runs Python per row."""

from chisel.functions.dates import in_period, parse_date, parse_timestamp, utc_date, utc_month, utc_year
from chisel.functions.geo import chord_cell, haversine_m, unit_vector
from chisel.functions.strings import format_result, join_names, range_label, split_fields, url_host, variation_pct
from chisel.functions.text import WHITESPACE, pieces, words

__all__ = [
    "WHITESPACE",
    "chord_cell",
    "format_result",
    "haversine_m",
    "in_period",
    "join_names",
    "parse_date",
    "parse_timestamp",
    "pieces",
    "range_label",
    "split_fields",
    "unit_vector",
    "url_host",
    "utc_date",
    "utc_month",
    "utc_year",
    "variation_pct",
    "words",
]
