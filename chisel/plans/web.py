"""Page and address searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chisel.functions import url_host


def url_grep(pages: DataFrame, needle: str) -> DataFrame:
    """Pages whose url contains ``needle``, both lower-cased."""
    return pages.where(F.lower("url").contains(needle.lower())).select("page_id", "url")


def matching_hosts(pages: DataFrame, needle: str) -> DataFrame:
    """Distinct hosts of the pages matched by ``url_grep``."""
    return url_grep(pages, needle).select(url_host(F.col("url")).alias("host")).where(F.col("host").isNotNull()).distinct()
