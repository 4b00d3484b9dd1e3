"""Event-property parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_props(events: DataFrame) -> DataFrame:
    """``event_id`` and ``k``, the integer top-level field ``k`` of the JSON text ``props``.

    ``k`` is NULL when ``props`` is NULL or not a JSON object, lacks ``k``, or
    holds a ``k`` that is not an integer; parsing is JVM-side and per row.
    """
    # As the only element of an array, so that text after the object makes it invalid.
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), "props", F.lit("]")), "array<struct<k: bigint>>", strict)
    return events.select("event_id", F.when(F.size(parsed) == 1, F.get(parsed, 0)["k"]).alias("k"))
