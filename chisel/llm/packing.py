"""Packing tokenised documents into training sequences of a fixed length.

How pieces fill sequences depends on their lengths alone, so the packing is
planned from the number of pieces of each length, which is at most one number
per token of capacity.  Pieces longer than a third of a sequence fit in twice at
most and are matched greedily, the longest first with the longest partner that
fits.  Shorter pieces then go, longest first, to the fullest sequence that still
holds them.  The plan is a list of runs; every piece finds its place by its rank
among all pieces.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chisel.llm.storage import stored
from chisel.operators.ordering import number_rows

# How a byte-level vocabulary cuts text before merging: endings, letters, digits, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: one token in base 64 and its id on each line."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_pieces(docs: DataFrame, ranks: Mapping[bytes, int], capacity: int, end_id: int = 0, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``<id_col>, piece, start, length, ids``: the token ids of each document, followed by ``end_id``.

    Documents longer than ``capacity`` are cut into pieces of that length, of which
    only the first may be shorter.  ``ids`` holds unsigned 32-bit little-endian
    integers.  A null or empty text has the end mark alone.  Names of special
    tokens in a text are ordinary text.  Every row is a document of its own.
    """

    @F.pandas_udf("array<struct<piece: int, start: bigint, length: bigint, ids: binary>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=dict(ranks), special_tokens={})
        for texts in batches:
            rows = []
            for t in texts:
                ids = np.array([*encoding.encode_ordinary(t or ""), end_id], "<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                starts = [0, *ends[:-1]]
                rows.append([{"piece": i, "start": a, "length": b - a, "ids": ids[a:b].tobytes()} for i, (a, b) in enumerate(zip(starts, ends))])
            yield pd.Series(rows)

    return docs.select(id_col, F.inline(cut(text)))


def packing_plan(counts: Mapping[int, int], capacity: int) -> pd.DataFrame:
    """How ``counts`` pieces of each length fill sequences of ``capacity``: one row per run.

    A run places ``bins * copies`` pieces of one ``length``, ``copies`` to each of
    ``bins`` successive sequences from ``sequence`` on, starting at ``offset``.
    Runs of a length are in the order in which they take its pieces.
    """
    left = dict(counts)
    runs, used = [], 0
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # (first sequence, how many) by free length

    def place(length: int, sequence: int, bins: int, copies: int, offset: int) -> None:
        runs.append((length, sequence, bins, copies, offset))
        left[length] -= bins * copies

    third = capacity // 3
    for length in range(capacity, third, -1):
        while left.get(length):
            partner = next((p for p in range(min(length, capacity - length), third, -1) if left.get(p, 0) > (p == length)), 0)
            if partner == length:
                bins = left[length] // 2
                place(length, used, bins, 2, 0)
            else:
                bins = min(left[length], left[partner]) if partner else left[length]
                place(length, used, bins, 1, 0)
                if partner:
                    place(partner, used, bins, 1, length)
            gaps[capacity - length - partner].append((used, bins))
            used += bins
    for length in range(third, 0, -1):
        gap = length
        while left.get(length):
            while gap < capacity and not gaps[gap]:
                gap += 1
            copies = gap // length
            if not gaps[gap]:
                opened = -(-left[length] // copies)
                gaps[gap].append((used, opened))
                used += opened
            sequence, bins = gaps[gap].pop()
            full = min(bins, left[length] // copies)
            if not full:
                full, copies = 1, left[length]
            place(length, sequence, full, copies, capacity - gap)
            gaps[gap - copies * length].append((sequence, full))
            if full < bins:
                gaps[gap].append((sequence + full, bins - full))
    return pd.DataFrame(runs, columns=["length", "sequence", "bins", "copies", "offset"])


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a place for each in as few sequences as it can.

    Pieces of a sequence follow each other without gaps from offset 0.  Every row
    is packed, repeated ones included.  A length that is null or not between 1 and
    ``capacity`` is an error.  Columns named ``sequence_id`` or ``offset`` are
    replaced.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(F.col(length).cast("bigint").alias("_length"), F.struct(*names).alias("_row")), "pieces")
    counts = {r["_length"]: r["count"] for r in rows.groupBy("_length").count().limit(capacity + 1).collect()}
    if not all(size and 1 <= size <= capacity for size in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan = packing_plan(counts, capacity).sort_values("length", kind="stable")
    taken = (plan["bins"] * plan["copies"]).to_numpy(np.int64)
    begins = np.cumsum(taken) - taken
    runs = plan.to_numpy(np.int64)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(position: pd.Series) -> pd.DataFrame:
        at = position.to_numpy() - 1
        run = np.searchsorted(begins, at, side="right") - 1
        size, sequence, _, copies, offset = runs[run].T
        nth = at - begins[run]
        return pd.DataFrame({"sequence_id": sequence + nth // copies, "offset": offset + nth % copies * size})

    # Rows that the order does not tell apart are equal, and may trade places.
    ranked = number_rows(rows, [F.col("_length"), F.xxhash64("_row")], "_position", materialize=False)
    placed = ranked.select("_row", place("_position").alias("_place"))
    return placed.select(*[F.col("_row")[c].alias(c) for c in names], "_place.sequence_id", "_place.offset")
