"""A stream's output table whose small files are merged while the stream and its readers go on.

Every folder of the table holds the rows of successive batches and is named for the
first and the last of them.  A folder counts once it is finished, and of folders
that hold the same batches only the widest is read.  Merging therefore writes a
new folder beside those it replaces and needs no lock: a reader sees either the one
or the others, and a merge that was cut short is never seen.
"""

from __future__ import annotations

import time
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from chisel.workspace import delete_made, folder_sizes

FILE_BYTES = 128 * 1024 * 1024


def _batches(folder: str) -> tuple[int, int]:
    first, last = folder.split("-")
    return int(first), int(last)


class BatchTable:
    """An append-only table of micro-batches below ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, file_bytes: int = FILE_BYTES, keep_seconds: float = 86_400):
        self._spark, self._path, self._schema = spark, path, schema
        self._file_bytes, self._keep_seconds = file_bytes, keep_seconds
        self._made: set[str] = set()
        self._replaced: dict[str, float] = {}

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        folder = f"{first:012d}-{last:012d}"
        rows.write.mode("overwrite").parquet(f"{self._path}/{folder}")
        self._made.add(folder)

    def live(self) -> dict[str, tuple[int, int]]:
        """The folders that a reader starting now should read, in order, with their bytes and files."""
        sizes, seen, live = folder_sizes(self._spark, self._path), -1, {}
        for folder in sorted(sizes, key=lambda f: (_batches(f)[0], -_batches(f)[1])):
            first, last = _batches(folder)
            if first > seen:
                live[folder], seen = sizes[folder], last
        return live

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch; one that is in the table already, as after a restart, is left as it is."""
        if not any(first <= batch_id <= last for first, last in map(_batches, self.live())):
            self._write(batch, batch_id, batch_id)

    def read(self) -> DataFrame:
        """Every row of the finished batches once, as of now."""
        folders = [f"{self._path}/{folder}" for folder in self.live()]
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(*folders) if folders else self._spark.createDataFrame([], self._schema)

    def compact(self) -> None:
        """Merge neighbouring folders whose files are smaller than half a full one; the others are not written again."""
        for small, run in groupby(self.live().items(), key=lambda item: 2 * item[1][0] < self._file_bytes * max(item[1][1], 1)):
            folders = dict(run)
            size, files = map(sum, zip(*folders.values()))
            wanted = max(1, round(size / self._file_bytes))
            if small and len(folders) > 1 and files > wanted:
                names = list(folders)
                rows = self._spark.read.schema(self._schema).parquet(*[f"{self._path}/{f}" for f in names])
                self._write(rows.repartition(wanted), _batches(names[0])[0], _batches(names[-1])[1])
                self._replaced |= dict.fromkeys(names, time.monotonic())
        self._clean()

    def _clean(self) -> None:
        """Delete folders that this object wrote and that were replaced so long ago that no reader still needs them.

        Those of earlier runs stay, unread, for the storage's own expiry rules.
        """
        for folder, since in list(self._replaced.items()):
            if time.monotonic() - since >= self._keep_seconds:
                del self._replaced[folder]
                if folder in self._made:
                    self._made.remove(folder)
                    delete_made(self._spark, f"{self._path}/{folder}")
