"""Starting, finishing and reading back streaming queries.

Aggregates are emitted in *update* mode into a changelog table: each
micro-batch writes its updated rows to ``<path>/batch_id=<n>``, replacing that
folder if the batch is replayed after a failure, so the table is exactly-once
per batch.  Readers keep, per key, the row of the highest batch id.  This
keeps windows that a finite input never closes, which append mode would hold
back, and it survives restarts from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    **options: object,
) -> DataFrame:
    """Files arriving in ``folder`` as a stream, under a declared schema.

    ``fmt`` is any file format Spark reads (``parquet``, ``csv``, ``json``,
    ``text``); ``options`` are that format's reader options.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def finish(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a query started with an ``availableNow`` trigger; raise what it raised."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {err}")


def _trigger(writer: DataStreamWriter, available_now: bool, interval: str | None) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "0 seconds")


def write_changelog(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` in update mode, writing each batch's rows to ``path/batch_id=<n>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The latest row per key of a changelog table written by ``write_changelog``.

    ``max_by`` over the batch id is an ordinary aggregate, so each task keeps
    only its newest version of a key before the shuffle.
    """
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values]).select(*[c for c in rows.columns if c != "batch_id"])


def write_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    name: str | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` in append mode into a Parquet table (exactly-once file sink)."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start(path)


def write_batches(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], DataFrame],
    path: str,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply a batch operation to every micro-batch; write its result to ``path/batch_id=<n>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fn(batch, batch_id).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()
