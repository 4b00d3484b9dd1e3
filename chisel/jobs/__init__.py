"""Each analysis bound to the stored tables: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding one Parquet file per table (``views.parquet``
and so on).  Jobs that must write (loads, exports, streams) write below the
shared folder of ``spark.checkpoint.dir`` and return what they wrote, read back.
Where SQL can state a job's result, the module keeps that SQL beside the job,
as ``<NAME>_SQL``, for checking it against an independent engine.
"""
