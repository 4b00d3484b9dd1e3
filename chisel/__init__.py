"""chisel: analytics over sensor, station, stock, member, movie and patch data on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``chisel.sources``   -- readers with declared schemas, and sinks;
* ``chisel.functions`` -- Column expressions (tokenizing, dates, labels, geometry);
* ``chisel.operators`` -- general relational, aggregate, ordering, window and set operators;
* ``chisel.plans``     -- the domain analyses composed from those operators;
* ``chisel.streaming`` -- Structured Streaming versions of the alerting and totals jobs;
* ``chisel.jobs``      -- each analysis bound to the stored tables, as ``job(spark, tables_dir)``.

Nothing here creates a SparkSession or collects data to the driver unless a
function says so.
"""

import sys

from pyspark import cloudpickle

# Functions given to pandas UDFs travel to the Python workers by value, so the
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
