"""tableshape: cleaning, reshaping and summarising tables with Spark.

The package is a set of plain functions over ``Column`` and ``DataFrame``:

* ``tableshape.functions``  column expressions (slugs, temperatures, local time,
  strict dates, code systems, station keys);
* ``tableshape.sources``    readers and writers (delimited text, JSON, landed lines);
* ``tableshape.operators``  table operators (rule specs, nesting and flattening,
  ranking, cohort statistics, reading quality);
* ``tableshape.plans``      runnable jobs and named queries over a folder of tables;
* ``tableshape.streaming``  Structured Streaming versions of the cleaning and
  ingest jobs.

Every function uses the caller's ``SparkSession`` and leaves its settings alone.
"""

__version__ = "0.1.0"
