"""finmart: financial reporting data on Spark.

Cleans dirty banking and insurance transaction feeds, models them as a
dashboard star schema with its metrics, loads and audits a sales warehouse,
and computes the KPI reports built on it.  Every job is a plain DataFrame
transformation built from Spark's own functions, so the same code runs on a
laptop or on a cluster.

Layout:

* ``functions`` - column expressions (number, date and text rules).
* ``sources``   - readers and writers (CSV feeds, parquet tables, exports).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs: stage one, stage two, warehouse loads, reports.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

#: Part of the key of every published output: raise it when a rule changes, so that outputs are computed anew.
__version__ = "0.2.0"
