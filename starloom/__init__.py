"""starloom: turn nested, dirty property records into a star schema with Spark.

The library is a set of plain DataFrame and Column functions:

* ``starloom.functions`` - column expressions for JSON repair and value conversion;
* ``starloom.operators`` - DataFrame operators: dense first-seen keys, null-safe key
  attachment, insert-only appends, data checks and graph grouping;
* ``starloom.sources`` - readers and writers: Parquet, JSON Lines, CSV, landed API
  pages, the warehouse catalog and JDBC;
* ``starloom.plans`` - the property star-schema jobs and reports built on the above;
* ``starloom.streaming`` - the same loads run incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
