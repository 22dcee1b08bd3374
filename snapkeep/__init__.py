"""snapkeep: load source tables into a warehouse and keep type-2 history of them, on Spark.

Subpackages:

* ``functions`` - column expressions (business dates, validity instants, tracked-value comparison);
* ``sources`` - readers: JDBC (whole or in key ranges), warehouse tables, Parquet folders;
* ``operators`` - DataFrame transformations (history fold, alignment, quality checks, splits);
* ``plans`` - jobs that read, transform and write tables (loads, history refresh, reports);
* ``streaming`` - Structured Streaming forms of the history fold and the run monitor.
"""
