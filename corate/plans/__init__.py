"""Named queries.

Each query takes a SparkSession and the input table directory, and returns a DataFrame. Queries that
write output also take an ``output_dir``, which defaults to a new directory on shared storage. Each
``<name>_sql`` module holds the DuckDB reference SQL for ``<name>``. The SQL favours clarity over
speed, and the tests validate the query results against it.
"""
