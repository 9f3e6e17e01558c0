"""Reports and jobs as functions of ``(spark, data_dir)``; ``data_dir`` holds the input tables.

Queries that write files use a new folder under ``spark.checkpoint.dir``. Where a result can be
expressed in SQL, a ``*_SQL`` constant next to the query provides a DuckDB reference version,
written for simplicity rather than scale. The tests compare each query with its reference SQL.
"""
