"""Named queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take
an ``output`` path, which defaults to a new directory under ``spark.checkpoint.dir``. Queries that
can be expressed in SQL have a DuckDB reference implementation, and the tests compare the two.
"""
