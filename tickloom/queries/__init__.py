"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A query that runs a job writes its tables under ``spark.checkpoint.dir`` and returns the written data.
Each ``_SQL`` constant holds the DuckDB equivalent of the adjacent query, used as a reference in tests.
"""
