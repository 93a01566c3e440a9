"""Film data jobs, composed from the operators.

Each module exposes two interfaces: DataFrame transformations for reuse in other pipelines, and
jobs that take ``(spark, data_dir)`` and read the standard tables from a directory. A ``.sql`` file
next to a module is an independent DuckDB reference implementation of the job with the same name.
"""
