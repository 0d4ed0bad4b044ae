"""Batch jobs. Each takes a Spark session and the raw table directory, and returns its result.

Jobs that persist output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain reference implementations in plain DuckDB SQL,
which the tests compare the job results against.
"""
