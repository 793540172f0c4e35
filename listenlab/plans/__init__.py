"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. For a module ``x``, the companion module ``x_sql`` provides an independent
reference implementation in DuckDB SQL that the tests compare the jobs against.
"""
