"""Batch jobs. Each job reads its input tables from ``data_dir`` and returns a DataFrame.

Jobs that write tables accept ``output_dir``, which defaults to scratch space that lasts for the
lifetime of the application. Each module has a companion ``<module>_sql`` with equivalent DuckDB
queries, which the tests use as reference implementations.
"""
