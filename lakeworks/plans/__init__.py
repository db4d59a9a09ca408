"""Pipelines and analyses composed from the operators.

Each module has pure transforms over DataFrames and ``run_<name>(spark, root)``
jobs that read their input tables from a folder; ``<module>_sql`` modules hold
DuckDB SQL stating the same results, used by the tests.
"""
