"""Predefined queries: each takes a SparkSession and a data directory, and returns a DataFrame.

A plan only passes input tables and standard parameters to a job from another package. Plans that
write output use a new scratch directory and return the data read back from it. Each module has a
companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
