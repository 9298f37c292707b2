"""Predefined queries over a folder of Parquet tables.

Every query is a function taking ``(spark, data_dir)``. Queries that can be expressed in SQL have a
matching constant with the reference DuckDB SQL, and the tests check that both give the same result.
"""
