"""Predefined queries. Each takes a SparkSession and a directory of landed tables, and returns a DataFrame.

Queries that write tables, models or reports use a new directory under ``spark.checkpoint.dir``; call the
underlying job directly to choose the output location. Each module has a matching ``*_sql`` module with a
reference implementation in plain DuckDB SQL, written for clarity rather than speed. The tests compare the two.
"""
