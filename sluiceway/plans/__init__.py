"""Pipeline entry points. Each plan takes a SparkSession and a source folder and returns a DataFrame.

Plans that write output take a ``target`` warehouse folder, which defaults to a new scratch folder.
Plans never write to the source. Each module has a companion ``*_sql`` module with equivalent
DuckDB queries, which the tests use as reference implementations.
"""
