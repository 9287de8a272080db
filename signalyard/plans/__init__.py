"""Predefined plans that run the library's jobs with fixed parameters on a folder of input tables.

Each plan is a function ``(spark, data_dir) -> DataFrame``. Plans serve as usage examples,
end-to-end tests and benchmarks. Plans that need a store create a new one in the session's
shared scratch folder. Each module has a companion ``*_sql`` module with equivalent DuckDB
queries, which the tests use as the reference for expected results.
"""
