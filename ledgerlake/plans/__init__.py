"""End-to-end jobs: each reads input DataFrames and returns the result DataFrame.

Reference SQL kept beside a job states its result for DuckDB over the same
tables, registered as views under their own names; the tests compare both.
"""
