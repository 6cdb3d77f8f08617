"""Predefined reports and end-to-end jobs. Each takes a SparkSession and a raw data directory.

The directory contains ``<table>.parquet`` for each raw table and is never modified. Queries that
run a job use a temporary lake and return the job's output. The ``*_sql`` modules provide
independent DuckDB SQL reference implementations of many queries for the tests to compare against.
"""
