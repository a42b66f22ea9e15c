"""Batch jobs.

Each job takes a Spark session and an input path and returns its main result. Jobs that persist
output also take ``output_dir`` and write named tables under it. If it is omitted, they write to a
scratch directory that exists for the lifetime of the Spark application.

Each ``*_sql`` module holds DuckDB reference queries for the corresponding job module, written
without regard for scale. The tests compare job output against those queries.
"""
