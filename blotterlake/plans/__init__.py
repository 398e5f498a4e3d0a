"""Batch jobs, organised by subject area.

A job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that persist tables also take a
``JobConfig``. Each is a thin wrapper around a function in the same module that takes DataFrames or
tables and can also be run on a persisted silver table. The ``.sql`` file next to a job is its reference
implementation in plain DuckDB SQL, and the tests assert that both produce the same result.
"""
