"""Predefined jobs and reports: functions of `(spark, data_dir)` that read the tables in `sources.tables`.

Plans that write tables use a new store in the session's shared directory and return the stored data. Streaming plans
process all available input, then stop. Companion `_sql` modules hold the reference DuckDB SQL used by the tests.
"""
