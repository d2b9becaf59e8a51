"""End-to-end jobs, one module per subject area.

A job takes `(spark, source)` and returns its result DataFrame. `source` is a directory of Parquet tables or, where
the module says so, the raw files. Jobs that also produce reports, quarantine files or saved models write them
under their `output` argument, and write nothing without it. Each module lists its jobs in `__all__`; the
matching `*_sql` module reimplements the jobs with exact results in DuckDB SQL as an independent check.
"""
