"""Spark jobs for bank garnishment notices.

The package consolidates messy half-yearly CSV extracts into a typed notice
table, cleans and profiles it, answers dashboard reports, builds monthly
series with lags, forecasts them with bounds, and trains and evaluates notice
classifiers.  Every function maps DataFrames to DataFrames (or Columns to
Columns) so Catalyst sees one declarative plan per job.

Layout:

- ``functions``  column expressions (cleaning rules, calendar features)
- ``sources``    readers and writers (raw extracts, notice table, exports)
- ``operators``  DataFrame-to-DataFrame building blocks
- ``plans``      whole jobs of ``(spark, data_dir)`` reading the stored tables
- ``streaming``  Structured Streaming versions of the ingest and rollup jobs
"""

from embargo_spark.schema import NOTICE_COLUMNS, NOTICE_SCHEMA

__all__ = ["NOTICE_COLUMNS", "NOTICE_SCHEMA"]
