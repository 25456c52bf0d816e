"""Whole jobs: each reads the stored tables of a data folder and returns a DataFrame.

Every job is a function of ``(spark, data_dir)``; ``data_dir`` holds one
Parquet folder per table (``notices``, ``extract_lines``, ``extract_files``).
Where a job's result can be stated in SQL, the module keeps that statement
beside it as a constant ending in ``_SQL``; it runs on DuckDB over the same
tables and serves as an independent check of the Spark plan.
"""
