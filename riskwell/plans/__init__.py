"""Jobs of the company-risk pipeline.

Each job is a function ``job(spark, tables_dir)`` that reads the Parquet tables
in ``tables_dir`` and returns its result as a DataFrame. Where a result can be
stated in SQL, the module also holds that SQL (DuckDB dialect, over views named
after the tables) as a constant named for what it computes; the tests compare
the job with it.
"""
