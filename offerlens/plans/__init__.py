"""Runnable jobs: each reads the stored tables of a folder and returns a DataFrame.

Every job is a function ``job(spark, tables_dir, **parameters)``. Where a job's
result can be stated in SQL, the module holds that statement as a constant next
to the job, written for DuckDB over the same tables; the tests run both and
compare.
"""
