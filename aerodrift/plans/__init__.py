"""Registered jobs.  Each takes (spark, data_dir) and returns a DataFrame.

Where a job's result can be stated exactly in SQL, its module carries that
statement as a constant named after what it computes; the tests run it in
DuckDB over the same Parquet tables and compare.
"""
