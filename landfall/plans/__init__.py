"""Jobs: each public ``*_job`` function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the staged tables as ``<name>.parquet``.
The DataFrame-level functions next to each job take and return DataFrames,
so they compose with ``DataFrame.transform`` on any source.
"""
