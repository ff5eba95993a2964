"""Named queries: each runs one job or report on a dataset directory (see `sources.dataset`).

A query is a function of `(spark, data_dir)` that returns a DataFrame. Jobs write to scratch tables
and the query reads its result from them, so the source dataset is never modified.

If a query can be expressed in SQL, the adjacent `<QUERY>_SQL` constant holds the equivalent DuckDB
query, over views named after the dataset's tables. The tests compare the two results.
"""
