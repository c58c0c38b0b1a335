"""Built-in queries. Each is a function that takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables described in `footfall.sources.dataset`. Queries that maintain tables run
the production job against a scratch warehouse and read the result back, so the input is never modified.
Where a query can be expressed in SQL, `sql/<name>.sql` provides a reference definition in the DuckDB dialect.
"""
