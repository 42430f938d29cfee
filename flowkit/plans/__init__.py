"""Jobs over the project's tables.  Each job is a function ``(spark, folder)``
returning a DataFrame; where plain SQL can state the same result, a constant
beside the job holds that SQL (DuckDB dialect, tables as views by name)."""
