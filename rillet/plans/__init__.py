"""Ready-made jobs over the standard landed tables.

Every function takes ``(spark, folder)`` – the folder holding one Parquet
table per name – and returns a DataFrame; nothing is collected.  Where a
job's result can be stated in SQL, the SQL sits beside it as a constant
(DuckDB dialect, tables registered as views under their names) and the
tests compare the two.
"""
