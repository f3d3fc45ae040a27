"""Named queries: functions of ``(spark, data_dir)`` over a folder of input tables.

Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB
equivalent. The test suite compares the two. Queries that write output use a new folder
inside the session's shared folder and return the data they read back.
"""
