"""Ready-made jobs over a folder of connection tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables
(``conn_train.parquet``, ``conn_test.parquet``, ...) and returns a DataFrame.  The
``*_sql`` modules beside the jobs state the same results in plain SQL over those
tables, as cross-checks.
"""
