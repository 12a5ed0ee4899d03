"""Named queries over a folder of input tables.

Each query takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns a DataFrame. Queries that
write tables use a scratch folder; to keep those tables, call the job in ``graphtally.jobs`` instead.

Each module has a ``<module>_sql`` counterpart with equivalent queries in plain DuckDB SQL. The tests compare the two.
"""
