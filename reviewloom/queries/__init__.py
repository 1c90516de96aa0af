"""Predefined queries over a data folder of Parquet tables (see `sources.tables`).

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write data accept an
optional `output` folder, which defaults to a scratch folder. Most have a matching `.sql` file with
a reference implementation in plain DuckDB SQL, which the tests compare results against.
"""
