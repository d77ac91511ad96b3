"""Predefined queries over a bank's accounting data for the first quarter of 2018.

Every query takes a Spark session and the source data directory (see
:class:`ledgerspark.sources.books.Books`) and returns a DataFrame. Queries that write data do so
in a working copy under ``spark.checkpoint.dir`` and return the data read back from it. For other
dates, call the underlying jobs and plans directly.

Each module has a companion ``<module>_sql`` with reference implementations in plain DuckDB SQL,
written for clarity rather than speed. The tests compare the results of the two.
"""
