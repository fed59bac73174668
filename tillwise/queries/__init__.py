"""Predefined queries over a directory of tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. Intermediate files are written to a
new scratch directory; use ``tillwise.plans`` or the command line to persist them. The ``*_sql``
modules provide equivalent DuckDB SQL, as an independent check.
"""
