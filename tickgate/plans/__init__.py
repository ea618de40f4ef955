"""Entry points that run each job on a data directory, as functions of ``(spark, data_dir)``.

A plan reads the directory's input tables, writes any tables of its own to a new path in the shared
checkpoint directory, and returns its result. It never modifies the data directory. The ``*_sql``
modules compute the same results in DuckDB SQL, as an independent check.
"""
