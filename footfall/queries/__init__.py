"""Predefined jobs and reports over a data directory, each a function of ``(spark, data_dir)``.

Jobs that write tables use a new directory under ``spark.checkpoint.dir`` and return the rows read back from it.
Where a result can be expressed in DuckDB SQL, that SQL is defined next to the query as its specification.
"""
