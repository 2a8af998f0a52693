"""Predefined jobs and reports over a store or a snapshot.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write use a new
store under ``spark.checkpoint.dir`` and never modify their input. Each module has a companion
``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
