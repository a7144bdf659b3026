"""Built-in reports: functions that take ``(spark, data_dir)``, where ``data_dir`` contains the input tables.

A report that runs a job writes to a new directory under ``spark.checkpoint.dir`` and returns the
job's stored output. The ``*_sql`` modules define equivalent DuckDB SQL queries for the tests.
"""
