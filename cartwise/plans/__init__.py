"""Runnable jobs, grouped by subject.

Every public function here takes ``(spark, data_dir)``, reads its input tables from ``data_dir``
and returns a DataFrame. Jobs that write tables, models or reports also take ``output_dir``; if it is
omitted, they write to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent reference queries in DuckDB SQL. The tests
compare job output against those queries.
"""
