"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the source tables as Parquet
(``stage_results``, ``rider_infos``, ``rider_urls``, ``team_urls``,
``results_export``).  Where a job's result can be stated in SQL, the module
keeps that statement beside the job as a ``*_SQL`` constant; it is written
for DuckDB over views named like the source tables and serves as the
reference the tests compare against.
"""
