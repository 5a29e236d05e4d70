"""Predefined analyses over a directory of tables.

Every plan is a function of ``(spark, data_dir)`` that runs a job or an operator with
fixed parameters. Plans that write files use the run's scratch directory; call the job
directly to choose the output path. Each ``*_sql`` module defines the same results in
plain DuckDB SQL, which the tests use as a reference implementation.
"""
