"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory contains ``raw_readings``, ``raw_exports``, ``model_ready``, ``live_readings``,
``incoming_files`` and ``scoring_versions`` as ``<name>.parquet``. Queries that write output use a
new directory under ``spark.checkpoint.dir``.

Queries expressible in SQL have an adjacent ``..._SQL`` constant with a simple reference
implementation in DuckDB's dialect. The tests compare each query's result with its reference.
"""
