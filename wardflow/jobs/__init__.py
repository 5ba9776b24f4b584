"""Batch jobs, with one module per subject area.

Each job entry point takes ``(spark, data_dir)``, reads ``<table>.parquet`` from that directory and
returns a DataFrame. Jobs that write output use a new directory under ``spark.checkpoint.dir`` and
never modify ``data_dir``. A module's ``_sql`` counterpart is a DuckDB SQL reference implementation
that the tests compare results against.
"""
