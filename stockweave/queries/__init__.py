"""Predefined queries over a snapshot: a table store or a folder of ``<table>.parquet`` files.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that publish write to a new
store in the shared folder, so the snapshot itself is never modified.
"""
