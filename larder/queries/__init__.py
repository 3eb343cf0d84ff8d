"""Predefined queries. Each takes a session and a directory of ``<table>.parquet`` files and returns a DataFrame.

Queries that write tables, models or reports use a new directory under ``spark.checkpoint.dir``.
To choose the output path, call the underlying job in ``larder.plans`` or ``larder.streaming`` directly.
"""
