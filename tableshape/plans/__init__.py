"""Runnable jobs and named queries over a folder of parquet tables.

Every query function takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` per table, and returns a DataFrame. Jobs that write files put them in
a fresh folder under the session's checkpoint directory and return what they wrote.
"""
