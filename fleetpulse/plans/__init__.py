"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the telemetry tables as Parquet
(``heartbeats.parquet``, ``machine_events.parquet``, ...).  Queries that are
jobs write their output under the session's shared checkpoint folder (or a
folder passed in) and return what they wrote, read back.
"""
