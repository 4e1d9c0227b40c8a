"""Ready-to-run queries: each takes a session and the folder holding the input
tables (``<dir>/<table>.parquet``) and returns a DataFrame.

They read the tables with declared schemas and compose the operators of
``pointlake.operators``; queries that materialise output (ingestion, store
layouts, streams) write to a fresh folder under the session's shared
checkpoint folder and return what they wrote, read back.
"""
