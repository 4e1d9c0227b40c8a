"""Telemetry ingestion and exploration on Spark.

Messages landed from a broker carry JSON batches of line-protocol text. The
package validates them, turns the lines into typed time-series points, stores
the points in partitioned Parquet tables and answers catalog, traffic and
time-series questions over the message log and the store, in batch and in
Structured Streaming, using only Spark's built-in DataFrame operators.
"""

__all__ = ["schemas", "session"]
