"""Structured Streaming jobs over the landed message log.

The same DataFrame operators as the batch jobs run on a file stream of the
log. Ingestion writes exactly-once file sinks, each with its own checkpoint;
running aggregates and last values are upserted into keyed tables per
micro-batch. Nothing is dropped for lateness except in the watermark-closed
per-minute counts, whose purpose is to close windows.
"""
