"""Cutting lineage with copies in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointlake.session import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, keep it in the shared checkpoint folder and read it from there.

    The copy survives lost executors. Spark removes it when the DataFrame is
    garbage-collected, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
