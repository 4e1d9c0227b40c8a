"""Session settings the operators rely on, and the shared work folder.

Payloads may repeat a JSON key; the message format keeps the last one, which
Spark's variant parser only does with ``spark.sql.variant.allowDuplicateKeys``.
All dates and hours are computed with integer UTC arithmetic, so results do not
depend on the session time zone.

Jobs that must materialise data (written tables, stream checkpoints) put it in
a fresh folder under the cluster's shared ``spark.checkpoint.dir``. Only a
local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def ensure_settings(spark: SparkSession) -> None:
    """Apply the settings that the message semantics depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a temporary folder; a cluster session
    without one is an error, because machine-local folders are not shared.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="pointlake-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
