"""Session settings the jobs rely on, and the shared work folder.

Jobs that cut lineage (checkpoints), keep streaming state or write tables use the
folder the cluster names in ``spark.checkpoint.dir``; it must be on shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name shared storage.  Only when the
    session names none (a local session, as in tests) is a fresh local folder made;
    anywhere else that is an error, since executors would not see the folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage that all executors share")
        root = tempfile.mkdtemp(prefix="pagetables-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_path(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the checkpoint root for one job's state or tables."""
    return f"{checkpoint_root(spark)}/pagetables/{kind}-{uuid.uuid4().hex[:12]}"
