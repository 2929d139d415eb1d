"""Where jobs put the tables they write.

Jobs never write over their inputs.  Every output goes to a fresh folder under
a shared root: the session's ``spark.checkpoint.dir`` (a folder every executor
can reach on a cluster).  Only a local-mode session without that setting gets
a private scratch folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints, read from the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs that write tables"
            )
        root = tempfile.mkdtemp(prefix="recordkit-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_location(spark: SparkSession, name: str) -> str:
    """A folder path that no earlier run used, under the shared work root."""
    return os.path.join(work_root(spark), "recordkit", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and cut its lineage.

    Uses a reliable checkpoint in the shared checkpoint folder, so a lost
    executor does not force the whole upstream plan to run again, and later
    plans that reuse the result stay small.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
