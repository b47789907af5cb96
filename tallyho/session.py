"""Session helpers: where lineage checkpoints and job outputs go."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, registering it with the context.

    The folder is read from the session (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh temporary folder; on a
    cluster a machine-local folder would not survive executor loss, so a
    missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach before running this job"
            )
        configured = tempfile.mkdtemp(prefix="tallyho-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used as the default range-partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
