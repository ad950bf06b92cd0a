"""Where jobs cut lineage and keep streaming state.

Iterative jobs checkpoint to the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage visible to every
executor, so a lost executor never loses a checkpoint. Only a local
session without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="playlog-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage for iterative jobs"
        )
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's state."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")


def stored_once(df):
    """Write ``df`` to a new folder under the checkpoint root and read it back.

    Unlike a checkpoint, the files tell Spark how large the rows are, so a
    join with them is a broadcast only when they are small.
    """
    path = scratch_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df):
    """Checkpoint ``df`` to the shared checkpoint folder and cut its lineage.

    Used for intermediates that a job reads several times (a snapshot's
    entries, the accepted plays of complete pulls, per-pull tables of an
    iteration): they are computed once and survive the loss of the
    executors that computed them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
