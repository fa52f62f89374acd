"""Where jobs that write files put them when the caller names no folder.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(so every executor can read what another wrote), in a new sub-folder per run.
Only in local mode, and only when that setting is unset, a local temporary
folder is made and registered as the checkpoint folder.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (registered for
    ``DataFrame.checkpoint`` too)."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="offerlens-checkpoints-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/offerlens/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For inputs that a job scans several times: later passes read the written
    rows instead of recomputing their lineage, and a lost executor costs a
    re-read, not a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def partition_count(spark: SparkSession) -> int:
    """Tasks for work that is slow for its bytes, such as writing many small files.

    Adaptive execution merges small partitions, except where their number is given. This is
    the session's number of shuffle partitions, or its parallelism where that is no number.
    """
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if str(setting).isdigit() else spark.sparkContext.defaultParallelism
