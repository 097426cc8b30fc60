"""Where jobs put the tables they write and the checkpoints they keep.

Output folders live under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see the same
files. Only when the setting is absent and Spark runs in local mode (tests, a
laptop) does this module pick a local folder and make it the context's
checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises when none is configured on a cluster: a machine-local folder would
    not be visible to other executors or survive their loss.
    """
    root = spark.conf.get(_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CONF} to a shared folder (for example on HDFS or an object store)"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crease-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared root.

    Each call returns a new path, so concurrent or repeated runs never clash and
    a returned DataFrame keeps reading the files it was built from.
    """
    return f"{shared_root(spark)}/crease/{purpose}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a folder of its own and read it back.

    Later steps start from files that every executor can read, so a lost
    executor costs only its running tasks, and nothing upstream runs twice.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
