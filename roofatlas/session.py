"""Session helpers: the shared work folder and lineage cuts.

Intermediate tables are written under the folder that the cluster names in
``spark.checkpoint.dir``. It must be a shared file system (HDFS, object
store, NFS) so that lost executors can be replaced without losing the data.
Only a ``local[...]`` session without that setting gets a private temporary
folder, so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Rows that :func:`dealt_by` gives to a task.
ROWS_A_TASK = 250_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and streaming checkpoints."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running on a cluster"
            )
        path = tempfile.mkdtemp(prefix="roofatlas-")
        spark.conf.set(CHECKPOINT_CONF, path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the work folder, unique to this call."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once and read back from a compressed table of its own."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it reliably and cut its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt_by(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """``df``, of ``n_rows`` rows, dealt by ``key`` to tasks of about ``ROWS_A_TASK`` rows.

    For groups of a row or two, which a task holds in memory all at once: the
    number of tasks grows with the table, and not what each of them holds.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-n_rows // ROWS_A_TASK)), key)
