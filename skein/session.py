"""Session helpers: a configured session and a shared scratch folder.

Jobs that must persist intermediate results (stream checkpoints, stored
tables, lineage cuts in iterative algorithms) write below the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is expected to be on
shared storage so results survive the loss of any executor.  Only a local
session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "skein", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a private one only on a local session without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="skein-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


#: Lists that record the folders made while they are open, innermost last.
_recording: list[list[str]] = []


@contextmanager
def recorded_scratch() -> Iterator[list[str]]:
    """The scratch folders that this process makes inside the block."""
    made: list[str] = []
    _recording.append(made)
    try:
        yield made
    finally:
        _recording.remove(made)


def remove_scratch(spark: SparkSession, made: list[str]) -> None:
    """Delete folders recorded by :func:`recorded_scratch`, once nothing reads them any more."""
    while made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/skein/{job}/{uuid.uuid4().hex}"
    for made in _recording:
        made.append(path)
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a Parquet table below the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only
    once (an unpersisted ``checkpoint()`` runs it twice), and the table sits
    on the shared storage named by ``spark.checkpoint.dir``, so it survives
    the loss of any executor.
    """
    path = f"{scratch_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
