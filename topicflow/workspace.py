"""Where jobs keep durable intermediate tables and checkpoints.

Jobs that cut lineage (iterative graph algorithms) or write tables use the folder the
session names in ``spark.checkpoint.dir``, which on a cluster must be shared storage.
Only a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"
#: Makes Spark delete the shuffle files of a query when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one up for local sessions that have none."""
    root = spark.conf.get(_CONF_KEY, None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Remote sessions manage checkpoints on the server from the same setting.
        sc = None
    if not root:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(f"{_CONF_KEY} must name a shared folder when running on a cluster ({master})")
        root = tempfile.mkdtemp(prefix="topicflow-ckpt-")
        spark.conf.set(_CONF_KEY, root)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and read it from there.

    Used for small aggregates that a job reads several times (daily counts feeding a
    self-join, say), so the scan and tokenization behind them run once. The files live on
    the shared checkpoint storage, so a lost executor does not lose them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table once and read it from there.

    This cuts the lineage and survives lost executors, like a checkpoint, but is compressed and
    tells Spark the size of the table, so that it can choose how to join it. Once the table is
    written, the shuffle files behind it go, so a job of many steps needs the disk of one.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
