"""Idempotent micro-batch sinks.

Each micro-batch is written to its own folder named by batch id with overwrite, so a
batch replayed after a failure replaces its own earlier attempt and never duplicates
rows. Readers reassemble the table from those folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_folder_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing batch ``k`` to ``path/batch_id=k`` (replay-safe)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by :func:`batch_folder_writer`, with their ``batch_id``."""
    full = f"{schema}, batch_id BIGINT"
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], full)
        raise


def read_upserted(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The table as upserted by successive batches: per key, the row of the latest batch."""
    rows = read_batches(spark, path, schema)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*values), "batch_id")
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")


def compact(spark: SparkSession, path: str, schema: str, keys: Sequence[str], out: str) -> str:
    """Write the upserted table's current rows (latest batch per key) as one table at ``out``."""
    read_upserted(spark, path, schema, keys).write.mode("overwrite").parquet(out)
    return out
