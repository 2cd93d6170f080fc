"""Reading the stored tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Readers select only the
columns a job needs so the scan's ``ReadSchema`` stays narrow and filters push down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root``, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
