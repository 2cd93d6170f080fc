"""Top-N per group and nesting of ranked rows.

Ranking uses ``row_number`` over a window partitioned by the group and filtered with a
literal bound, which Spark plans as a partial ``WindowGroupLimit`` before the shuffle and a
final one after it. Each map task therefore ships at most N rows per group, whatever the
size of a group's vocabulary, and no group is ever materialized whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_n(n: int) -> int:
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"N must be a positive integer, got {n!r}")
    return n


def top_n(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each partition in ``order_cols`` order, ranked 1..n.

    Ties are cut at ``n``; ``order_cols`` should end with a unique key so the cut is stable.
    """
    check_n(n)
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def nest_ranked(
    df: DataFrame,
    group_cols: Sequence[str],
    item_cols: Sequence[str],
    rank_col: str = "rank",
    out_col: str = "topics",
) -> DataFrame:
    """Collapse ranked rows (at most N per group) into one ordered array of structs per group."""
    items = F.sort_array(F.collect_list(F.struct(F.col(rank_col), *[F.col(c) for c in item_cols])))
    nested = F.transform(items, lambda s: F.struct(*[s[c].alias(c) for c in item_cols]))
    return df.groupBy(*group_cols).agg(nested.alias(out_col))
