"""Shared fragments for the DuckDB expected-result SQL that tests compare jobs against.

The expected-result SQL restates each job's result independently of Spark, over the same tables
registered as views under their table names. Times are turned into UTC wall-clock values.
"""

from __future__ import annotations

from topicflow.functions.text import STOP_WORDS

DELETE_CLASS = r"[^ \t\n\x0B\f\ra-z0-9]"
SPLIT_CLASS = r"[ \t\n\x0B\f\r]+"


def stop_list_sql() -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS)


def utc(col: str) -> str:
    return f"({col} AT TIME ZONE 'UTC')"


def norm_sql(text: str) -> str:
    return f"regexp_replace(trim(lower({text}), ' '), '{DELETE_CLASS}', '', 'g')"


def tokens_sql(text: str) -> str:
    return f"list_filter(regexp_split_to_array({norm_sql(text)}, '{SPLIT_CLASS}'), lambda x: x <> '')"


def topic_rows_sql(columns: str, where: str = "TRUE", table: str = "post_log") -> str:
    """One row per topic occurrence of ``table`` rows meeting ``where``, with ``columns``."""
    return (
        f"SELECT {columns}, t.topic FROM {table} p, unnest({tokens_sql('p.text')}) AS t(topic) "
        f"WHERE p.text IS NOT NULL AND ({where}) AND t.topic NOT IN ({stop_list_sql()})"
    )


def utc_day(col: str) -> str:
    return f"CAST({utc(col)} AS DATE)"
