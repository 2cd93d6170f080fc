"""Column-level building blocks: text normalization, tokens, stop words and UTC time helpers."""

from topicflow.functions.text import (
    STOP_WORDS,
    WHITESPACE_CLASS,
    load_stop_words,
    normalize_text,
    token_array,
)
from topicflow.functions.time import (
    format_utc,
    parse_feed_time,
    utc_date,
    utc_hour,
)

__all__ = [
    "STOP_WORDS",
    "WHITESPACE_CLASS",
    "format_utc",
    "load_stop_words",
    "normalize_text",
    "parse_feed_time",
    "token_array",
    "utc_date",
    "utc_hour",
]
