"""Text normalization and tokenization as Spark column expressions.

Normalization lowercases a text, trims spaces at both ends, then *deletes* every character
that is not an ASCII letter, digit or one of the six whitespace characters (space, tab,
newline, vertical tab, form feed, carriage return). Deleting rather than replacing means
``foo,bar`` becomes ``foobar`` and ``café`` becomes ``caf``. Tokens are the non-empty
pieces between whitespace runs. Everything stays a JVM expression, so it runs inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six whitespace characters that survive normalization (Java regex escapes).
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
# Everything else except ASCII lowercase letters and digits is deleted.
_DELETE_PATTERN = r"[^ \t\n\x0B\f\ra-z0-9]"
_SPLIT_PATTERN = WHITESPACE_CLASS + "+"


@lru_cache(maxsize=1)
def load_stop_words() -> tuple[str, ...]:
    """The default English and Dutch stop list, in file order, without duplicates."""
    text = resources.files("topicflow.functions").joinpath("stopwords.txt").read_text("utf-8")
    seen: dict[str, None] = {}
    for line in text.splitlines():
        word = line.strip()
        if word and not word.startswith("#"):
            seen.setdefault(word, None)
    return tuple(seen)


STOP_WORDS: tuple[str, ...] = load_stop_words()


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: str | Column) -> Column:
    """Lowercase, trim spaces, then delete all but a-z, 0-9 and the six whitespace characters."""
    return F.regexp_replace(F.trim(F.lower(_col(text))), _DELETE_PATTERN, "")


def token_array(text: str | Column, normalized: bool = False) -> Column:
    """Array of the non-empty tokens of a text, in order; null for a null text."""
    norm = _col(text) if normalized else normalize_text(text)
    return F.filter(F.split(norm, _SPLIT_PATTERN), lambda t: t != "")


def stop_list_sql(stop_words: tuple[str, ...] | list[str] | None = None) -> str:
    """The stop list as a SQL literal list, for ``IN (...)`` tests that Spark turns into a hash set.

    Building the test from SQL text is one call into the JVM; building it from Python
    literals is one call per word.
    """
    words = STOP_WORDS if stop_words is None else tuple(stop_words)
    return _quoted(words)


@lru_cache(maxsize=8)
def _quoted(words: tuple[str, ...]) -> str:
    return ", ".join("'" + w.replace("\\", "\\\\").replace("'", "\\'") + "'" for w in words)


def is_stop_word(token: str, stop_words: tuple[str, ...] | list[str] | None = None) -> Column:
    """True when the column named ``token`` holds a stop word (default list when none is given)."""
    return F.expr(f"`{token}` IN ({stop_list_sql(stop_words)})")


def content_tokens(tokens: str, stop_words: tuple[str, ...] | list[str] | None = None) -> Column:
    """The array column named ``tokens`` without its stop words, order and repeats kept."""
    return F.expr(f"filter(`{tokens}`, t -> NOT t IN ({stop_list_sql(stop_words)}))")
