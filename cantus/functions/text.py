"""Column expressions for cleaning and tokenising catalog text.

All of these are built-in Spark SQL expressions, so they run inside whole-stage code
generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters stripped from both ends of a text: every Unicode White_Space character plus
#: the separators U+001C to U+001F, the set Python's ``str.strip()`` removes.
EDGE_WHITESPACE_CLASS = (
    "[\\t\\n\\u000B\\f\\r\\u001C-\\u001F \\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

#: The six ASCII white-space characters flow A splits on: space, \t, \n, \x0B, \f, \r.
ASCII_WHITESPACE_CLASS = "[ \\t\\n\\u000B\\f\\r]"

#: A flow B token: a run of two or more Unicode letters, Unicode digits or underscores.
WORD_TOKEN_PATTERN = "[\\p{L}\\p{N}_]{2,}"

#: Default cut of a cleaned text, in code points.
MAX_CHARS = 2000


def strip_edges(text: Column) -> Column:
    """Remove leading and trailing white space (see :data:`EDGE_WHITESPACE_CLASS`)."""
    leading = F.regexp_replace(text, "^" + EDGE_WHITESPACE_CLASS + "+", "")
    return F.regexp_replace(leading, EDGE_WHITESPACE_CLASS + "+$", "")


def clean_text(text: Column, max_chars: int | None = None) -> Column:
    """Strip the edges of ``text``, then keep its first ``max_chars`` code points.

    Stripping comes first, so a text of white space only becomes ``''``. ``None`` keeps
    the whole text.
    """
    stripped = strip_edges(text.cast("string"))
    if max_chars is None:
        return stripped
    return F.substring(stripped, 1, max_chars)


def is_present(value: Column) -> Column:
    """True when a string is neither null nor empty (an empty CSV field means missing)."""
    return value.isNotNull() & (F.length(value) > 0)


def display_label(artist: Column, song: Column) -> Column:
    """The picker label ``artist - song``; null when either part is null."""
    return F.concat(artist, F.lit(" - "), song)


def split_whitespace(text: Column) -> Column:
    """Lower-case ``text`` and split it at every single ASCII white-space character.

    Adjacent separators give empty tokens, which are kept; trailing empty tokens are
    dropped and ``''`` gives ``['']``, as Java's ``String.split`` does.
    """
    lowered = F.lower(text)
    trimmed = F.regexp_replace(lowered, ASCII_WHITESPACE_CLASS + r"+\z", "")
    parts = F.split(trimmed, ASCII_WHITESPACE_CLASS, -1)
    only_separators = (F.length(lowered) > 0) & (F.length(trimmed) == 0)
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(parts)


def word_tokens(text: Column) -> Column:
    """Lower-case ``text`` and extract every maximal run of two or more word characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_TOKEN_PATTERN), 0)


def remove_words(tokens: Column, words: list[str]) -> Column:
    """Drop every token found in ``words``; order and repeats of the others stay."""
    stop = F.array(*[F.lit(w) for w in sorted(set(words))])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def drop_stop_words(rows: DataFrame, column: str, words: list[str]) -> DataFrame:
    """Rows of ``rows`` whose ``column`` is not one of ``words``.

    A broadcast anti-join against the (fixed, small) word list runs as a generated hash
    join, much faster than a per-token scan of the list.
    """
    spark = rows.sparkSession
    literal = F.array(*[F.lit(w) for w in sorted(set(words))])
    stop = spark.range(1).select(F.explode(literal).alias(column))
    return rows.join(F.broadcast(stop), column, "left_anti")
