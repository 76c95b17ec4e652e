"""Line and token expressions for the note stream.

A token is a piece between single spaces (U+0020): doubled, leading or trailing spaces give
empty tokens and an empty line gives one empty token. Tabs, case and punctuation stay inside
tokens. All of these are JVM built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_cr(value: Column) -> Column:
    """Remove one trailing carriage return, the rest of a CRLF line break."""
    return F.regexp_replace(value, r"\r\z", "")


def split_tokens(value: Column, pattern: str = " ") -> Column:
    """Split a line on the separator pattern (a Java regex), keeping empty tokens."""
    return F.split(value, pattern, -1)


def token_count(value: Column) -> Column:
    """Number of tokens of a line: one more than its number of spaces."""
    return F.length(value) - F.length(F.replace(value, F.lit(" "), F.lit(""))) + 1


def empty_token_count(value: Column) -> Column:
    """Number of empty tokens of a line."""
    return F.size(F.filter(split_tokens(value), lambda t: t == ""))


def line_class(value: Column) -> Column:
    """Spacing class of a line: empty, blank (only spaces), edge_spaced (starts or ends with a
    space) or doubled_space (two spaces in a row inside); null for a clean line."""
    return (F.when(value == "", F.lit("empty"))
            .when(value.rlike("^ +$"), F.lit("blank"))
            .when(value.startswith(" ") | value.endswith(" "), F.lit("edge_spaced"))
            .when(value.contains("  "), F.lit("doubled_space")))
