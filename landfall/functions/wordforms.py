"""Case- and form-insensitive word keys.

Spark has no Unicode normalisation function, so this one step runs in Python as an
Arrow-batched pandas UDF. Callers apply it to distinct raw tokens, never per occurrence.
The UDF body is built inside a factory so that it is shipped to executors by value and does
not need this package installed on them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _make_folder():
    import unicodedata

    def edge(ch: str) -> bool:
        return ch.isspace() or unicodedata.category(ch).startswith("P")

    def fold(token: str) -> str:
        w = unicodedata.normalize("NFC", token).lower()
        start, end = 0, len(w)
        while start < end and edge(w[start]):
            start += 1
        while end > start and edge(w[end - 1]):
            end -= 1
        return w[start:end]

    return fold


fold_word = _make_folder()
"""NFC, full lower-casing, then strip leading and trailing punctuation and white space."""


def _make_udf():
    fold = _make_folder()

    def forms(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda t: None if t is None else fold(t))

    # Non-deterministic, so that Spark runs it once even where a filter and the output both use it.
    return F.pandas_udf(forms, "string").asNondeterministic()


_udf = []


def word_form(token: Column) -> Column:
    """The folded word of a token column, computed by an Arrow-batched pandas UDF."""
    if not _udf:
        _udf.append(_make_udf())
    return _udf[0](token)


def _make_line_udf():
    fold = _make_folder()

    def words(lines: pd.Series) -> pd.Series:
        known = {}

        def word(token: str) -> str:
            if token not in known:
                known[token] = fold(token)
            return known[token]

        return lines.map(lambda v: None if v is None else [w for t in v.split(" ") if (w := word(t))])

    return F.pandas_udf(words, "array<string>").asNondeterministic()


_line_udf = []


def line_words(value: Column) -> Column:
    """The folded words of a line in order, without tokens that fold to nothing. Only needed where
    words must keep their places; each distinct token of an Arrow batch is folded once."""
    if not _line_udf:
        _line_udf.append(_make_line_udf())
    return _line_udf[0](value)
