"""Tokens on single spaces, kept exactly; carriage returns; line classes; word forms."""

import pytest
from pyspark.sql import functions as F

from landfall.functions.tokens import (empty_token_count, line_class, split_tokens, strip_cr,
                                       token_count)
from landfall.functions.wordforms import fold_word

CASES = [
    ("a  b", ["a", "", "b"]),
    (" a ", ["", "a", ""]),
    ("", [""]),
    ("A\tb a,", ["A\tb", "a,"]),
    ("   ", ["", "", "", ""]),
    ("Kaxo, kaxo", ["Kaxo,", "kaxo"]),
]


@pytest.mark.parametrize("line,tokens", CASES)
def test_split_keeps_empty_tokens(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "value string")
    r = df.select(split_tokens(F.col("value")).alias("t"), token_count(F.col("value")).alias("n"),
                  empty_token_count(F.col("value")).alias("e")).first()
    assert r.t == tokens
    assert r.n == len(tokens)
    assert r.e == sum(1 for t in tokens if t == "")
    assert " ".join(r.t) == line


def test_one_trailing_carriage_return_is_removed(spark):
    df = spark.createDataFrame([("ab\r",), ("ab\r\r",), ("a\rb",), ("ab",)], "value string")
    assert [r.v for r in df.select(strip_cr(F.col("value")).alias("v")).collect()] == \
        ["ab", "ab\r", "a\rb", "ab"]


def test_line_classes_are_exclusive(spark):
    lines = ["", "   ", " a", "a ", "a  b", " a  b", "a b", "\t"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = [r.c for r in df.select(line_class(F.col("value")).alias("c")).collect()]
    assert got == ["empty", "blank", "edge_spaced", "edge_spaced", "doubled_space",
                   "edge_spaced", None, None]


def test_word_forms_fold_case_composition_and_edge_punctuation():
    decomposed = "café"
    assert fold_word("Kaxo,") == fold_word("kaxo") == "kaxo"
    assert fold_word(decomposed) == fold_word("CAFÉ") == "café"
    assert fold_word("«don't»") == "don't"
    assert fold_word("--") == ""
    assert fold_word("\tab!\t") == "ab"
