"""The term rule: words and the punctuation runs between them."""

import pytest
from pyspark.sql import functions as F

from ranklex.functions.text import normalized, term_form, terms

CASES = [
    ("Quill-Race Mira Love Crocodile", ["quill", "-", "race", "mira", "love", "crocodile"]),
    ("zorp teal zorp", ["zorp", "teal", "zorp"]),
    ("Don't stop", ["don", "'", "t", "stop"]),
    ("pi=3.14", ["pi", "=", "3", ".", "14"]),
    ("snake_case x2", ["snake_case", "x2"]),
    ('he said, "hi!" -- ok', ["he", "said", ', "', "hi", '!" --', "ok"]),
    ("a,\t;b", ["a", ", ;", "b"]),
    ("end.\n(next", ["end", ".", "(", "next"]),
    ("end.\r\n(next", ["end", ".", "(", "next"]),
    ("end.\r(next", ["end", ".", "(", "next"]),
    ("Été für niño", ["été", "für", "niño"]),
    ("中文，测试", ["中文", "，", "测试"]),
    ("a\u0001b", ["a", "b"]),
    ("a&#&#&b", ["a", "&#&#&", "b"]),
    ("x&#", ["x", "&#"]),
    ("café ok", ["café", "ok"]),
    ("  \t ", []),
    ("", []),
]


@pytest.fixture(scope="module")
def tokenized(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    rows = df.select("i", terms("t").alias("terms")).collect()
    return {r["i"]: r["terms"] for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_terms(tokenized, i):
    assert tokenized[i] == CASES[i][1]


def test_null_text_has_no_terms(spark):
    df = spark.createDataFrame([(None,)], "t string")
    row = df.select(terms("t").alias("x"), normalized("t").alias("n")).first()
    assert row["x"] is None and row["n"] is None


def test_normalize_keeps_everything_but_case_and_tab(spark):
    raw = "A\tB\r\u0001 É  é -"
    out = spark.createDataFrame([(raw,)], "t string").select(normalized("t")).first()[0]
    assert out == "a b\r\u0001 é  é -"


def test_multiline_text_tokenizes_like_its_lines(spark):
    text = "One line, here.\r\nTwo -- lines\nthree!\rfour"
    lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    df = spark.createDataFrame([(text,)] + [(x,) for x in lines], "t string")
    rows = [r[0] for r in df.select(terms("t")).collect()]
    assert rows[0] == [t for r in rows[1:] for t in r]


def test_form_ignores_case_spacing_and_order(spark):
    df = spark.createDataFrame([("Foo  bar",), ("bar\tFOO",), (None,), ("  ",)], "q string")
    forms = [r[0] for r in df.select(term_form("q")).collect()]
    assert forms[0] == forms[1] == ["bar", "foo"]
    assert forms[2] == [] and forms[3] == []


def test_term_rule_is_one_builtin_expression(spark):
    df = spark.createDataFrame([("x",)], "t string").select(F.explode(terms("t")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
