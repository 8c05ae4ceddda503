"""Phrases, corrected words and snippets on small corpora, against plain restatements."""

import random

import pytest
from ranklex.operators.collocations import word_collocations
from ranklex.operators.completions import complete, completions, write_completions
from ranklex.operators.spelling import nearest_words

LINES = "doc_id string, file_id long, line_no long, line string"


def edits(a, b):
    """Edit distance by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_all_words(spark):
    draw = random.Random(5)
    letters = "abcé竜𠀀"  # an accent, a CJK character, and one outside the basic plane
    known = {"".join(draw.choices(letters, k=draw.randint(1, 16))): draw.randint(1, 4) for _ in range(900)}
    known["x" * 20000 + "y"] = 1
    unknown = {"x" * 20001, "ab", "a"}
    for word in draw.sample(sorted(known), 300):
        word = list(word[:40])
        for _ in range(draw.randint(1, 3)):
            at = draw.randrange(len(word) + 1)
            word[at : at + draw.randint(0, 1)] = draw.choice(["", draw.choice(letters)])
        unknown.add("".join(word))
    unknown -= {*known, ""}
    wanted = {}
    for word in unknown:
        near = [(edits(word, k), -n, k) for k, n in known.items() if abs(len(k) - len(word)) <= 2 and len(word) < 100]
        near += [(1, -1, "x" * 20000 + "y")] if len(word) == 20001 else []
        near = [x for x in near if x[0] <= 2 and 2 * x[0] < len(word)]
        if near:
            wanted[word] = min(near)
    rows = nearest_words(spark.createDataFrame([(w,) for w in unknown], "term string"), spark.createDataFrame(list(known.items()), "term string, doc_freq long"))
    assert {r.term: (r.distance, -r.doc_freq, r.suggestion) for r in rows.collect()} == wanted
    assert len(wanted) > 150


def test_completions_are_looked_up_by_what_was_typed(spark, tmp_path):
    long = "the quill that wrote the very long book"
    asked = ["Quill  race"] * 3 + ["quill race", "quill", "quill\tpen", "été 𠀀 竜", None, "  ", long, long.upper()]
    asked += [f"quill {c}" for c in "abcdefghijkl"]
    table = str(tmp_path / "completions")
    write_completions(completions(spark.createDataFrame([(q,) for q in asked], "query string")), table)
    typed = lambda text: [(r["rank"], r.completion, r.requests) for r in complete(spark, table, text).collect()]
    assert typed("QUILL") == [(1, "quill race", 4), (2, "quill", 1)] + [(i + 3, f"quill {c}", 1) for i, c in enumerate("abcdefgh")]
    assert typed("quill\tp") == [(1, "quill pen", 1)]
    assert typed("été 𠀀") == typed("é") == [(1, "été 𠀀 竜", 1)]
    assert typed(long[:25]) == [(1, long, 2)] and typed("the quill that wrote no") == []
    assert typed("x") == []
    longest = spark.read.parquet(table).selectExpr("max(length(prefix))").first()[0]
    assert longest == 20


def test_collocations_need_more_than_chance(spark):
    draw = random.Random(7)
    lines = [" ".join(draw.choices("abcdef", k=20)) for _ in range(200)]
    lines += ["Quill race"] * 8 + ["quill, ink", "quill 7 ink", None, "", "quill"] * 5
    found = word_collocations(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    best = max(found, key=lambda r: r.score)
    assert (best.first, best.second, best.pair_count, best.first_count, best.second_count) == ("quill", "race", 8, 8, 8)
    # Other terms part two words, and words drawn at random seldom look bound.
    assert not [r for r in found if "ink" in (r.first, r.second)] and len(found) <= 2
