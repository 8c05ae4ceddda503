"""Query expansion in rounds against a plain-Python restatement (made-up corpus)."""

import math
import random

import pytest

from ranklex.operators import weights
from ranklex.plans import search_queries as sq


def python_index(docs):
    import re

    word = re.compile(r"\w+")
    counts = {}
    for d, text in docs:
        for t in word.findall(text.lower()):
            counts[(t, d)] = counts.get((t, d), 0) + 1
    n = len({d for d, _ in docs})
    df = {}
    for t, _ in counts:
        df[t] = df.get(t, 0) + 1
    return {(t, d): (1 + math.log10(c)) * math.log10(1 + n / df[t]) for (t, d), c in counts.items()}


def python_feedback(index, query, rounds=2, r=5, e=5, depth=100):
    bag = {}
    for t in query.lower().split():
        bag[t] = bag.get(t, 0) + 1

    def rank(b):
        scores = {}
        for (t, d), w in index.items():
            if t in b:
                scores[d] = scores.get(d, 0.0) + w * b[t]
        return sorted(scores.items(), key=lambda x: (-round(x[1], 10), x[0]))

    for _ in range(rounds):
        hits = rank(bag)
        if not hits:
            break
        top = {d for d, _ in hits[:r]}
        sums = {}
        for (t, d), w in index.items():
            if d in top and t not in bag:
                sums[t] = sums.get(t, 0.0) + w
        for t, _ in sorted(sums.items(), key=lambda x: (-round(x[1], 10), x[0]))[:e]:
            bag[t] = 1
    return rank(bag)[:depth]


@pytest.mark.parametrize("seed", [3, 11])
def test_feedback_matches_python(spark, seed):
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(60)]
    docs = [(f"d{i:03d}", " ".join(rnd.choice(vocab[: 10 + i % 50]) for _ in range(rnd.randint(3, 30)))) for i in range(80)]
    corpus = spark.createDataFrame(docs, "doc_id string, line string")
    index = weights.tfidf_index(corpus)
    query = "w1 w2 w1 w7"
    got = [(r["doc_id"], r["score"]) for r in sq.pseudo_relevance_feedback_run(index, query).orderBy("position").collect()]
    want = python_feedback(python_index(docs), query)
    assert [d for d, _ in got] == [d for d, _ in want]
    for (_, a), (_, b) in zip(got, want):
        assert a == pytest.approx(b, rel=1e-9)
