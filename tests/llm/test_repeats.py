import hashlib
import random
from collections import Counter

from ranklex.llm.repeats import remove_repeats


def by_hand(texts, window):
    """Every window of every text, counted in a dictionary."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone.update(range(i, i + window))
        spans = sum(i - 1 not in gone for i in gone)
        kept = bytes(b for i, b in enumerate(d) if i not in gone)
        out.append((len(d), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def found(spark, texts, window):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = remove_repeats(rows, window).orderBy("doc_id").collect()
    return [(r.n_bytes, sum(e - f for f, e in r.spans), len(r.spans), r.kept_sha256) for r in out]


def test_equals_counting_every_window(spark):
    # Made-up texts: letters, passages of random lengths around the window, copies, runs of one letter.
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    shared = [word(n) for n in (70, 79, 80, 81, 120, 400)]
    texts = [None, "", "x", "a" * 300, "ab" * 200, word(5000)]
    for _ in range(60):
        texts.append("".join(rng.choice([word(rng.randint(0, 90)), rng.choice(shared)]) for _ in range(rng.randint(1, 6))))
    texts += texts[6:20] + [shared[5]] * 3
    changed = list(texts[5])
    changed[1000] = changed[2100] = "Z"
    texts.append("".join(changed))
    assert found(spark, texts, 80) == by_hand(texts, 80)


def test_string_next_to_itself_and_across_texts(spark):
    # "p" and "q" stand for passages; no string may be built from the end of one text and the start of the next.
    p, q = "0123456789" * 6, "abcdefghijk" * 5 + "lmnop"
    texts = [p[:40], p[40:], p[:40] + p[40:], q + "-" + q]
    assert found(spark, texts, 60) == by_hand(texts, 60)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
