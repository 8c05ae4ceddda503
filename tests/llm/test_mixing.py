import random

from ranklex.llm.mixing import mix_sources


def targets_by_hand(sizes, weights, most):
    """Share all words by weight, again and again, fixing the sources that would pass their limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, left = {}, float(sum(sizes.values()))
    while True:
        free = [s for s in names if s not in fixed]
        level = left / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if level * weight[s] > most * sizes[s] + 1e-9]
        if not over:
            return fixed | {s: level * weight[s] for s in free}
        for s in over:
            fixed[s] = float(most * sizes[s])
            left -= fixed[s]


def test_every_source_ends_within_half_a_document_of_its_target(spark):
    draw = random.Random(14)
    rows = []
    for source, n in {"a": 3, "b": 400, "c": 1, None: 60, "d": 9, "é": 30}.items():
        rows += [(len(rows) + i, "w " * draw.choice([1, 5, 40, 900]), source) for i in range(n)]
    rows += [(5000, None, "a"), (5001, " \t", "b")]
    sizes, largest = {}, {}
    for _, text, source in rows:
        n = len((text or "").split())
        sizes[source] = sizes.get(source, 0) + n
        largest[source] = max(largest.get(source, 0), n)
    wanted, taken = targets_by_hand(sizes, [5, 2, 1], 3), dict.fromkeys(sizes, 0)
    for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), [5, 2, 1]).collect():
        assert abs(r.target - wanted[r.source]) < 1e-6 and r.taken == r.copies * r.size and r.copies <= 3
        taken[r.source] += r.taken
    assert all(abs(taken[s] - wanted[s]) <= largest[s] / 2 for s in sizes)
