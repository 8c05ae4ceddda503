import math

import numpy as np

from ranklex.llm.near_vectors import near_vector_groups

SCHEMA = "vec_id long, embedding array<double>, label int"


def by_hand(rows, threshold):
    """Every pair of rows compared."""
    usable = [(i, np.array(v), l) for i, v, l in rows if l is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links, group = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    near = [
        (a, b) for n, (a, x, l) in enumerate(usable) for b, y, m in usable[:n]
        if l == m and len(x) == len(y) and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= threshold
    ]
    for a, b in near:
        links[a] += 1
        links[b] += 1
    for _ in rows:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (links[i], group[i]) for i in links}


def test_equals_comparing_all_pairs(spark):
    random = np.random.default_rng(3)
    rows = []
    for centre in random.standard_normal((40, 24)):
        for spread in (0, 0, 0.02, 0.05, 0.1, 0.15, 0.2):
            rows.append((len(rows) * 7 % 1009, (centre + spread * random.standard_normal(24)).tolist(), len(rows) % 5 // 4))
    rows += [(2000 + i, v, 1) for i, v in enumerate([None, [], [0.0] * 24, [1.0, None], [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0], [-0.0, 1.0], [0.0, 1.0]])]
    rows += [(3000, [1.0, 2.0], None)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vector_groups(spark.createDataFrame(rows, SCHEMA), 0.93).collect()}
    wanted = by_hand(rows, 0.93)
    assert len(got) == len(rows)
    assert [i for i in wanted if got[i] != wanted[i]] == []


def test_large_group_in_stripes(spark):
    # 2,500 vectors around one direction, all closer to one another than the threshold.
    random = np.random.default_rng(4)
    vectors = np.eye(16)[0] + 0.005 * random.standard_normal((2500, 16))
    rows = [(i + 10, v.tolist(), 1) for i, v in enumerate(vectors)]
    got = near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(2499, 10)}


def test_repeated_ids_and_empty_table(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 0, None), (1, 1, 1), (1, 1, 1)]
    assert near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0
