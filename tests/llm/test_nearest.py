import math

import numpy as np

from ranklex.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, id int, score int"


def by_hand(rows, k):
    """Every row compared with every other."""
    ids, unit = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    out = {}
    for i, scores in zip(ids, unit @ unit.T):
        order = [j for j in np.lexsort((ids, -np.round(scores, 12))) if ids[j] != i]
        out[int(i)] = [int(ids[j]) for j in order[:k]]
    return out


def test_recall_on_unrelated_and_close_vectors(spark):
    random = np.random.default_rng(13)
    free = random.standard_normal((4000, 64))
    near = np.repeat(random.standard_normal((100, 64)), 10, axis=0) + 0.3 * random.standard_normal((1000, 64))
    rows = [(i * 3, v.tolist(), 1, 1) for i, v in enumerate(np.concatenate([free, near]))]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest_vectors(table.where("vec_id % 51 = 0"), table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    wanted = by_hand(rows, 5)
    assert set(got) == {i for i in wanted if i % 51 == 0} and all(len(x) == 5 for x in got.values())
    assert np.mean([len(set(found) & set(wanted[q])) / 5 for q, found in got.items()]) > 0.95


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0], 0, 0) for i in range(50, 90)] + [(7, [2.0, 0.0], 0, 0), (7, [2.0, 0.0], 0, 0), (1, [1.0, 1.0], 0, 0), (2, [1e200, 0.0], 0, 0)]
    bad = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    rows += [(100 + i, v, 0, 0) for i, v in enumerate(bad)] + [(None, [1.0, 0.0], 0, 0), (200, [1.0, 0.0, 0.0], 0, 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest_vectors(table, table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
    assert got[50] == [(i, 1.0) for i in (2, 7, 51, 52, 53)]
    assert got[1] == [(i, round(math.sqrt(0.5), 12)) for i in (2, 7, 50, 51, 52)]
    assert set(got) == {1, 2, 7, *range(50, 90)}
    few = table.where("vec_id in (1, 2, 7)")
    assert sorted(r.vec_id for r in nearest_vectors(few, few).where("query_id = 1").collect()) == [2, 7]
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
