"""What clicks say: outcomes of single clicks, the click model and related queries, against plain restatements."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from ranklex.operators.clicks import attribute_clicks, click_model, page_views
from ranklex.operators.related import related_queries

SHOWN = dt.datetime(2026, 3, 1, 12)
PAGES = "request_id long, shown_at timestamp, docs array<string>"
CLICKS = "click_id long, request_id long, doc_name string, clicked_at timestamp"


def test_clicks_belong_to_a_page_or_have_a_reason(spark):
    pages = [(1, SHOWN, ["a", None, "b", "a"]), (1, SHOWN, ["a", None, "b", "a"]), (2, SHOWN, None), (3, SHOWN, [])]
    after = lambda seconds: SHOWN + dt.timedelta(seconds=seconds)
    clicks = [
        (1, 1, "b", after(2.5)), (1, 1, "b", after(2.5)), (2, 1, "a", after(-3)), (3, 1, "A", after(1)), (4, 1, "a", after(3600)),
        (5, 1, "a", after(3600.000001)), (6, 2, "a", after(1)), (7, 3, "a", after(1)), (8, 4, "a", after(1)), (9, 1, "A", after(9999)),
    ]
    found = attribute_clicks(spark.createDataFrame(pages, PAGES), spark.createDataFrame(clicks, CLICKS)).collect()
    assert len(found) == 9
    assert {r.click_id: (r.position, r.wait_seconds) for r in found if r.reason is None} == {1: (3, 2.5), 2: (1, -3.0), 4: (1, 3600.0)}
    off = "not on the page"
    assert {r.click_id: r.reason for r in found if r.reason} == {3: off, 5: "over an hour apart", 6: off, 7: off, 8: "no page", 9: off}
    places = page_views(spark.createDataFrame(pages, PAGES)).collect()
    assert sorted((r.request_id, r.doc_name, r.position) for r in places) == [(1, "a", 1), (1, "b", 3)]


def test_click_model_equals_going_through_every_view(spark):
    draw = random.Random(3)
    good = {(q, d): draw.random() for q in range(6) for d in "abcdefgh"}
    views = []
    for _ in range(900):
        q = draw.randrange(6)
        for position, d in enumerate(draw.sample("abcdefgh", 5), 1):
            views.append((q, d, position, draw.random() < good[q, d] / position))
    r, e = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
    for _ in range(20):
        suits, looked, seen, shown = Counter(), Counter(), Counter(), Counter()
        for q, d, p, clicked in views:
            a, b = r[q, d], e[p]
            suits[q, d] += 1 if clicked else a * (1 - b) / (1 - a * b)
            looked[p] += 1 if clicked else b * (1 - a) / (1 - a * b)
            seen[q, d] += 1
            shown[p] += 1
        r.update({k: (1 + suits[k]) / (2 + n) for k, n in seen.items()})
        e.update({p: looked[p] / n for p, n in shown.items()})
    table, chances = click_model(spark.createDataFrame(views, "query long, doc string, position long, clicked boolean"), ["query", "doc"])
    rows = table.collect()
    assert chances == pytest.approx(dict(e)) and {(x.query, x.doc): x.relevance for x in rows} == pytest.approx(dict(r))
    assert {(x.query, x.doc): x.views for x in rows} == seen
    # Lower positions are looked at less, as in the made-up clicks.
    assert chances[1] > chances[2] > chances[5]


def test_click_model_of_no_views(spark):
    table, chances = click_model(spark.createDataFrame([], "query long, position long, clicked boolean"), ["query"])
    assert table.count() == 0 and chances == {}


def test_related_queries_equal_comparing_all(spark):
    draw = random.Random(4)
    # Most queries have clicks on one document; a third of all on the first.
    vectors = {}
    for i in range(150):
        docs = draw.choices(range(12), [12] + [2] * 11, k=1 if draw.random() < 0.7 else 3)
        vectors[f"w{i % 7}\nq{i}"] = {f"d{d}": draw.randint(1, 3) for d in docs}
    size = {q: draw.randint(1, 4) for q in vectors}
    length = {q: math.sqrt(sum(n * n for n in v.values())) for q, v in vectors.items()}
    wanted = {}
    for q, v in vectors.items():
        near = []
        for o, w in vectors.items():
            dot = sum(n * w.get(d, 0) for d, n in v.items())
            if o != q and dot:
                near.append((-round(dot / length[q] / length[o], 9), -size[o], o.split("\n"), o))
        wanted.update({(q, i): x[3] for i, x in enumerate(sorted(near)[:10], 1)})
    clicks = [(q, d, n) for q, v in vectors.items() for d, n in v.items()]
    got = related_queries(spark.createDataFrame(clicks, "query string, doc_name string, n long"), spark.createDataFrame(list(size.items()), "query string, requests long"))
    assert {(r.query, r["rank"]): r.related for r in got.collect()} == wanted
