"""Estimates against exact values, within their stated error allowances."""

import bisect

from ranklex.plans import corpus_queries as cq
from ranklex.plans import request_queries as rq
from ranklex.plans import search_queries as sq
from ranklex.plans import sketch_queries as sk


def test_vocabulary_size_within_two_percent(spark, duck, odd_dir):
    exact = duck(odd_dir).sql(f"SELECT count(*) FROM ({cq.VOCABULARY_SQL})").fetchall()[0][0]
    est = sk.approx_vocabulary_size(spark, odd_dir).first()["distinct_terms"]
    assert abs(est - exact) <= 0.02 * exact


def test_top_terms_within_allowance(spark, duck, odd_dir):
    counts = dict(duck(odd_dir).sql(f"SELECT term, collection_count FROM ({cq.VOCABULARY_SQL})").fetchall())
    ordered = sorted(counts.values(), reverse=True)
    c100 = ordered[min(99, len(ordered) - 1)]
    got = {r["term"]: r["count_estimate"] for r in sk.approx_top_terms(spark, odd_dir).collect()}
    assert len(got) == min(100, len(counts))
    for term, est in got.items():
        assert abs(est - counts[term]) <= 0.01 * counts[term]
        assert counts[term] >= 0.98 * c100
    for term, c in counts.items():
        if c > 1.02 * c100:
            assert term in got


def test_length_quantiles_within_allowance(spark, duck, odd_dir):
    lengths = sorted(r[0] for r in duck(odd_dir).sql(f"SELECT tokens FROM ({sq.DOCUMENT_STATS_SQL})").fetchall())
    for r in sk.approx_doc_length_quantiles(spark, odd_dir).collect():
        q, t = r["quantile"], r["tokens"]
        assert t in lengths
        frac = bisect.bisect_right(lengths, t) / len(lengths)
        assert q - 0.01 <= frac <= q + 0.01


def test_distinct_forms_per_day_within_two_percent(spark, duck, odd_dir):
    exact = dict(
        duck(odd_dir)
        .sql(rq.REQUEST_FORMS_CTES + " SELECT CAST(submitted_at AS DATE) AS day, "
             "count(DISTINCT CASE WHEN len(form) > 0 THEN form END) FROM rq GROUP BY day")
        .fetchall()
    )
    for r in rq.approx_distinct_queries(spark, odd_dir).collect():
        assert abs(r["distinct_forms"] - exact[r["day"]]) <= 0.02 * max(exact[r["day"]], 1)
