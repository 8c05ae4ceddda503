"""Laws the jobs obey regardless of data."""

import pytest
from pyspark.sql import functions as F

from ranklex.operators import  weights
from ranklex.plans import corpus_queries as cq
from ranklex.plans import history_queries as hq
from ranklex.sources import corpus as corpus_src
from ranklex.sources.tables import load


@pytest.fixture(scope="module")
def odd_index(spark, odd_dir):
    c = cq.corpus(spark, odd_dir)
    idx = cq.index_of(c).cache()
    yield c, idx
    idx.unpersist()


def test_counts_sum_to_tokens_and_doc_freq_is_bounded(spark, odd_dir, odd_index):
    c, idx = odd_index
    tokens = cq.tokenize(spark, odd_dir).count()
    assert idx.agg(F.sum("term_count")).first()[0] == tokens
    n = weights.collection_size(c).first()[0]
    lo, hi = idx.agg(F.min("doc_freq"), F.max("doc_freq")).first()
    assert 1 <= lo and hi <= n


def test_quarantine_and_corpus_account_for_every_line(spark, odd_dir):
    cf, fl = load(spark, odd_dir, "corpus_files"), load(spark, odd_dir, "file_lines")
    kept = corpus_src.read_corpus(cf, fl).where(F.col("line_no").isNotNull()).count()
    assert kept + corpus_src.corpus_quarantine(cf, fl).count() == fl.count()


def test_as_of_after_everything_equals_the_full_index(spark, odd_dir):
    import datetime as dt

    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    a = hq.index_as_of(spark, odd_dir, late)
    b = cq.index_of(cq.corpus(spark, odd_dir)).select("term", "doc_id", "tfidf")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_update_resumes_without_double_counting(spark, odd_dir, tmp_path):
    import datetime as dt

    cf, fl = load(spark, odd_dir, "corpus_files"), load(spark, odd_dir, "file_lines")
    state = str(tmp_path / "state")
    inc = hq.IncrementalIndex(spark, state, cf, fl)
    inc.start(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))
    inc.apply(dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc))
    # A fresh object on the same state folder resumes where the first stopped.
    again = hq.IncrementalIndex(spark, state, cf, fl)
    again.start(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))
    again.apply(dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc))
    again.apply()
    full = cq.index_of(cq.corpus(spark, odd_dir)).select("term", "doc_id", "term_count", "tfidf")
    got = again.index().select("term", "doc_id", "term_count", "tfidf")
    assert len(again.generations()) == 3
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    c = cq.corpus(spark, odd_dir)
    a = weights.count_terms(c)
    b = weights.count_terms(c.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
