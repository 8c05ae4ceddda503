"""Physical plans: built-in expressions only, pushed filters, bounded top-k."""

import pytest

from ranklex.operators import index_store
from ranklex.plans import corpus_queries as cq
from ranklex.plans import history_queries as hq
from ranklex.plans import request_queries as rq
from ranklex.plans import search_queries as sq

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_and_request_plans_have_no_python(spark, small_dir):
    for df in (
        cq.corpus_index(spark, small_dir),
        rq.batch_search(spark, small_dir),
        sq.topic_runs(spark, small_dir),
        cq.tokenize(spark, small_dir),
    ):
        plan = executed(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_corpus_is_tokenized_once_per_index(spark, small_dir):
    plan = executed(cq.corpus_index(spark, small_dir))
    # The counts are read from their checkpoint; no tokenizer runs in this plan.
    assert "regexp_extract_all" not in plan


def test_stored_index_search_pushes_the_terms_into_the_scan(spark, small_dir, tmp_path):
    path = str(tmp_path / "index")
    index_store.write_index(cq.corpus_index(spark, small_dir), path)
    hits = index_store.indexed_search(spark, path, "Alpha beta .", 10)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(term," in plan or "PushedFilters: [IsNotNull(term), In(term," in plan


def test_more_text_is_counted_by_more_tasks(spark, tmp_path, monkeypatch):
    spark.range(1000).selectExpr("id AS doc_id", "'two words' AS text").write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(hq, "CHARACTERS_PER_TASK", 90)
    monkeypatch.setattr(hq, "table_index", lambda table, id_col, text_col: table)
    assert hq.table_corpus_index(spark, str(tmp_path)).rdd.getNumPartitions() == 100
