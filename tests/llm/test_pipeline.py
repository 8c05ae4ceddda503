import corpus_pipeline
from ranklex.llm.jobs import SHARDS


def test_a_cut_passage_leaves_the_rest_in_any_script(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    rest = {1: "Это чистый текст.", 2: "这是干净的文字。", 3: "هذا نص نظيف", 4: "plain text", 5: "。 … —", 6: ""}
    rows = [(i, f"{text} {passage}", 0) for i, text in rest.items()]
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text.strip() for r in corpus_pipeline.cut_benchmark_passages(spark, docs, str(tmp_path)).collect()}
    assert got == {i: rest[i] for i in (1, 2, 3, 4)}


def test_stages_keep_the_columns_and_invent_no_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == [*docs.columns, "shard"]
    rows = out.collect()
    assert rows and {r.doc_id for r in rows} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(0 <= r.shard < SHARDS and r.text for r in rows)
    assert len({(r.doc_id, r.shard) for r in rows}) == len({r.doc_id for r in rows})
    assert len({r.text for r in rows}) == len({r.doc_id for r in rows})
