"""A stored index that searches read instead of the corpus.

The index is written as Parquet, range-partitioned and sorted by
(term, doc_id).  Each file and row group then covers a narrow, disjoint
range of terms, so a search's literal ``term IN (...)`` filter is checked
against Parquet min/max statistics and skips nearly every row group: a query
reads its terms' postings, not the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklex.operators import ranking, retrieval

INDEX_COLUMNS = ["term", "doc_id", "term_count", "tf", "doc_freq", "idf", "tfidf"]
ROWS_PER_FILE = 10_000_000


def write_index(index: DataFrame, path: str, mode: str = "errorifexists", partitions: int | None = None) -> None:
    """Store ``index`` at ``path`` sorted by term.

    ``mode='errorifexists'`` (default) fails on an existing table,
    ``'overwrite'`` replaces it.  Unless ``partitions`` is given, the files
    follow the size of the index: adaptive execution merges small ranges of
    terms, and no file takes more than ``ROWS_PER_FILE`` rows.
    """
    number = [] if partitions is None else [partitions]
    cols = [c for c in INDEX_COLUMNS if c in index.columns] + [c for c in index.columns if c not in INDEX_COLUMNS]
    (
        index.select(*cols)
        .repartitionByRange(*number, "term", "doc_id")
        .sortWithinPartitions("term", "doc_id")
        .write.mode(mode)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .parquet(path)
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def indexed_search(spark: SparkSession, path: str, query: str | None, k: int | None = None) -> DataFrame:
    """(position, doc_id, score) of ``query`` against a stored index.

    With ``k`` the first k hits, otherwise all hits in order.
    """
    hits = retrieval.search(read_index(spark, path), query)
    if k is not None:
        return ranking.top_k(hits, k).select("position", "doc_id", "score")
    return ranking.rank_all(hits, tie_digits=10).select("position", "doc_id", "score")
