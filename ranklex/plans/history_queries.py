"""The index through time: as of a past moment, drift since then, and
incremental maintenance from file versions written after it.

The corpus as of a moment T uses, for each path, its highest version among
the rows written by T (clock skew can make a higher version carry an
earlier time; the highest version still wins).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklex.operators import weights
from ranklex.operators.segments import SegmentedIndex
from ranklex.plans.corpus_queries import CORPUS_INDEX_CTES, corpus, corpus_index, counts_of, index_of, n_docs
from ranklex.sources import corpus as corpus_src
from ranklex.sources.tables import load
from ranklex.sources.workspace import stored_table, work_dir

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
UPDATE_FROM = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
#: Text whose terms one task counts, in characters, but for a single larger document.
CHARACTERS_PER_TASK = 16_000_000


def index_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The index as it stood at ``as_of``."""
    return corpus_index(spark, tables_dir, as_of).select("term", "doc_id", "tfidf")


def idf_drift(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per term: doc_freq and idf at ``as_of`` and now (0 / NULL where absent)."""
    before_c = corpus(spark, tables_dir, as_of)
    after_c = corpus(spark, tables_dir)
    before = weights.inverse_document_frequency(counts_of(before_c), n_docs(spark, tables_dir, as_of))
    after = weights.inverse_document_frequency(counts_of(after_c), n_docs(spark, tables_dir))
    both = before.select("term", F.col("doc_freq").alias("b_df"), F.col("idf").alias("idf_before")).join(
        after.select("term", F.col("doc_freq").alias("a_df"), F.col("idf").alias("idf_after")), "term", "full_outer"
    )
    return both.select(
        "term",
        F.coalesce("b_df", F.lit(0)).cast("bigint").alias("doc_freq_before"),
        F.coalesce("a_df", F.lit(0)).cast("bigint").alias("doc_freq_after"),
        "idf_before",
        "idf_after",
    )


def _utc(moment: dt.datetime) -> dt.datetime:
    return moment.replace(tzinfo=dt.timezone.utc) if moment.tzinfo is None else moment


def _micros(moment: dt.datetime) -> int:
    delta = _utc(moment) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return delta // dt.timedelta(microseconds=1)


def _from_micros(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


class IncrementalIndex:
    """An index of a table folder's corpus, brought forward from moment to moment.

    :meth:`start` takes in the corpus as of a moment, :meth:`apply` the file versions
    written since.  Each reads the lines of the files that became current, and no
    others.  Both skip what the index already holds, so a stopped run can be
    repeated.  See :class:`ranklex.operators.segments.SegmentedIndex`.
    """

    def __init__(self, spark: SparkSession, state_dir: str, corpus_files: DataFrame, file_lines: DataFrame):
        self.segments = SegmentedIndex(spark, state_dir)
        self.corpus_files = corpus_files
        self.file_lines = file_lines

    def generations(self) -> list[tuple[int, dt.datetime]]:
        """(number, moment up to which it was applied) of every update."""
        return [(first, _from_micros(until)) for first, last, until in self.segments.log() if until is not None]

    def _take_in(self, update: int, versions: DataFrame, until: dt.datetime) -> None:
        current = corpus_src.current_files(self.corpus_files, until).join(versions, "file_id", "left_semi")
        lines = self.file_lines.join(current, "file_id", "left_semi").select("file_id", "line_no", "line").distinct()
        self.segments.add(update, versions, lines, _micros(until))

    def start(self, as_of: dt.datetime) -> None:
        """Take in the corpus as of ``as_of`` (skipped if the index exists)."""
        if not self.generations():
            self._take_in(0, self.corpus_files.where(F.col("modified_at") <= F.lit(as_of)), as_of)

    def apply(self, until: dt.datetime | None = None) -> None:
        """Take in every version written after the last applied moment, up to ``until``."""
        update, applied = self.generations()[-1]
        changed = self.corpus_files.where(F.col("modified_at") > F.lit(applied))
        if until is None:
            latest = changed.agg(F.max(F.unix_micros("modified_at"))).first()[0]
            until = _from_micros(latest) if latest is not None else applied
        until = _utc(until)
        if until > applied:
            self._take_in(update + 1, changed.where(F.col("modified_at") <= F.lit(until)), until)

    def index(self) -> DataFrame:
        return self.segments.index()


def incremental_index_update(spark: SparkSession, tables_dir: str, start: dt.datetime = UPDATE_FROM) -> DataFrame:
    """Index as of ``start``, then brought current by the later file versions."""
    inc = IncrementalIndex(
        spark, work_dir(spark, "incremental"), load(spark, tables_dir, "corpus_files"), load(spark, tables_dir, "file_lines")
    )
    inc.start(start)
    inc.apply()
    return inc.index().select("term", "doc_id", "term_count", "tfidf")


# ------------------------------------------------------- table corpora


def table_index(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(term, id, tfidf) of a table whose rows are (parts of) documents.

    All rows of one id form its document; NULL or blank text adds no terms
    but the id still counts toward N.  The counts are stored once for
    the document frequencies and the weights.
    """
    counts = stored_table(weights.count_terms(table, id_col, text_col), "term_counts")
    return weights.weigh(counts, weights.n_docs_column(table, id_col), id_col).select("term", id_col, "tfidf")


def table_corpus_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of the ``documents`` table: one document per doc_id.

    Texts are dealt out by id before they are tokenized; the counts are then
    complete in their task and need no shuffle of their own.  The number of tasks
    follows the length of the texts, so that the terms that one holds stay bounded.
    """
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-characters // CHARACTERS_PER_TASK))
    return table_index(docs.repartition(tasks, "doc_id"), "doc_id", "text")


def conversation_corpus_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of ``conversations``: each conversation pooled from all its turns."""
    conv = load(spark, tables_dir, "conversations").select("conv_id", "text")
    return table_index(conv, "conv_id", "text")


# ------------------------------------------------ reference SQL (DuckDB)



def _as_of_ctes(moment: dt.datetime) -> str:
    ts = moment.strftime("%Y-%m-%d %H:%M:%S")
    return CORPUS_INDEX_CTES.replace(
        "FROM corpus_files", f"FROM (SELECT * FROM corpus_files WHERE modified_at <= TIMESTAMPTZ '{ts}+00')"
    )


INDEX_AS_OF_SQL = _as_of_ctes(AS_OF) + "SELECT term, doc_id, tfidf FROM idx"
IDF_DRIFT_SQL = f"""
WITH b AS (
{_as_of_ctes(AS_OF)}
SELECT d.term, d.doc_freq, log10(1 + n.n_docs::DOUBLE / d.doc_freq) AS idf FROM dfreq d CROSS JOIN n
), a AS (
{CORPUS_INDEX_CTES}
SELECT d.term, d.doc_freq, log10(1 + n.n_docs::DOUBLE / d.doc_freq) AS idf FROM dfreq d CROSS JOIN n
)
SELECT coalesce(b.term, a.term) AS term, coalesce(b.doc_freq, 0) AS doc_freq_before,
       coalesce(a.doc_freq, 0) AS doc_freq_after, b.idf AS idf_before, a.idf AS idf_after
FROM b FULL OUTER JOIN a ON a.term = b.term
"""
INCREMENTAL_INDEX_UPDATE_SQL = CORPUS_INDEX_CTES + "SELECT term, doc_id, term_count, tfidf FROM idx"

TABLE_CORPUS_INDEX_SQL = r"""
WITH tokens AS (
  SELECT doc_id, unnest(regexp_extract_all(replace(lower(text), chr(9), ' '),
    '[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*|[^\p{L}\p{Nd}_\x00-\x20](?:[^\p{L}\p{Nd}_\r\n]*[^\p{L}\p{Nd}_\x00-\x20])?')) AS term
  FROM documents
), counts AS (SELECT term, doc_id, count(*) AS c FROM tokens GROUP BY ALL),
d AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
n AS (SELECT count(DISTINCT doc_id) AS n FROM documents)
SELECT term, doc_id, (1 + log10(c)) * log10(1 + n::DOUBLE / df) AS tfidf FROM counts JOIN d USING (term) CROSS JOIN n
"""
CONVERSATION_CORPUS_INDEX_SQL = (
    TABLE_CORPUS_INDEX_SQL.replace("doc_id", "conv_id").replace("FROM documents", "FROM conversations")
)
