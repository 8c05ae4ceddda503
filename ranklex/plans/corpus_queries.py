"""Jobs over a folder of input tables, one function per job.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs
that store output write it under a fresh folder of the checkpoint
directory.  The corpus comes from the file-version tables ``corpus_files``
and ``file_lines`` (see :mod:`ranklex.sources.corpus`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklex.operators import ranking, retrieval, weights
from ranklex.plans import jobs
from ranklex.sources import corpus as corpus_src
from ranklex.sources.tables import load
from ranklex.sources.workspace import stored_table, work_dir

# The topic whose title serves as the sample free-text query.
SAMPLE_TOPIC = 301


def corpus(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return corpus_src.read_corpus(
        load(spark, tables_dir, "corpus_files"), load(spark, tables_dir, "file_lines"), as_of
    )


def counts_of(corp: DataFrame) -> DataFrame:
    return weights.count_terms(corp)


def n_docs(spark: SparkSession, tables_dir: str, as_of=None, files: DataFrame | None = None):
    """N as a scalar-subquery column, from the file listing alone."""
    files = files if files is not None else load(spark, tables_dir, "corpus_files")
    return weights.n_docs_column(corpus_src.documents(files, as_of))


def index_of(corp: DataFrame, n=None) -> DataFrame:
    """Full index (term, doc_id, term_count, tf, doc_freq, idf, tfidf) of a corpus.

    The per-document counts are stored once as a table in the checkpoint
    directory: the weighting join and the document frequencies both read
    them, so the corpus is scanned, deduplicated and tokenized once.
    """
    counts = stored_table(counts_of(corp), "term_counts")
    return weights.weigh(counts, n if n is not None else weights.n_docs_column(corp))


def corpus_index(spark: SparkSession, tables_dir: str, as_of=None, files: DataFrame | None = None) -> DataFrame:
    """The full index of the corpus of a table folder (optionally as of a moment)."""
    files = files if files is not None else load(spark, tables_dir, "corpus_files")
    corp = corpus_src.read_corpus(files, load(spark, tables_dir, "file_lines"), as_of)
    return index_of(corp, n_docs(spark, tables_dir, as_of, files))


def topic_title(spark: SparkSession, tables_dir: str, topic_id: int = SAMPLE_TOPIC) -> str | None:
    rows = load(spark, tables_dir, "topics").where(F.col("topic_id") == topic_id).select("title").take(1)
    return rows[0]["title"] if rows else None


# ----------------------------------------------------------------- corpus


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the current corpus tagged with their document (base name)."""
    return corpus(spark, tables_dir)


def corpus_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines left out of the corpus, with the reason; written as a table and read back."""
    left_out = corpus_src.corpus_quarantine(load(spark, tables_dir, "corpus_files"), load(spark, tables_dir, "file_lines"))
    out = work_dir(spark, "corpus_quarantine")
    left_out.write.parquet(out)
    return spark.read.parquet(out)


def duplicate_base_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents merged from several current files sharing a base name."""
    return corpus_src.duplicate_base_names(load(spark, tables_dir, "corpus_files"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines lower-cased with TABs as spaces."""
    return weights.normalize_text(corpus(spark, tables_dir)).select("doc_id", "file_id", "line_no", "text")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per term occurrence of the corpus, positions from 1 per line."""
    norm = weights.normalize_text(corpus(spark, tables_dir))
    return weights.tokenize(norm, "text", keep=["doc_id", "file_id", "line_no"], position=True)


def collection_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N: distinct documents of the corpus, empty ones included."""
    return weights.collection_size(corpus_src.documents(load(spark, tables_dir, "corpus_files")))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of documents holding each corpus term."""
    return weights.document_frequency(counts_of(corpus(spark, tables_dir)))


def inverse_document_frequency(spark: SparkSession, tables_dir: str, collection_size: int | None = None) -> DataFrame:
    """Each term's document frequency and smoothed rarity weight log10(1 + N / doc_freq).

    N is the corpus's number of documents unless ``collection_size`` states it.
    """
    c = corpus(spark, tables_dir)
    n = n_docs(spark, tables_dir) if collection_size is None else F.lit(collection_size)
    return weights.inverse_document_frequency(counts_of(c), n)


def posting_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted lists: each term with its documents and their term frequencies, by document."""
    return weights.posting_lists(counts_of(corpus(spark, tables_dir)))


def vocabulary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term's total occurrences, document frequency and idf."""
    c = corpus(spark, tables_dir)
    return weights.vocabulary(counts_of(c), n_docs(spark, tables_dir))


def match_query(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    """Index entries matching ``query`` (default: the sample topic's title), with query counts."""
    idx = corpus_index(spark, tables_dir)
    return retrieval.match_query(idx, topic_title(spark, tables_dir) if query is None else query)


# ------------------------------------------------------------------- jobs


def doc_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term occurrences per document, stored as term&#&#&doc<TAB>count lines."""
    out = work_dir(spark, "counts")
    return jobs.doc_word_count_job(corpus(spark, tables_dir), out)


def term_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-scaled term frequencies per document, stored as lines (an existing folder is replaced)."""
    out = work_dir(spark, "tf")
    return jobs.term_frequency_job(corpus(spark, tables_dir), out)


def document_count(spark: SparkSession, tables_dir: str) -> int:
    """N from the file listing (every current file is a document)."""
    return corpus_src.documents(load(spark, tables_dir, "corpus_files")).count()


def tfidf_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The TF-IDF weight of every term in every document, via a stored TF folder."""
    root = work_dir(spark, "tfidf")
    n = document_count(spark, tables_dir)
    return jobs.tfidf_index_job(corpus(spark, tables_dir), f"{root}/index", f"{root}/tf", n_docs=n)


def full_search_run(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    """Counts, tf, index, hits and ranking for ``query`` (default: the sample topic's title), all five stored; returns the ranking."""
    root = work_dir(spark, "full_run")
    n = document_count(spark, tables_dir)
    query = topic_title(spark, tables_dir) if query is None else query
    return jobs.full_search_run(corpus(spark, tables_dir), query, root, n_docs=n)


# ------------------------------------------------ reference SQL (DuckDB)
# Plain SQL restatements of the jobs above over the same tables, used by the
# tests as an independent check.  CORPUS_INDEX_CTES defines, in order: the
# current files, the corpus lines, tokens, counts, N, document frequency and
# the index; each query below selects from them.

CORPUS_INDEX_CTES = r"""
WITH latest AS (
  SELECT path, max(version) AS version FROM corpus_files GROUP BY path
), cur AS (
  SELECT f.file_id, f.path, string_split(f.path, '/')[-1] AS doc_id
  FROM corpus_files f JOIN latest USING (path, version)
  WHERE NOT f.deleted
    AND NOT starts_with(string_split(f.path, '/')[-1], '_')
    AND NOT starts_with(string_split(f.path, '/')[-1], '.')
), lines AS (
  SELECT DISTINCT file_id, line_no, line FROM file_lines
), corpus AS (
  SELECT c.doc_id, l.file_id, l.line_no, l.line FROM lines l JOIN cur c USING (file_id)
  UNION ALL
  SELECT doc_id, file_id, NULL::BIGINT, NULL::VARCHAR FROM cur
  WHERE file_id NOT IN (SELECT file_id FROM file_lines)
), tokens AS (
  SELECT doc_id, unnest(regexp_extract_all(replace(lower(line), chr(9), ' '),
    '[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*|[^\p{L}\p{Nd}_\x00-\x20](?:[^\p{L}\p{Nd}_\r\n]*[^\p{L}\p{Nd}_\x00-\x20])?')) AS term
  FROM corpus
), counts AS (
  SELECT term, doc_id, count(*) AS term_count FROM tokens GROUP BY term, doc_id
), n AS (
  SELECT count(DISTINCT doc_id) AS n_docs FROM corpus
), dfreq AS (
  SELECT term, count(*) AS doc_freq FROM counts GROUP BY term
), tbag AS (
  SELECT topic_id, term, count(*) AS query_count FROM (
    SELECT topic_id, unnest(regexp_extract_all(replace(lower(title), chr(9), ' '),
      '[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*|[^\p{L}\p{Nd}_\x00-\x20](?:[^\p{L}\p{Nd}_\r\n]*[^\p{L}\p{Nd}_\x00-\x20])?')) AS term
    FROM topics) GROUP BY topic_id, term
), idx AS (
  SELECT c.term, c.doc_id, c.term_count, 1 + log10(c.term_count) AS tf, d.doc_freq,
         log10(1 + n.n_docs::DOUBLE / d.doc_freq) AS idf,
         (1 + log10(c.term_count)) * log10(1 + n.n_docs::DOUBLE / d.doc_freq) AS tfidf
  FROM counts c JOIN dfreq d USING (term) CROSS JOIN n
)
"""

READ_CORPUS_SQL = CORPUS_INDEX_CTES + "SELECT doc_id, file_id, line_no, line FROM corpus"
COLLECTION_SIZE_SQL = CORPUS_INDEX_CTES + "SELECT n_docs FROM n"
DOCUMENT_FREQUENCY_SQL = CORPUS_INDEX_CTES + "SELECT term, doc_freq FROM dfreq"
INVERSE_DOCUMENT_FREQUENCY_SQL = CORPUS_INDEX_CTES + (
    "SELECT term, doc_freq, log10(1 + n_docs::DOUBLE / doc_freq) AS idf FROM dfreq CROSS JOIN n"
)
TERM_COUNTS_SQL = CORPUS_INDEX_CTES + "SELECT term, doc_id, term_count FROM counts"
TERM_FREQUENCY_SQL = CORPUS_INDEX_CTES + "SELECT term, doc_id, tf FROM idx"
TFIDF_INDEX_SQL = CORPUS_INDEX_CTES + "SELECT term, doc_id, tfidf FROM idx"
FULL_INDEX_SQL = CORPUS_INDEX_CTES + (
    "SELECT term, doc_id, term_count, tf, doc_freq, idf, tfidf FROM idx"
)
VOCABULARY_SQL = CORPUS_INDEX_CTES + (
    "SELECT term, sum(term_count)::BIGINT AS collection_count, count(*) AS doc_freq,"
    " log10(1 + any_value(n_docs)::DOUBLE / count(*)) AS idf FROM counts CROSS JOIN n GROUP BY term"
)
DUPLICATE_BASE_NAMES_SQL = CORPUS_INDEX_CTES + (
    "SELECT doc_id, count(*) AS files, list_sort(list(path)) AS paths FROM cur"
    " GROUP BY doc_id HAVING count(*) >= 2"
)
MATCH_QUERY_SQL = CORPUS_INDEX_CTES + f"""
SELECT i.term, i.doc_id, i.tfidf, b.query_count FROM idx i JOIN tbag b USING (term) WHERE b.topic_id = {SAMPLE_TOPIC}
"""
FULL_SEARCH_RUN_SQL = CORPUS_INDEX_CTES + f"""
, hits AS (SELECT doc_id, sum(tfidf * query_count) AS score FROM idx JOIN tbag USING (term)
           WHERE topic_id = {SAMPLE_TOPIC} GROUP BY doc_id)
SELECT row_number() OVER (ORDER BY round(score, 10) DESC, doc_id) AS position, doc_id, score FROM hits
"""
TOKENIZE_SQL = CORPUS_INDEX_CTES + """
, norm AS (SELECT doc_id, file_id, line_no,
    regexp_extract_all(replace(lower(line), chr(9), ' '),
      '[\\p{L}\\p{Nd}_][\\p{L}\\p{Nd}\\p{Mn}_]*|[^\\p{L}\\p{Nd}_\\x00-\\x20](?:[^\\p{L}\\p{Nd}_\\r\\n]*[^\\p{L}\\p{Nd}_\\x00-\\x20])?') AS t
  FROM corpus)
SELECT doc_id, file_id, line_no, unnest(range(1, len(t) + 1)) AS position, unnest(t) AS term FROM norm
"""
NORMALIZE_TEXT_SQL = CORPUS_INDEX_CTES + (
    "SELECT doc_id, file_id, line_no, replace(lower(line), chr(9), ' ') AS text FROM corpus"
)
POSTING_LISTS_SQL = CORPUS_INDEX_CTES + """
SELECT term, count(*) AS doc_freq, list_sort(list({'doc_id': doc_id, 'tf': tf})) AS postings FROM idx GROUP BY term
"""
CORPUS_QUARANTINE_SQL = CORPUS_INDEX_CTES + """
, all_latest AS (
  SELECT f.path, f.file_id AS latest_id, f.deleted FROM corpus_files f JOIN latest USING (path, version)
), tagged AS (
  SELECT f.file_id,
         CASE WHEN starts_with(string_split(f.path, '/')[-1], '_') OR starts_with(string_split(f.path, '/')[-1], '.') THEN 'hidden'
              WHEN a.deleted THEN 'deleted'
              WHEN f.file_id <> a.latest_id THEN 'superseded' END AS reason
  FROM corpus_files f JOIN all_latest a USING (path)
), numbered AS (
  SELECT l.file_id, l.line_no, t.reason,
         row_number() OVER (PARTITION BY l.file_id, l.line_no) AS copy
  FROM file_lines l JOIN tagged t USING (file_id)
)
SELECT file_id, line_no, coalesce(reason, 'repeat') AS reason FROM numbered
WHERE reason IS NOT NULL OR copy > 1
"""
