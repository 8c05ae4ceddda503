"""Term statistics and TF-IDF weights as DataFrame transformations.

Definitions (all logarithms base 10):

* ``term_count(t, d)``  occurrences of term t in document d
* ``tf(t, d)``          ``1 + log10(term_count)``
* ``N``                 number of documents, empty ones included
* ``doc_freq(t)``       number of documents holding t
* ``idf(t)``            ``log10(1 + N / doc_freq)`` with real division
* ``tfidf(t, d)``       ``tf * idf``, no length normalization

Any DataFrame with a document key and a text column is a corpus; one
document may span many rows (lines, turns, files).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklex.functions.text import normalized, terms_of_normalized


def normalize_text(corpus: DataFrame, text_col: str = "line", out_col: str = "text") -> DataFrame:
    """Lower-case ``text_col`` and turn TABs into spaces, as ``out_col``."""
    cols = [c for c in corpus.columns if c != text_col]
    return corpus.select(*cols, normalized(text_col).alias(out_col))


def tokenize(
    corpus: DataFrame,
    text_col: str = "text",
    keep: list[str] | None = None,
    position: bool = False,
    normalize: bool = False,
) -> DataFrame:
    """One row per term occurrence: ``keep`` columns, [position,] term.

    ``text_col`` is normalized text unless ``normalize`` is set.  Positions
    count from 1 within each row's text.  NULL or blank text gives no rows.
    """
    keep = keep if keep is not None else [c for c in corpus.columns if c != text_col]
    text = normalized(text_col) if normalize else F.col(text_col)
    arr = terms_of_normalized(text)
    if position:
        return corpus.select(*keep, F.posexplode(arr).alias("_pos", "term")).select(
            *keep, (F.col("_pos") + 1).cast("bigint").alias("position"), "term"
        )
    return corpus.select(*keep, F.explode(arr).alias("term"))


def term_counts(tokens: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """(term, doc, term_count): occurrences per term and document.

    A partial aggregate runs before the shuffle, so each task ships one row
    per distinct (term, doc) it saw instead of one row per token.
    """
    return tokens.groupBy("term", doc_col).agg(F.count("*").alias("term_count"))


def count_terms(corpus: DataFrame, doc_col: str = "doc_id", text_col: str = "line") -> DataFrame:
    """Raw-text corpus to (term, doc, term_count)."""
    return term_counts(tokenize(corpus, text_col, keep=[doc_col], normalize=True), doc_col)


def collection_size(corpus: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """One row, ``n_docs``: distinct documents, those without terms included."""
    return corpus.agg(F.countDistinct(doc_col).alias("n_docs"))


def n_docs_column(corpus: DataFrame, doc_col: str = "doc_id") -> Column:
    """N as a scalar-subquery column, evaluated once for the whole plan."""
    return collection_size(corpus, doc_col).scalar()


def tf_column(count: str | Column = "term_count") -> Column:
    c = F.col(count) if isinstance(count, str) else count
    return (F.lit(1.0) + F.log10(c.cast("double"))).alias("tf")


def idf_column(n_docs: Column, doc_freq: str | Column = "doc_freq") -> Column:
    d = F.col(doc_freq) if isinstance(doc_freq, str) else doc_freq
    return F.log10(F.lit(1.0) + n_docs.cast("double") / d.cast("double"))


def term_frequency(counts: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """(term, doc, tf) from counts."""
    return counts.select("term", doc_col, tf_column())


def document_frequency(counts: DataFrame) -> DataFrame:
    """(term, doc_freq): number of documents holding each term."""
    return counts.groupBy("term").agg(F.count("*").alias("doc_freq"))


def inverse_document_frequency(counts: DataFrame, n_docs: Column) -> DataFrame:
    """(term, doc_freq, idf) for every term."""
    return document_frequency(counts).select(
        "term", "doc_freq", idf_column(n_docs).alias("idf")
    )


def weigh(counts: DataFrame, n_docs: Column, doc_col: str = "doc_id") -> DataFrame:
    """The full index: term, doc, term_count, tf, doc_freq, idf, tfidf.

    Document frequency is an aggregate joined back on ``term``; a term held
    by most documents is one hot join key, which adaptive execution splits
    (skew join) instead of sending all its postings to one task.
    """
    idf = inverse_document_frequency(counts, n_docs)
    return (
        counts.join(idf, "term")
        .select("term", doc_col, "term_count", tf_column(), "doc_freq", "idf")
        .withColumn("tfidf", F.col("tf") * F.col("idf"))
    )


def tfidf_index(corpus: DataFrame, doc_col: str = "doc_id", text_col: str = "line", n_docs: Column | None = None) -> DataFrame:
    """Raw-text corpus to the full index (see :func:`weigh`)."""
    counts = count_terms(corpus, doc_col, text_col)
    n = n_docs if n_docs is not None else n_docs_column(corpus, doc_col)
    return weigh(counts, n, doc_col)


def posting_lists(counts: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """(term, doc_freq, postings): each term's documents with their tf.

    The list of a term held by every document has N elements; this table is
    for export and inspection, scoring never reads it.
    """
    return (
        counts.groupBy("term")
        .agg(F.array_sort(F.collect_list(F.struct(F.col(doc_col).alias("doc_id"), tf_column()))).alias("postings"))
        .select("term", F.size("postings").cast("bigint").alias("doc_freq"), "postings")
    )


def vocabulary(counts: DataFrame, n_docs: Column) -> DataFrame:
    """(term, collection_count, doc_freq, idf) for every term."""
    return (
        counts.groupBy("term")
        .agg(
            F.sum("term_count").alias("collection_count"),
            F.count_if(F.col("term_count") > 0).alias("doc_freq"),
        )
        .withColumn("idf", idf_column(n_docs))
    )


def document_vectors_norm(index: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """(doc, vector_norm): Euclidean length of each document's tfidf vector."""
    return index.groupBy(doc_col).agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("vector_norm"))
