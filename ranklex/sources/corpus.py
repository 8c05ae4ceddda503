"""The corpus as it stands in the file-version tables.

Input folders are described by two tables:

* ``corpus_files(file_id, path, version, size_bytes, modified_at, deleted)``:
  one row per version of a file seen in the folders;
* ``file_lines(file_id, line_no, line)``: the lines of every version, as
  delivered (repeated deliveries, stale versions and hidden files included).

A path's *current* file is its highest version, unless that version is a
deletion marker.  A document is identified by the file's base name, so files
sharing a base name in different folders are one document.  Hidden files
(base name starting with ``_`` or ``.``) are never part of the corpus.
Every current file is a document even when it has no lines at all.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Neighbouring lines of a file that stay together when the corpus is shuffled.
LINES_TOGETHER = 1_000


def base_name(path: str | Column) -> Column:
    """Text after the last ``/`` of a path (the whole path if it has none)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def is_hidden(name: str | Column) -> Column:
    n = F.col(name) if isinstance(name, str) else name
    return n.startswith("_") | n.startswith(".")


def _as_of_filter(corpus_files: DataFrame, as_of) -> DataFrame:
    if as_of is None:
        return corpus_files
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return corpus_files.where(F.col("modified_at") <= F.lit(as_of))


def latest_versions(corpus_files: DataFrame, as_of=None) -> DataFrame:
    """The highest version of every path (written by ``as_of`` if given).

    Columns: path, file_id, version, deleted, modified_at, doc_id, hidden.
    One grouped aggregate; its partial phase collapses a path's versions
    before the shuffle, so a path with many versions costs nothing extra.
    """
    cf = _as_of_filter(corpus_files, as_of)
    top = cf.groupBy("path").agg(
        F.max(F.struct("version", "file_id", "deleted", "modified_at")).alias("v")
    )
    return top.select(
        "path",
        F.col("v.file_id").alias("file_id"),
        F.col("v.version").alias("version"),
        F.col("v.deleted").alias("deleted"),
        F.col("v.modified_at").alias("modified_at"),
        base_name("path").alias("doc_id"),
    ).withColumn("hidden", is_hidden("doc_id"))


def current_files(corpus_files: DataFrame, as_of=None) -> DataFrame:
    """Current, visible files: (file_id, path, doc_id, version, modified_at)."""
    return (
        latest_versions(corpus_files, as_of)
        .where(~F.col("deleted") & ~F.col("hidden"))
        .select("file_id", "path", "doc_id", "version", "modified_at")
    )


def documents(corpus_files: DataFrame, as_of=None) -> DataFrame:
    """(doc_id) of every document of the corpus, empty ones included.

    Every current file is a document, with lines or without, so the
    documents follow from the file listing alone: N never needs the lines.
    """
    return current_files(corpus_files, as_of).select("doc_id").distinct()


def read_corpus(corpus_files: DataFrame, file_lines: DataFrame, as_of=None, only: DataFrame | None = None) -> DataFrame:
    """Lines of the current corpus tagged with their document.

    Columns: doc_id, file_id, line_no, line.  One row per distinct
    (file_id, line_no) of a current file; a current file without lines gives
    one row with NULL line_no and line, so every document is present.
    ``as_of`` (a timestamp) restricts the file versions to those written by
    then, giving the corpus as it stood at that moment; ``only`` (doc_id)
    restricts the corpus to those documents.

    Lines of stale, deleted and hidden files leave at the join, before
    anything is deduplicated.  Repeated deliveries are identical rows, so a
    plain ``distinct`` removes them: it plans as a hash aggregate without
    sorting or string buffers.  Neighbouring lines go to the same task, so that
    terms counted next are added up per document before they are shuffled; a
    huge file still spreads over all tasks.
    """
    files = current_files(corpus_files, as_of).select("file_id", "doc_id")
    if only is not None:
        files = files.join(only, "doc_id", "left_semi")
    together = F.floor(F.col("line_no") / LINES_TOGETHER).alias("_together")
    lines = file_lines.join(files, "file_id").select("doc_id", "file_id", "line_no", "line", together)
    lines = lines.repartition("file_id", "_together").distinct().drop("_together")
    empty = files.join(
        file_lines.select("file_id").distinct(), "file_id", "left_anti"
    ).select(
        "doc_id",
        "file_id",
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("line"),
    )
    return lines.unionByName(empty)


def corpus_quarantine(corpus_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Every delivered line that the corpus leaves out, with the reason.

    reason, first that applies: ``hidden``, ``deleted`` (the path's highest
    version is a deletion marker), ``superseded`` (not the path's highest
    version), ``repeat`` (second or later copy of a kept line).  Together with
    the corpus rows that carry a line_no this accounts for every delivered row.
    """
    latest = latest_versions(corpus_files).select(
        "path", F.col("file_id").alias("latest_id"), F.col("deleted").alias("path_deleted")
    )
    versions = corpus_files.select("file_id", "path").join(latest, "path")
    reason = (
        F.when(is_hidden(base_name("path")), F.lit("hidden"))
        .when(F.col("path_deleted"), F.lit("deleted"))
        .when(F.col("file_id") != F.col("latest_id"), F.lit("superseded"))
    )
    tagged = versions.select("file_id", reason.alias("reason"))
    dropped = file_lines.select("file_id", "line_no").join(tagged.where(F.col("reason").isNotNull()), "file_id")
    # Copies of kept lines: all deliveries of current files beyond the first.
    kept_files = tagged.where(F.col("reason").isNull()).select("file_id")
    copies = (
        file_lines.select("file_id", "line_no")
        .join(kept_files, "file_id")
        .groupBy("file_id", "line_no")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .select("file_id", "line_no", F.explode(F.sequence(F.lit(2), F.col("n").cast("int"))).alias("_i"))
        .select("file_id", "line_no", F.lit("repeat").alias("reason"))
    )
    return dropped.unionByName(copies)


def duplicate_base_names(corpus_files: DataFrame) -> DataFrame:
    """Documents merged from several current files sharing a base name.

    Columns: doc_id, files, paths (ascending by code point).
    """
    return (
        current_files(corpus_files)
        .groupBy("doc_id")
        .agg(F.count("*").alias("files"), F.array_sort(F.collect_list("path")).alias("paths"))
        .where(F.col("files") >= 2)
    )
