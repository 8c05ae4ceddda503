"""Reading a corpus straight from folders of text files.

Each file is a document named by its base name; files with the same base
name in different folders merge into one document.  Spark's file listing
skips hidden files (``_x``, ``.x``) and reads files of any nesting given as
paths or globs.  An empty file yields no line but is still a document: it is
added from the scan's file listing so that it counts toward N.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _decoded(name):
    # Spark reports file names percent-encoded; a literal '+' must survive decoding.
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_text_corpus(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(doc_id, line) for every line of every file under ``paths``.

    Lines are split at LF, CRLF or CR.  Empty files give one row with a NULL
    line.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths)
    lines = raw.select(_decoded(F.col("_metadata.file_name")).alias("doc_id"), F.col("value").alias("line"))
    listed = sorted({unquote(p.rsplit("/", 1)[-1]) for p in raw.inputFiles()})
    if not listed:
        return lines
    names = spark.createDataFrame([(n,) for n in listed], "doc_id string")
    empty = names.join(lines.select("doc_id").distinct(), "doc_id", "left_anti").select(
        "doc_id", F.lit(None).cast("string").alias("line")
    )
    return lines.unionByName(empty)
