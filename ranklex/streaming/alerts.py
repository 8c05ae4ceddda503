"""Standing queries over arriving files: an alert for every file version that holds all of a query's terms.

File versions and their lines arrive as two streams, in any order.  Lines become
(file, query, term) finds, each kept once, so that a file of any length brings at
most one row per standing query's term to its state.  The state of a file version
says how many terms each query still lacks there, and its path once the version
itself has arrived.  An alert leaves when both are complete, and only then.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ranklex.functions.text import terms
from ranklex.sources import corpus as corpus_src
from ranklex.sources.tables import load_if_written
from ranklex.streaming.jobs import run_until_drained
from ranklex.streaming.tables import use_scalable_state

ALERTS = "topic_id long, file_id long, path string"
PROGRESS = "path string, topics array<long>, missing array<int>"


def _watch(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in a file version's finds and its listing; emit the queries that became complete."""
    path, topics, missing = state.get if state.exists else (None, [], [])
    lacking = dict(zip(topics, missing))
    for batch in events:
        for found in batch.itertuples(index=False):
            if pd.notna(found.path):
                path = found.path
            else:
                topic = int(found.topic_id)
                lacking[topic] = lacking.get(topic, int(found.n_terms)) - 1
    complete = [topic for topic, n in lacking.items() if n == 0] if path is not None else []
    # -1 marks a query that was reported.
    lacking.update(dict.fromkeys(complete, -1))
    state.update((path, list(lacking), list(lacking.values())))
    yield pd.DataFrame({"topic_id": complete, "file_id": key[0], "path": path}).astype({"topic_id": "int64", "file_id": "int64", "path": "object"})


def standing_alerts(versions: DataFrame, lines: DataFrame, topics: DataFrame, checkpoint: str, out: str) -> None:
    """Append (topic_id, file_id, path) to the table at ``out`` for every version that holds a whole title.

    ``versions`` and ``lines`` stream corpus_files and file_lines rows; ``topics``
    is a plain table.  Deletion markers and hidden files never alert.  Run again
    with the same locations, the job continues where it stopped.
    """
    use_scalable_state(versions.sparkSession)
    titles = topics.select("topic_id", F.array_distinct(terms("title")).alias("terms"))
    wanted = titles.select("topic_id", F.size("terms").alias("n_terms"), F.explode("terms").alias("term"))
    words = lines.select("file_id", F.explode(F.array_distinct(terms("line"))).alias("term"))
    finds = words.join(wanted, "term").dropDuplicates(["file_id", "topic_id", "term"])
    finds = finds.select("file_id", F.lit(None).cast("string").alias("path"), "topic_id", "n_terms")
    visible = versions.where(~F.col("deleted") & ~corpus_src.is_hidden(corpus_src.base_name("path")))
    listed = visible.select("file_id", "path", F.lit(None).cast("long").alias("topic_id"), F.lit(None).cast("int").alias("n_terms"))
    events = finds.unionByName(listed).groupBy("file_id")
    alerts = events.applyInPandasWithState(_watch, ALERTS, PROGRESS, "append", GroupStateTimeout.NoTimeout)
    run_until_drained(alerts.writeStream.format("parquet").option("path", out), checkpoint)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return load_if_written(spark, out, ALERTS)
