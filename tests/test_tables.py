"""Stored tables that are missing or damaged, and time zones, on small built inputs."""

import datetime as dt

import pytest
from ranklex.plans.history_queries import IncrementalIndex
from ranklex.sources.corpus import read_corpus


def damaged(folder):
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_bytes(b"not a table")
    return str(folder)


@pytest.fixture
def half_hour_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def at(hour, minute, second=0):
    return dt.datetime(2026, 3, 1, hour, minute, second, tzinfo=dt.timezone.utc)


def test_neighbouring_lines_stay_together(spark):
    files = spark.sql("select 1L as file_id, 'in/a.txt' as path, 1L as version, timestamp'2025-01-01' as modified_at, false as deleted")
    lines = spark.range(3000).selectExpr("1L as file_id", "id as line_no", "concat('line ', id) as line").repartition(8)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        placed = read_corpus(files, lines.union(lines)).selectExpr("line_no", "spark_partition_id() as task").collect()
    finally:
        spark.conf.set(setting, before)
    assert len(placed) == 3000
    assert len({(r.line_no // 1000, r.task) for r in placed}) == 3
