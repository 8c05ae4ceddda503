"""Streaming jobs over several input files, one file per micro-batch, with a restart."""

import os

import pytest
from pyspark.sql import functions as F

from frames import diff, rows_of_spark
from ranklex.operators.clicks import attribute_clicks
from ranklex.sources.tables import load
from ranklex.streaming import clicks

PARTS = 4


def split_table(spark, src_dir, name, dest, key):
    """Write a table as PARTS files, rows dealt out by ``key``."""
    df = load(spark, src_dir, name)
    for i in range(PARTS):
        part = df.where(F.pmod(F.xxhash64(key), F.lit(PARTS)) == i)
        part.coalesce(1).write.parquet(os.path.join(dest, f"part{i}"))
    files = []
    for i in range(PARTS):
        folder = os.path.join(dest, f"part{i}")
        data = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        files.append(os.path.join(folder, data[0]))
    return df.schema, files


def stream_of(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def stage(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(folder, f"part{i}.parquet")
        if not os.path.exists(target):
            os.link(f, target)


@pytest.fixture(scope="module")
def staged(spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    out = {}
    for name, key in [("file_lines", "file_id"), ("search_requests", "request_id"), ("corpus_files", "file_id"), ("result_pages", "request_id"), ("result_clicks", "click_id")]:
        out[name] = split_table(spark, odd_dir, name, str(root / f"src_{name}"), key)
    return root, out


@pytest.mark.parametrize("clicks_first", [False, True])
def test_every_click_has_one_outcome_in_any_order(spark, odd_dir, staged, clicks_first):
    root, tables = staged
    (p_schema, p_files), (c_schema, c_files) = tables["result_pages"], tables["result_clicks"]
    if clicks_first:
        p_files, c_files = p_files[::-1], c_files[::-1]
    work = root / f"clicks_{clicks_first}"
    pin, cin, ck, out = (str(work / n) for n in ("pages", "clicks", "checkpoint", "table"))
    run = lambda: clicks.attribute_click_stream(stream_of(spark, p_schema, pin), stream_of(spark, c_schema, cin), ck, out)
    stage(p_files, pin, 1 if clicks_first else 3)
    stage(c_files, cin, 3 if clicks_first else 1)
    run()
    waiting = clicks.read_click_outcomes(spark, out).where("reason = 'no page'").count()
    # A stop, then the rest arrives; one file of clicks comes a second time.
    stage(p_files, pin, PARTS)
    stage(c_files, cin, PARTS)
    os.link(c_files[0], os.path.join(cin, "again.parquet"))
    run()
    got = clicks.read_click_outcomes(spark, out)
    want = attribute_clicks(load(spark, odd_dir, "result_pages"), load(spark, odd_dir, "result_clicks"))
    x, y = diff(rows_of_spark(got, want.columns), rows_of_spark(want))
    assert not x and not y
    assert got.where("reason = 'no page'").count() < waiting
