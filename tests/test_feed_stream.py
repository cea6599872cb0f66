"""Feeds read as streams of arriving files."""

from __future__ import annotations

from pathlib import Path

from starmart.session import new_work_dir
from starmart.streaming.feed_stream import ingest_feed_stream


def test_many_small_files_make_one_batch(spark, tmp_path):
    rows = spark.range(40).repartition(20)
    rows.write.parquet(f"{tmp_path}/feed/processing/2024/01/01/00")
    sink = new_work_dir(spark, "test-sink")
    for _ in range(2):  # the second run finds nothing new
        ingest_feed_stream(spark, f"{tmp_path}/feed", rows.schema, sink, f"{tmp_path}/checkpoint", max_bytes_per_trigger=1 << 20)
    assert sorted(r.id for r in spark.read.parquet(sink).collect()) == list(range(40))
    assert [p.name for p in Path(tmp_path, "checkpoint", "commits").iterdir() if not p.name.startswith(".")] == ["0"]
