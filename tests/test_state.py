"""Runs across time: key continuation, reruns, readiness, interrupted publishes, files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.jobs import common
from starmart.session import materialize, new_work_dir, path_exists, remove_materialized
from starmart.sources.feeds import FEED_NAMES, scan_feed_files
from starmart.sources.manifest import file_states, list_feed_files


def _summary(df) -> dict:
    return {r["table_name"]: r.asDict() for r in df.collect()}


def test_scan_reads_exactly_four_folders_down(spark):
    root = new_work_dir(spark, "test-feed")
    rows = spark.createDataFrame([("tt1", "tt0", 1, 2)], "tconst string, parentTconst string, seasonNumber int, episodeNumber int")
    rows.write.parquet(f"{root}/processing/2024/01/01/00")
    rows.write.parquet(f"{root}/processing/2024/01/01/01/retry")
    rows.write.parquet(f"{root}/processing/2024/01/02")
    rows.write.parquet(f"{root}/tobeprocessed/2024/01/01/02")
    got = scan_feed_files(spark, root, "title_episodes").collect()
    assert len(got) == 1
    assert "/processing/2024/01/01/00/" in got[0]["file_path"]


def test_listing_a_folder_layout_gives_a_manifest(spark):
    root = new_work_dir(spark, "test-listing")
    rows = spark.createDataFrame([("tt1", 7.0, 3)], "tconst string, averageRating double, numVotes bigint")
    rows.coalesce(1).write.parquet(f"{root}/title_ratings/tobeprocessed/2024/01/01/00")
    rows.coalesce(1).write.parquet(f"{root}/title_ratings/processing/2024/01/01/00/retry")
    listing = list_feed_files(spark, root, feeds=("title_ratings",))
    keys = [r["key"] for r in listing.where(F.col("key").endswith(".parquet")).collect()]
    assert len(keys) == 2
    states = {r["key"].split("/")[0]: r["readable"] for r in file_states(listing).where(F.col("key").endswith(".parquet")).collect()}
    assert states == {"tobeprocessed": True, "processing": False}


def _land(spark, folder, root, hour):
    """Write every feed once more as files pending in one folder hour."""
    for feed in FEED_NAMES:
        common.read_table(spark, folder, feed).coalesce(1).write.parquet(f"{root}/{feed}/tobeprocessed/2024/01/01/{hour}")


def test_removing_intermediates_keeps_named_folders(spark, monkeypatch):
    monkeypatch.setattr("starmart.session._materialized", [])  # other tests still read theirs
    own = new_work_dir(spark, "test-named")
    named = materialize(spark.range(3), "t", own)
    before = materialize(spark.range(3))
    folder = before.inputFiles()[0].rsplit("/", 2)[0]
    assert path_exists(spark, folder)
    assert remove_materialized(spark) == 1
    assert not path_exists(spark, folder)
    assert named.count() == 3
    assert remove_materialized(spark) == 0
