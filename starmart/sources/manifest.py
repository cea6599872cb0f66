"""The object-store listing of feed files as a table, and what it decides.

A manifest has one row per listed object: ``feed``, ``path`` (full URI),
``key`` and ``last_modified``. Claiming a file moves it from
``tobeprocessed…`` to ``processing/``; here a claim is a row in a ledger, so
the same listing answers "what is pending", "what is readable" and "may a
batch start" with joins and aggregates, never a driver-side loop.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.paths import (
    age_minutes,
    claimed_key,
    folder_hour,
    is_pending,
    is_readable,
    is_readable_pending,
    minutes_between,
    split_uri,
    uri_of,
)
from starmart.session import local_frame
from starmart.sources.feeds import FEED_NAMES, FILE_PATH

LEDGER_SCHEMA = "feed string, path string, old_key string, new_key string, new_path string"

# Default run start used by the age-based filters and reports.
DEFAULT_RUN_START = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def pending_files(manifest: DataFrame) -> DataFrame:
    """Objects waiting to be claimed, markers and non-Parquet objects included."""
    return manifest.where(is_pending("key"))


def readable_pending_files(manifest: DataFrame) -> DataFrame:
    """Pending objects that a reader will load once they are claimed."""
    return manifest.where(is_readable_pending("key"))


def claims(manifest: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The claims a run makes: pending objects not yet in ``ledger``.

    Columns ``feed, path, old_key, new_key, new_path``.
    """
    pending = pending_files(manifest)
    if ledger is not None:
        pending = pending.join(ledger.select("path"), "path", "left_anti")
    return pending.select(
        "feed",
        "path",
        F.col("key").alias("old_key"),
        claimed_key("key").alias("new_key"),
        uri_of("path", claimed_key("key")).alias("new_path"),
    )


def file_states(manifest: DataFrame, ledger: DataFrame | None = None, claim_now: bool = True) -> DataFrame:
    """Each listed file with its key after this run's claims.

    Columns: ``feed, path, key, last_modified, current_key, claimed_now,
    readable``. Files in ``ledger`` were claimed by an earlier run; with
    ``claim_now`` every other pending file is claimed by this one.
    """
    files = manifest.select("feed", "path", "key", "last_modified")
    if ledger is not None:
        done = ledger.select("path", F.col("new_key").alias("_done_key"))
        files = files.join(done, "path", "left")
        before = F.coalesce(F.col("_done_key"), F.col("key"))
    else:
        files = files.withColumn("_done_key", F.lit(None).cast("string"))
        before = F.col("key")
    pending_now = is_pending(before) & F.lit(claim_now)
    after = F.when(pending_now, claimed_key(before)).otherwise(before)
    return files.select(
        "feed",
        "path",
        "key",
        "last_modified",
        after.alias("current_key"),
        pending_now.alias("claimed_now"),
        is_readable(after).alias("readable"),
    )


def readable_rows(rows: DataFrame, files: DataFrame, only_claimed_now: bool = False) -> DataFrame:
    """Feed rows whose file is readable, with ``claimed_now`` from ``files``.

    ``rows`` carries ``file_path``. The file table has one row per file, far
    fewer than rows, and is broadcast only when its size is proven small.
    """
    readable = files.where(F.col("readable"))
    if only_claimed_now:
        readable = readable.where(F.col("claimed_now"))
    readable = readable.select(F.col("path").alias(FILE_PATH), "claimed_now")
    return rows.join(readable, FILE_PATH, "inner")


def feed_readiness(manifest: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Per feed of the five: readable pending files, whether ready, whether all are.

    A feed with no listed file still gets a row. Columns ``feed,
    pending_files, ready, all_ready``.
    """
    spark = manifest.sparkSession
    files = manifest if ledger is None else manifest.join(ledger.select("path"), "path", "left_anti")
    counts = readable_pending_files(files).groupBy("feed").agg(F.count(F.lit(1)).alias("pending_files"))
    names = local_frame(spark, [(n,) for n in FEED_NAMES], "feed string")
    per_feed = names.join(counts, "feed", "left").select(
        "feed", F.coalesce("pending_files", F.lit(0)).cast("long").alias("pending_files")
    )
    per_feed = per_feed.withColumn("ready", F.col("pending_files") > 0)
    # One row per feed, five in all, so a window over every row is cheap.
    return per_feed.withColumn("all_ready", F.bool_and("ready").over(Window.partitionBy()))


def readiness_wait_time(manifest: DataFrame) -> DataFrame:
    """The upload time at which every feed first has a readable pending file.

    One row: ``ready_at`` (the latest of the five earliest uploads, NULL when a
    feed has none) and ``first_feed_ready_at`` (the earliest of them).
    """
    spark = manifest.sparkSession
    firsts = readable_pending_files(manifest).groupBy("feed").agg(F.min("last_modified").alias("first_at"))
    names = local_frame(spark, [(n,) for n in FEED_NAMES], "feed string")
    per_feed = names.join(firsts, "feed", "left")
    return per_feed.agg(
        F.when(F.count("first_at") == len(FEED_NAMES), F.max("first_at")).alias("ready_at"),
        F.min("first_at").alias("first_feed_ready_at"),
    )


def pending_path_counts(manifest: DataFrame) -> DataFrame:
    """Per listed feed: objects the pending rule accepts, rejects, and readable pending ones."""
    return manifest.groupBy("feed").agg(
        F.count(F.when(is_pending("key"), 1)).cast("long").alias("pending"),
        F.count(F.when(~is_pending("key"), 1)).cast("long").alias("other"),
        F.count(F.when(is_readable_pending("key"), 1)).cast("long").alias("readable_pending"),
    )


def file_ages(manifest: DataFrame, run_start: dt.datetime | str = DEFAULT_RUN_START) -> DataFrame:
    """Every listed file with its age at ``run_start`` in whole minutes."""
    return manifest.select("path", age_minutes("last_modified", run_start).alias("age_minutes"))


def settled_files(
    manifest: DataFrame, run_start: dt.datetime | str = DEFAULT_RUN_START, min_minutes: int = 1
) -> DataFrame:
    """Pending files at least ``min_minutes`` old at ``run_start``; later uploads are held back."""
    aged = pending_files(manifest).withColumn("age_minutes", age_minutes("last_modified", run_start))
    return aged.where(F.col("age_minutes") >= min_minutes).select(
        "feed", "path", "key", "last_modified", "age_minutes"
    )


def without_fresh_files(manifest: DataFrame, run_start: dt.datetime | str, min_minutes: int) -> DataFrame:
    """The listing without pending files younger than ``min_minutes`` at ``run_start``, or of unknown age."""
    settled = F.coalesce(age_minutes("last_modified", run_start) >= min_minutes, F.lit(False))
    return manifest.where(~is_pending("key") | settled)


def rewritten_paths(manifest: DataFrame) -> DataFrame:
    """Each pending URI split into bucket and key, with the key it gets when claimed."""
    bucket, key, new_key = split_uri("path")
    return pending_files(manifest).select(
        "path", bucket.alias("bucket"), key.alias("old_key"), new_key.alias("new_key")
    )


def late_files(manifest: DataFrame, lateness_minutes: int = 60) -> DataFrame:
    """Files uploaded more than ``lateness_minutes`` after, or before, their folder's hour."""
    dated = manifest.select("path", "feed", "last_modified", folder_hour("key").alias("folder_hour"))
    dated = dated.where(F.col("folder_hour").isNotNull())
    micros = F.unix_micros("last_modified") - F.unix_micros("folder_hour")
    late = (micros > F.lit(lateness_minutes * 60_000_000)) | (micros < 0)
    return dated.where(late).select(
        "path", "feed", "folder_hour", minutes_between("last_modified", "folder_hour").alias("delay_minutes")
    )


# Columns of Spark's binaryFile source; listing selects no content, so none is read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def file_listing(files: DataFrame, root: str) -> DataFrame:
    """Manifest rows (feed, path, key, last_modified) of files stored at ``<root>/<feed>/<key>``.

    ``files`` has the ``path`` and ``modificationTime`` columns of a
    ``binaryFile`` read or stream.
    """
    marker = "/" + root.strip("/").split("/")[-1] + "/"
    rel = F.substring_index(F.col("path"), marker, -1)
    return (
        files.select("path", F.col("modificationTime").alias("last_modified"), rel.alias("_rel"))
        .withColumn("_feed", F.substring_index(F.col("_rel"), "/", 1))
        .select(
            F.col("_feed").alias("feed"),
            "path",
            F.expr("substring(_rel, length(_feed) + 2)").alias("key"),
            "last_modified",
        )
    )


def list_feed_files(spark: SparkSession, root: str, feeds: tuple[str, ...] = FEED_NAMES) -> DataFrame:
    """List every object below ``<root>/<feed>/`` as a manifest, on the executors.

    Folder markers are not objects on a file system, so only files appear.
    """
    parts = []
    for feed in feeds:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(f"{root.rstrip('/')}/{feed}")
            .select("path", "modificationTime")
        )
        parts.append(file_listing(files, root))
    return reduce(DataFrame.unionByName, parts)


def empty_ledger(spark: SparkSession) -> DataFrame:
    return local_frame(spark, [], LEDGER_SCHEMA)
