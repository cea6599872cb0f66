"""Jobs over the feed-file listing: pending files, claims, readiness and lateness.

Each job takes ``(spark, folder)`` and reads ``<folder>/file_manifest.parquet``
(and a feed when it needs rows). ``*_SQL`` constants restate the results in
DuckDB SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs import common
from starmart.session import new_work_dir
from starmart.sinks.ledger import ClaimLedger
from starmart.sinks.warehouse import Warehouse
from starmart.sources import manifest as mf
from starmart.sources.feeds import FILE_PATH

# DuckDB fragments for the key rules.
_PENDING = "starts_with(key, 'tobeprocessed')"
_READABLE = "regexp_full_match({k}, 'processing/[^/]+/[^/]+/[^/]+/[^/]+/[^/]+\\.parquet')"
_CLAIMED = "regexp_replace(key, '^[^/]*(/|$)', 'processing/')"
_READABLE_PENDING = f"({_PENDING} AND {_READABLE.format(k=_CLAIMED)})"
_RUN_START = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"
_AGE = (
    f"CAST(trunc(floor((epoch_us({_RUN_START}) - epoch_us(last_modified)) / 1000000.0) / 60.0) AS BIGINT)"
)

PENDING_FILE_MANIFEST_SQL = f"SELECT feed, path, key, last_modified FROM file_manifest WHERE {_PENDING}"

PENDING_PATH_FILTER_SQL = f"""
SELECT feed, CAST(count(*) FILTER (WHERE {_PENDING}) AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE NOT {_PENDING}) AS BIGINT) AS other,
       CAST(count(*) FILTER (WHERE {_READABLE_PENDING}) AS BIGINT) AS readable_pending
FROM file_manifest GROUP BY feed"""

FILE_AGE_MINUTES_SQL = f"SELECT path, {_AGE} AS age_minutes FROM file_manifest"

SETTLED_FILE_FILTER_SQL = f"""
SELECT feed, path, key, last_modified, {_AGE} AS age_minutes
FROM file_manifest WHERE {_PENDING} AND {_AGE} >= 1"""

REWRITE_FILE_PATHS_SQL = f"""
SELECT path, split_part(path, '/', 3) AS bucket,
       array_to_string(string_split(path, '/')[4:], '/') AS old_key,
       'processing/' || array_to_string(string_split(path, '/')[5:], '/') AS new_key
FROM file_manifest WHERE {_PENDING}"""

FEED_READINESS_SQL = f"""
WITH feeds(feed) AS (VALUES ('title_basics'), ('title_principals'), ('title_ratings'), ('name_basics'),
                            ('title_episodes')),
counts AS (SELECT feed, count(*) AS n FROM file_manifest WHERE {_READABLE_PENDING} GROUP BY feed)
SELECT f.feed, CAST(coalesce(c.n, 0) AS BIGINT) AS pending_files, coalesce(c.n, 0) > 0 AS ready,
       bool_and(coalesce(c.n, 0) > 0) OVER () AS all_ready
FROM feeds f LEFT JOIN counts c ON c.feed = f.feed"""

READINESS_WAIT_TIME_SQL = f"""
WITH feeds(feed) AS (VALUES ('title_basics'), ('title_principals'), ('title_ratings'), ('name_basics'),
                            ('title_episodes')),
firsts AS (SELECT feed, min(last_modified) AS first_at FROM file_manifest WHERE {_READABLE_PENDING} GROUP BY feed)
SELECT CASE WHEN count(first_at) = 5 THEN max(first_at) END AS ready_at, min(first_at) AS first_feed_ready_at
FROM feeds f LEFT JOIN firsts USING (feed)"""

LATE_FILE_REPORT_SQL = """
WITH dated AS (
  SELECT path, feed, last_modified,
         make_timestamptz(CAST(regexp_extract(key, '^[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/.+$', 1) AS INTEGER),
                          CAST(regexp_extract(key, '^[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/.+$', 2) AS INTEGER),
                          CAST(regexp_extract(key, '^[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/.+$', 3) AS INTEGER),
                          CAST(regexp_extract(key, '^[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/.+$', 4) AS INTEGER),
                          0, 0, 'UTC') AS folder_hour
  FROM file_manifest
  WHERE regexp_full_match(key, '[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/.+'))
SELECT path, feed, folder_hour,
       CAST(trunc((epoch_us(last_modified) - epoch_us(folder_hour)) / 60000000.0) AS BIGINT) AS delay_minutes
FROM dated
WHERE epoch_us(last_modified) - epoch_us(folder_hour) > 3600000000
   OR epoch_us(last_modified) < epoch_us(folder_hour)"""

INCREMENTAL_INGEST_SQL = f"""
SELECT feed, key AS old_key, {_CLAIMED} AS new_key,
       's3a://' || split_part(path, '/', 3) || '/' || {_CLAIMED} AS new_path
FROM file_manifest WHERE {_PENDING}"""

SCAN_PARQUET_GLOB_SQL = f"""
SELECT e.tconst, e.parentTconst, e.seasonNumber, e.episodeNumber
FROM title_episodes e JOIN file_manifest m ON m.path = e.file_path
WHERE {_READABLE.format(k='m.key')}"""

CUMULATIVE_RELOAD_SQL = f"""
SELECT p.tconst, p.ordering, p.nconst, p.category, p.job, {_PENDING} AS claimed
FROM title_principals p JOIN file_manifest m ON m.path = p.file_path
WHERE {_READABLE.format(k=f'CASE WHEN {_PENDING} THEN {_CLAIMED} ELSE key END')}"""


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return common.read_table(spark, folder, "file_manifest")


def pending_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Listed objects waiting to be claimed, with their upload time."""
    return mf.pending_files(_manifest(spark, folder)).select("feed", "path", "key", "last_modified")


def pending_path_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the objects the pending rule accepts and rejects, and the readable pending ones."""
    return mf.pending_path_counts(_manifest(spark, folder))


def file_age_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Age of every listed file at the default run start, in whole minutes."""
    return mf.file_ages(_manifest(spark, folder))


def settled_file_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Pending files at least one minute old at the default run start."""
    return mf.settled_files(_manifest(spark, folder))


def rewrite_file_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each pending URI split into bucket and key, with its claimed key."""
    return mf.rewritten_paths(_manifest(spark, folder))


def feed_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each feed, and all five together, have a readable pending file."""
    return mf.feed_readiness(_manifest(spark, folder))


def readiness_wait_time(spark: SparkSession, folder: str) -> DataFrame:
    """When a waiting run would start: the moment all five feeds have a readable pending file."""
    return mf.readiness_wait_time(_manifest(spark, folder))


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files uploaded over an hour after, or before, the hour their folder names."""
    return mf.late_files(_manifest(spark, folder))


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Claim every pending file once into a ledger, then claim again to show nothing repeats.

    Returns the ledger: one row per claimed file.
    """
    ledger = ClaimLedger(Warehouse(spark, new_work_dir(spark, "claims")))
    listing = _manifest(spark, folder)
    ledger.claim(listing, run_id=0)
    ledger.claim(listing, run_id=1)
    return ledger.read().select("feed", "old_key", "new_key", "new_path")


def scan_parquet_glob(spark: SparkSession, folder: str) -> DataFrame:
    """Episode rows from files exactly four folders below ``processing/``."""
    rows = common.feed(spark, folder, "title_episodes", with_file_path=True)
    files = mf.file_states(_manifest(spark, folder), claim_now=False)
    return mf.readable_rows(rows, files).select("tconst", "parentTconst", "seasonNumber", "episodeNumber")


def cumulative_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Credit rows from every readable file, claimed earlier or now, flagged when claimed now."""
    rows = common.feed(spark, folder, "title_principals", with_file_path=True)
    files = mf.file_states(_manifest(spark, folder), claim_now=True)
    return mf.readable_rows(rows, files).select(
        "tconst", "ordering", "nconst", "category", "job", F.col("claimed_now").alias("claimed")
    ).drop(FILE_PATH)
