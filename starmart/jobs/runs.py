"""Jobs that run whole star loads over a folder of feed tables and its listing.

Each job loads into a fresh warehouse under the session's shared folder and
returns the run's per-table summary: row_count, first_key, last_key and
counter_after.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.paths import MICROS_PER_MINUTE, utc_micros
from starmart.jobs import common
from starmart.jobs.common import counter_sql
from starmart.jobs.star import star_ctes
from starmart.operators.counters import TABLE_COUNTERS
from starmart.plans.runs import NEW_FILES_ONLY, SUMMARY_SCHEMA, FeedSource, StarLoad, load_daily_batches
from starmart.plans.star import STAR_TABLES
from starmart.session import local_frame, new_work_dir


def _run_summary_sql(
    gate: str = "", new_only: tuple[str, ...] = (), listed: bool = True,
    seen: str = "true", new: str = "starts_with(key, 'tobeprocessed')",
) -> str:
    """Reference SQL of a run's summary, one row per table: the star over readable rows, or over all if not ``listed``.

    ``seen`` says which listed files the run knows of, ``new`` which ones it claims.
    """
    files = f"""files AS (
  SELECT path, feed, {new} AS pending,
         CASE WHEN starts_with(key, 'tobeprocessed') THEN regexp_replace(key, '^[^/]*(/|$)', 'processing/')
              ELSE key END AS k
  FROM file_manifest WHERE {seen}),
readable AS (
  SELECT path, feed, pending FROM files
  WHERE regexp_full_match(k, 'processing/[^/]+/[^/]+/[^/]+/[^/]+/[^/]+\\.parquet')),
ready AS (
  SELECT count(DISTINCT feed) = 5 AS ok FROM readable
  WHERE pending AND feed IN ('title_basics', 'title_principals', 'title_ratings', 'name_basics', 'title_episodes'))"""
    feeds = []
    for name in ("title_basics", "title_principals", "name_basics", "title_ratings", "title_episodes"):
        cond = " AND pending" if name in new_only else ""
        feeds.append(f"{name} AS (SELECT * FROM {name} WHERE file_path IN (SELECT path FROM readable WHERE true{cond}))")
    tables = [
        ("media_details_dim", "details", "media_details_sk", "media_details_starting_sk"),
        ("starting_date_dim", "starts", "starting_date_sk", "starting_date_sk"),
        ("ending_date_dim", "ends", "ending_date_sk", "ending_date_sk"),
        ("series_details_dim", "series", "series_details_sk", "series_details_starting_sk"),
        ("media_member_dim", "members", "media_member_key", "media_member_starting_sk"),
        ("media_member_bridge", "bridge", "media_member_group_key", "member_bridge_starting_sk"),
    ]
    selects = [
        f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(min({k}) AS BIGINT) AS first_key, "
        f"CAST(max({k}) AS BIGINT) AS last_key, CAST(coalesce(max({k}), {counter_sql(c)}) AS BIGINT) AS counter_after "
        f"FROM {cte}"
        for t, cte, k, c in tables
    ]
    selects.append(
        "SELECT 'media_fact', CAST(count(*) AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), "
        "CAST(NULL AS BIGINT) FROM fact"
    )
    inputs = [files, *feeds] if listed else []
    return (
        "WITH " + ",\n".join([*inputs, *star_ctes()]) + "\n"
        + "SELECT * FROM (\n" + "\nUNION ALL\n".join(selects) + f"\n) {gate}"
    )


STAR_SCHEMA_RUN_SQL = _run_summary_sql("WHERE (SELECT ok FROM ready)")
STAR_SCHEMA_CUMULATIVE_RELOAD_SQL = _run_summary_sql()
WHOLE_FEEDS_SUMMARY_SQL = _run_summary_sql(listed=False)
STAR_SCHEMA_INCREMENTAL_RUN_SQL = _run_summary_sql(
    "WHERE EXISTS (SELECT 1 FROM files WHERE pending)", ("title_basics", "title_episodes")
)

# Starts of the two loads that leave fresh files for later, and the age a file must have by then.
SETTLED_STARTS = (dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc))
SETTLED_MINUTES = 1


def _settled_loads_sql() -> str:
    """Each load's summary as if it were the first; keys of the second are then moved behind the first's."""
    pending = "starts_with(key, 'tobeprocessed')"
    old = [f"epoch_us(last_modified) <= {utc_micros(s) - SETTLED_MINUTES * MICROS_PER_MINUTE}" for s in SETTLED_STARTS]
    first = _run_summary_sql("", NEW_FILES_ONLY, seen=f"(NOT {pending} OR {old[0]})")
    second = _run_summary_sql("", NEW_FILES_ONLY, seen=f"(NOT {pending} OR {old[1]})", new=f"({pending} AND NOT {old[0]})")
    return f"""WITH a AS ({first}),
b AS ({second}),
issued AS (SELECT table_name, coalesce(last_key - first_key + 1, 0) AS n FROM a)
SELECT CAST(1 AS INTEGER) AS load, * FROM a
UNION ALL
SELECT 2, b.table_name, row_count, first_key + n, last_key + n, counter_after + n FROM b JOIN issued i ON i.table_name = b.table_name"""


STAR_SCHEMA_SETTLED_LOADS_SQL = _settled_loads_sql()


def feed_source(spark: SparkSession, folder: str) -> FeedSource:
    """The folder's listing and its five feeds, rows tagged with their file."""
    return FeedSource(common.read_table(spark, folder, "file_manifest"), common.feeds(spark, folder, True))


def new_load(spark: SparkSession, folder: str, purpose: str) -> StarLoad:
    """A star load into a new warehouse, counters starting from the folder's key_counters."""
    return StarLoad(spark, new_work_dir(spark, purpose), common.read_table(spark, folder, "key_counters"))


def star_schema_run(spark: SparkSession, folder: str) -> DataFrame:
    """Claim pending files, require all five feeds, build and publish the seven tables."""
    return new_load(spark, folder, "star-run").run(feed_source(spark, folder), mode="full")


def star_schema_cumulative_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star from every readable file, claimed before or now, under fresh keys."""
    return new_load(spark, folder, "star-reload").run(feed_source(spark, folder), mode="reload")


def star_schema_incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load only newly claimed titles and episodes; a rerun with nothing pending adds nothing."""
    load = new_load(spark, folder, "star-incremental")
    source = feed_source(spark, folder)
    summary = load.run(source, mode="incremental")
    rerun = load.run(source, mode="incremental")
    if rerun.count() != 0:
        raise RuntimeError("a rerun with nothing pending must not load anything")
    return summary


def star_schema_settled_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Two incremental loads that leave files uploaded less than a minute before their start, or after it, for later.

    Seven rows per load; a load that finds nothing to claim leaves every counter as it is.
    """
    load, source = new_load(spark, folder, "star-settled"), feed_source(spark, folder)
    parts = []
    for number, start in enumerate(SETTLED_STARTS, 1):
        summary = load.run(source, mode="incremental", export=False, min_age_minutes=SETTLED_MINUTES, run_start=start)
        if summary.isEmpty():
            counters = load.counters()
            rows = [(t, 0, None, None, counters[TABLE_COUNTERS[t]] if t in TABLE_COUNTERS else None) for t in STAR_TABLES]
            summary = local_frame(spark, rows, SUMMARY_SCHEMA)
        parts.append(summary.select(F.lit(number).alias("load"), "*"))
    return parts[0].unionByName(parts[1])


def star_schema_daily_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Replay pending files as one batch per upload day, keys continuing between batches."""
    load = new_load(spark, folder, "star-daily")
    return load_daily_batches(load, feed_source(spark, folder))
