"""Jobs over single feeds: conforming loads and the row-level operators.

Each job takes ``(spark, folder)`` and reads ``<folder>/<feed>.parquet``.
``*_SQL`` constants restate the results in DuckDB SQL for the test suite.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import prefix_columns, row_text
from starmart.functions.runtime import runtime_hours, runtime_seconds, truncate_to_int
from starmart.jobs import common
from starmart.jobs.common import counter_sql, runtime_sql, trunc_int_sql
from starmart.operators.keys import assign_group_keys, assign_keys
from starmart.operators.lookup import fanout_left_join
from starmart.plans.star import completed_ratings
from starmart.sources.feeds import FEED_PREFIXES

# Feeds shown by the preview, and how many rows of each.
PREVIEW_FEEDS = ("title_basics", "title_principals", "title_ratings", "name_basics")
PREVIEW_ROWS = 20

_RT = runtime_sql("runtimeMinutes")

LOAD_TITLE_BASICS_SQL = f"""
SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
       {_RT} AS runtimeMinutes, genre
FROM title_basics"""

LOAD_TITLE_PRINCIPALS_SQL = "SELECT tconst, ordering, nconst, category, job FROM title_principals"
LOAD_NAME_BASICS_SQL = "SELECT nconst, primaryName, birthYear, deathYear, primaryProfession FROM name_basics"
LOAD_TITLE_RATINGS_SQL = "SELECT tconst, averageRating, numVotes FROM title_ratings"
LOAD_TITLE_EPISODES_SQL = "SELECT tconst, parentTconst, seasonNumber, episodeNumber FROM title_episodes"

PREFIX_COLUMNS_SQL = """
SELECT tconst AS tr_tconst, averageRating AS tr_averagerating, numVotes AS tr_numvotes FROM title_ratings"""

DROP_NULL_VALUES_SQL = "SELECT tconst, startYear FROM title_basics WHERE startYear IS NOT NULL"

RUNTIME_UNITS_SQL = f"""
SELECT tconst, rt AS minutes, rt / 60.0 AS hours, rt * 60.0 AS seconds
FROM (SELECT tconst, {_RT} AS rt FROM title_basics)"""

CAST_MEASURES_SQL = f"""
SELECT tconst, {trunc_int_sql('rt')} AS runtime_minutes, {trunc_int_sql('rt * 60.0')} AS runtime_seconds
FROM (SELECT tconst, {_RT} AS rt FROM title_basics)"""

SORT_CREDITS_SQL = """
SELECT tconst, ordering, nconst, category,
       CAST(row_number() OVER (ORDER BY tconst NULLS FIRST, ordering NULLS FIRST, nconst NULLS FIRST,
                                        category NULLS FIRST, job NULLS FIRST) AS BIGINT) AS position
FROM title_principals"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT tconst, ordering, nconst, category, job FROM title_principals"

DISTINCT_VALUES_SQL = "SELECT DISTINCT startYear FROM title_basics"

JOIN_TITLE_CREDITS_SQL = """
SELECT b.tconst, b.genre, p.tconst AS credit_tconst, p.ordering, p.nconst, p.category
FROM title_basics b LEFT JOIN title_principals p ON p.tconst = b.tconst"""

JOIN_CREDIT_PEOPLE_SQL = """
SELECT p.tconst, p.ordering, p.nconst, n.primaryName, n.birthYear, n.deathYear
FROM title_principals p LEFT JOIN name_basics n ON n.nconst = p.nconst"""

JOIN_RATINGS_SQL = """
SELECT b.tconst, b.isAdult, b.startYear, r.averageRating AS average_rating, r.numVotes AS num_votes
FROM (SELECT DISTINCT tconst, isAdult, startYear FROM title_basics) b
LEFT JOIN title_ratings r ON r.tconst = b.tconst"""

SURROGATE_KEYS_SQL = f"""
SELECT CAST({counter_sql('media_member_starting_sk')} + row_number() OVER (
         ORDER BY nconst NULLS FIRST, primaryName NULLS FIRST, birthYear NULLS FIRST,
                  deathYear NULLS FIRST, primaryProfession NULLS FIRST) AS BIGINT) AS sk,
       nconst, primaryName
FROM name_basics"""

GROUP_KEYS_SQL = f"""
SELECT parentTconst, tconst,
       CAST({counter_sql('member_bridge_starting_sk')}
            + dense_rank() OVER (ORDER BY parentTconst NULLS FIRST) AS BIGINT) AS group_key
FROM title_episodes"""


def _loader(feed: str):
    def load(spark: SparkSession, folder: str) -> DataFrame:
        return common.feed(spark, folder, feed)

    load.__name__ = f"load_{feed}"
    load.__doc__ = f"The {feed} feed conformed to its declared schema; file_path dropped."
    return load


load_title_basics = _loader("title_basics")
load_title_principals = _loader("title_principals")
load_name_basics = _loader("name_basics")
load_title_ratings = _loader("title_ratings")
load_title_episodes = _loader("title_episodes")


def prefix_ratings_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings feed with every column renamed ``tr_`` + its lower-cased name."""
    return prefix_columns(common.feed(spark, folder, "title_ratings"), FEED_PREFIXES["title_ratings"])


def known_start_years(spark: SparkSession, folder: str) -> DataFrame:
    """Title rows whose start year is known, repeats kept."""
    basics = common.feed(spark, folder, "title_basics")
    return basics.where(F.col("startYear").isNotNull()).select("tconst", "startYear")


def runtime_units(spark: SparkSession, folder: str) -> DataFrame:
    """Runtime of each title row in minutes, hours and seconds, unrounded."""
    basics = common.feed(spark, folder, "title_basics")
    m = F.col("runtimeMinutes")
    return basics.select(
        "tconst", m.alias("minutes"), runtime_hours(m).alias("hours"), runtime_seconds(m).alias("seconds")
    )


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Published runtime minutes and seconds, truncated to integers after derivation."""
    basics = common.feed(spark, folder, "title_basics")
    m = F.col("runtimeMinutes")
    return basics.select(
        "tconst",
        truncate_to_int(m).alias("runtime_minutes"),
        truncate_to_int(runtime_seconds(m)).alias("runtime_seconds"),
    )


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Up to twenty rows of each feed but episodes, rendered as text, for a manual look."""
    parts = []
    for name in PREVIEW_FEEDS:
        df = common.feed(spark, folder, name)
        parts.append(df.limit(PREVIEW_ROWS).select(F.lit(name).alias("feed"), row_text(df).alias("row")))
    return reduce(DataFrame.unionAll, parts)


def sort_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Credits in (title, billing, person, category, job) order with their 1-based position."""
    credits = common.feed(spark, folder, "title_principals", row_identity=True)
    keyed = assign_keys(credits, ["tconst", "ordering", "nconst", "category", "job"], "position", 0,
                        name="sort_credits")
    return keyed.select("tconst", "ordering", "nconst", "category", "position")


def distinct_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Credits with whole-row duplicates removed (NULLs equal, file path ignored)."""
    return common.feed(spark, folder, "title_principals").distinct()


def distinct_start_years(spark: SparkSession, folder: str) -> DataFrame:
    """The value domain of the start year, NULL included once."""
    return common.feed(spark, folder, "title_basics").select("startYear").distinct()


def join_title_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Titles with their credits; uncredited titles kept, credits of unknown titles dropped."""
    b = common.feed(spark, folder, "title_basics").select("tconst", "genre")
    p = common.feed(spark, folder, "title_principals").select(
        F.col("tconst").alias("credit_tconst"), "ordering", "nconst", "category"
    )
    return fanout_left_join(b, p, ("tconst", "credit_tconst")).select(
        "tconst", "genre", "credit_tconst", "ordering", "nconst", "category"
    )


def join_credit_people(spark: SparkSession, folder: str) -> DataFrame:
    """Credits with person attributes; an unknown person keeps the id with NULL attributes."""
    p = common.feed(spark, folder, "title_principals").select("tconst", "ordering", "nconst")
    n = common.feed(spark, folder, "name_basics").select(
        F.col("nconst").alias("_person"), "primaryName", "birthYear", "deathYear"
    )
    return p.join(n, p.nconst == n._person, "left").select(
        "tconst", "ordering", "nconst", "primaryName", "birthYear", "deathYear"
    )


def join_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (title, adult flag, start year) rows with every matching rating."""
    b = common.feed(spark, folder, "title_basics").select("tconst", "isAdult", "startYear").distinct()
    r = completed_ratings(b, common.feed(spark, folder, "title_ratings"))
    return b.join(r, F.col("tconst").eqNullSafe(F.col("rated_id")), "inner").select(
        "tconst", "isAdult", "startYear", F.col("averageRating").alias("average_rating"), F.col("numVotes").alias("num_votes")
    )


def people_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """People rows under gap-free keys continuing the member counter."""
    names = common.feed(spark, folder, "name_basics", row_identity=True)
    offset = common.counters(spark, folder)["media_member_starting_sk"]
    order = ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession"]
    return assign_keys(names, order, "sk", offset, name="people_keys").select("sk", "nconst", "primaryName")


def episode_group_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes with one shared, dense key per series (a NULL series is its own group)."""
    episodes = common.feed(spark, folder, "title_episodes").select("parentTconst", "tconst")
    offset = common.counters(spark, folder)["member_bridge_starting_sk"]
    return assign_group_keys(episodes, ["parentTconst"], "group_key", offset)
