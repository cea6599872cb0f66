"""Jobs that build the star tables from a folder of feed tables.

Each job takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over the raw tables (DuckDB dialect); the test suite compares the two.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs import common
from starmart.jobs.common import counter_sql, runtime_sql, trunc_int_sql
from starmart.operators.keys import high_water_mark
from starmart.operators.lookup import default_unknown_key as unknown
from starmart.plans import star
from starmart.sources.feeds import Feeds

# ---------------------------------------------------------------------------
# Reference SQL building blocks (DuckDB), one CTE each.

_TB = f"""tb AS (
  SELECT tconst, titleType, primaryTitle, originalTitle, CAST(isAdult AS INTEGER) AS isAdult,
         CAST(startYear AS INTEGER) AS startYear, CAST(endYear AS INTEGER) AS endYear,
         {runtime_sql('runtimeMinutes')} AS runtimeMinutes, genre
  FROM title_basics)"""

_DETAILS = f"""details AS (
  SELECT {counter_sql('media_details_starting_sk')} + row_number() OVER (
           ORDER BY primaryTitle NULLS FIRST, tconst NULLS FIRST, originalTitle NULLS FIRST,
                    titleType NULLS FIRST, genre NULLS FIRST) AS media_details_sk,
         tconst AS media_id, primaryTitle AS primary_title, originalTitle AS original_title,
         titleType AS media_type, genre
  FROM tb)"""

_STARTS = f"""starts AS (
  SELECT {counter_sql('starting_date_sk')} + row_number() OVER (ORDER BY startYear) AS starting_date_sk,
         startYear AS starting_year
  FROM (SELECT DISTINCT startYear FROM tb WHERE startYear IS NOT NULL))"""

_ENDS = f"""ends AS (
  SELECT {counter_sql('ending_date_sk')} + row_number() OVER (ORDER BY endYear) AS ending_date_sk,
         endYear AS ending_year
  FROM (SELECT DISTINCT endYear FROM tb WHERE endYear IS NOT NULL))"""

_SERIES = f"""series AS (
  SELECT {counter_sql('series_details_starting_sk')} + row_number() OVER (
           ORDER BY tconst NULLS FIRST, parentTconst NULLS FIRST, seasonNumber NULLS FIRST,
                    episodeNumber NULLS FIRST) AS series_details_sk,
         tconst AS series_episode_id, parentTconst AS series_parent_id,
         seasonNumber AS season_number, episodeNumber AS episode_number
  FROM title_episodes)"""

_MEMBERS = f"""joined AS (
  SELECT DISTINCT b.tconst AS b_tconst, b.titleType, b.primaryTitle, b.originalTitle, b.isAdult,
         b.startYear, b.endYear, b.runtimeMinutes, b.genre,
         p.tconst AS p_tconst, p.ordering, p.nconst, p.category, p.job,
         n.nconst AS n_nconst, n.primaryName, n.birthYear, n.deathYear, n.primaryProfession
  FROM tb b
  LEFT JOIN title_principals p ON p.tconst = b.tconst
  LEFT JOIN name_basics n ON n.nconst = p.nconst),
members AS (
  SELECT {counter_sql('media_member_starting_sk')} + row_number() OVER (
           ORDER BY p_tconst NULLS FIRST, ordering NULLS FIRST, nconst NULLS FIRST,
                    primaryName NULLS FIRST, job NULLS FIRST, category NULLS FIRST,
                    birthYear NULLS FIRST, deathYear NULLS FIRST,
                    primaryProfession NULLS FIRST) AS media_member_key, *
  FROM joined)"""

_GROUPS = f"""credited AS (
  SELECT media_member_key, p_tconst AS t, nconst AS p FROM members WHERE nconst IS NOT NULL),
groups AS (
  SELECT t, {counter_sql('member_bridge_starting_sk')} + row_number() OVER (ORDER BY t) AS g
  FROM (SELECT DISTINCT t FROM credited))"""

_TITLE_GROUPS = """tg AS (
  SELECT DISTINCT b.tconst,
         CASE WHEN p.tconst IS NULL OR p.nconst IS NULL THEN NULL ELSE g.g END AS g
  FROM (SELECT DISTINCT tconst FROM tb) b
  LEFT JOIN title_principals p ON p.tconst = b.tconst
  LEFT JOIN groups g ON g.t = b.tconst)"""

_FACT = f"""fact AS (
  SELECT CAST(f.S AS BIGINT) AS series_details_sk, CAST(f.st AS BIGINT) AS starting_date_sk,
         CAST(f.en AS BIGINT) AS ending_date_sk, CAST(f.D AS BIGINT) AS media_details_sk,
         CAST(f.G AS BIGINT) AS media_member_group_key, f.isAdult AS is_adult_picture,
         {trunc_int_sql('f.rt')} AS runtime_minutes, f.rt / 60.0 AS runtime_hours,
         {trunc_int_sql('f.rt * 60.0')} AS runtime_seconds,
         r.averageRating AS average_rating, CAST(r.numVotes AS BIGINT) AS num_votes
  FROM (
    SELECT DISTINCT coalesce(s.series_details_sk, 1) AS S, coalesce(sd.starting_date_sk, 1) AS st,
           coalesce(ed.ending_date_sk, 1) AS en, d.media_details_sk AS D, tg.g AS G,
           b.isAdult, b.runtimeMinutes AS rt, b.tconst
    FROM tb b
    LEFT JOIN details d ON d.media_id = b.tconst
    LEFT JOIN series s ON s.series_episode_id = b.tconst
    LEFT JOIN starts sd ON sd.starting_year = b.startYear
    LEFT JOIN ends ed ON ed.ending_year = b.endYear
    LEFT JOIN tg ON tg.tconst = b.tconst) f
  LEFT JOIN title_ratings r ON r.tconst = f.tconst)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BRIDGE = """bridge AS (
  SELECT g.g AS media_member_group_key, a.media_member_key
  FROM credited a JOIN credited b ON a.t = b.t AND a.p = b.p JOIN groups g ON g.t = a.t)"""


def star_ctes() -> list[str]:
    """Every CTE of the star, in dependency order, over tables named as the feeds.

    Prefixing CTEs named ``title_basics`` and so on restricts the star to
    chosen rows of each feed.
    """
    return [_TB, _DETAILS, _STARTS, _ENDS, _SERIES, _MEMBERS, _GROUPS, _TITLE_GROUPS, _FACT, _BRIDGE]


MEDIA_DETAILS_DIM_SQL = _with(_TB, _DETAILS) + """
SELECT CAST(media_details_sk AS BIGINT) AS media_details_sk, media_id, primary_title, original_title,
       media_type, genre FROM details"""

STARTING_DATE_DIM_SQL = _with(_TB, _STARTS) + """
SELECT CAST(starting_date_sk AS BIGINT) AS starting_date_sk, starting_year FROM starts"""

ENDING_DATE_DIM_SQL = _with(_TB, _ENDS) + """
SELECT CAST(ending_date_sk AS BIGINT) AS ending_date_sk, ending_year FROM ends"""

SERIES_DETAILS_DIM_SQL = _with(_SERIES) + """
SELECT CAST(series_details_sk AS BIGINT) AS series_details_sk, series_episode_id, series_parent_id,
       season_number, episode_number FROM series"""

MEDIA_MEMBER_DIM_SQL = _with(_TB, _MEMBERS) + """
SELECT CAST(media_member_key AS BIGINT) AS media_member_key, nconst AS member_id,
       primaryName AS primary_name, job AS job_title, category AS job_category,
       birthYear AS birth_year, deathYear AS death_year, primaryProfession AS primary_profession
FROM members"""

MEDIA_MEMBER_BRIDGE_SQL = _with(_TB, _MEMBERS, _GROUPS) + """
SELECT CAST(g.g AS BIGINT) AS media_member_group_key, CAST(a.media_member_key AS BIGINT) AS media_member_key
FROM credited a JOIN credited b ON a.t = b.t AND a.p = b.p JOIN groups g ON g.t = a.t"""

MEDIA_MEMBER_BRIDGE_DEDUP_SQL = _with(_TB, _MEMBERS, _GROUPS) + """
SELECT CAST(g.g AS BIGINT) AS media_member_group_key, CAST(a.media_member_key AS BIGINT) AS media_member_key
FROM credited a JOIN groups g ON g.t = a.t"""

MEDIA_FACT_SQL = _with(_TB, _DETAILS, _STARTS, _ENDS, _SERIES, _MEMBERS, _GROUPS, _TITLE_GROUPS, _FACT) + """
SELECT * FROM fact"""

LOOKUP_GROUP_KEY_SQL = _with(_TB, _MEMBERS, _GROUPS, _TITLE_GROUPS) + """
SELECT tconst, CAST(g AS BIGINT) AS media_member_group_key FROM tg"""

TITLE_CREDIT_ROSTER_SQL = _with(_TB, _MEMBERS, _GROUPS) + """
SELECT DISTINCT CAST(g.g AS BIGINT) AS media_member_group_key, CAST(m.media_member_key AS BIGINT) AS media_member_key,
       m.nconst AS member_id, m.primaryName AS primary_name, m.category AS job_category, m.job AS job_title
FROM credited c JOIN groups g ON g.t = c.t JOIN members m ON m.media_member_key = c.media_member_key"""

JOIN_CREDIT_MEMBER_KEYS_SQL = _with(_TB, _MEMBERS) + """
SELECT l.tconst, l.nconst, CAST(m.media_member_key AS BIGINT) AS media_member_key
FROM (SELECT DISTINCT b_tconst AS tconst, nconst, b_tconst, titleType, primaryTitle, originalTitle,
             isAdult, startYear, endYear, runtimeMinutes, genre, p_tconst, ordering, category, job,
             n_nconst, primaryName, birthYear, deathYear, primaryProfession
      FROM joined WHERE nconst IS NOT NULL) l
JOIN members m ON m.p_tconst = l.tconst AND m.nconst = l.nconst"""

JOIN_BRIDGE_MEMBERS_SQL = _with(_TB, _MEMBERS, _GROUPS) + """
SELECT CAST(g.g AS BIGINT) AS media_member_group_key, CAST(a.media_member_key AS BIGINT) AS media_member_key,
       m.nconst AS member_id, m.primaryName AS primary_name, m.category AS job_category
FROM credited a JOIN credited b ON a.t = b.t AND a.p = b.p JOIN groups g ON g.t = a.t
JOIN members m ON m.media_member_key = a.media_member_key"""

DEFAULT_UNKNOWN_KEY_SQL = _with(_TB, _STARTS, _ENDS, _SERIES) + """
SELECT b.tconst, CAST(coalesce(s.series_details_sk, 1) AS BIGINT) AS series_details_sk,
       CAST(coalesce(sd.starting_date_sk, 1) AS BIGINT) AS starting_date_sk,
       CAST(coalesce(ed.ending_date_sk, 1) AS BIGINT) AS ending_date_sk
FROM tb b
LEFT JOIN series s ON s.series_episode_id = b.tconst
LEFT JOIN starts sd ON sd.starting_year = b.startYear
LEFT JOIN ends ed ON ed.ending_year = b.endYear"""

LOOKUP_DIMENSION_KEYS_SQL = _with(_TB, _DETAILS, _STARTS, _ENDS, _SERIES) + """
SELECT b.tconst, CAST(d.media_details_sk AS BIGINT) AS media_details_sk,
       CAST(s.series_details_sk AS BIGINT) AS series_details_sk,
       CAST(sd.starting_date_sk AS BIGINT) AS starting_date_sk,
       CAST(ed.ending_date_sk AS BIGINT) AS ending_date_sk
FROM tb b
LEFT JOIN details d ON d.media_id = b.tconst
LEFT JOIN series s ON s.series_episode_id = b.tconst
LEFT JOIN starts sd ON sd.starting_year = b.startYear
LEFT JOIN ends ed ON ed.ending_year = b.endYear"""

TITLES_VOTES_BY_START_YEAR_SQL = _with(_TB, _STARTS) + """,
keyed AS (
  SELECT DISTINCT CAST(coalesce(s.starting_date_sk, 1) AS BIGINT) AS starting_date_sk,
         s.starting_year, b.tconst
  FROM tb b LEFT JOIN starts s ON s.starting_year = b.startYear)
SELECT k.starting_date_sk, k.starting_year, CAST(count(DISTINCT k.tconst) AS BIGINT) AS titles,
       CAST(coalesce(sum(v.votes), 0) AS BIGINT) AS votes
FROM keyed k
LEFT JOIN (SELECT tconst, sum(numVotes) AS votes FROM title_ratings GROUP BY tconst) v ON v.tconst = k.tconst
GROUP BY k.starting_date_sk, k.starting_year"""

FACT_DENORMALIZED_SQL = _with(
    _TB, _DETAILS, _STARTS, _ENDS, _SERIES, _MEMBERS, _GROUPS, _TITLE_GROUPS, _FACT
) + """
SELECT d.media_id, d.primary_title, d.genre, s.starting_year, e.ending_year,
       se.series_parent_id, se.season_number, f.average_rating, f.num_votes, f.runtime_minutes
FROM fact f
LEFT JOIN details d ON d.media_details_sk = f.media_details_sk
LEFT JOIN starts s ON s.starting_date_sk = f.starting_date_sk
LEFT JOIN ends e ON e.ending_date_sk = f.ending_date_sk
LEFT JOIN series se ON se.series_details_sk = f.series_details_sk"""

KEY_HIGH_WATER_MARK_SQL = f"""
SELECT CAST(CASE WHEN count(*) = 0 THEN NULL
                 ELSE {counter_sql('media_details_starting_sk')} + count(*) END AS BIGINT) AS high_water
FROM title_basics"""


# ---------------------------------------------------------------------------
# Jobs


def _inputs(spark: SparkSession, folder: str) -> tuple[Feeds, dict[str, int]]:
    return common.feeds(spark, folder), common.counters(spark, folder)


def _members(feeds: Feeds, counters: dict[str, int]) -> DataFrame:
    rows = star.member_rows(feeds.title_basics, feeds.title_principals, feeds.name_basics)
    return star.keyed_members(rows, counters["media_member_starting_sk"])


def media_details_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Every title row under a gap-free key continuing the details counter."""
    feeds, counters = _inputs(spark, folder)
    return star.media_details_dim(feeds.title_basics, counters["media_details_starting_sk"])


def starting_date_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct known start years, keyed ascending from their counter."""
    feeds, counters = _inputs(spark, folder)
    return star.starting_date_dim(feeds.title_basics, counters["starting_date_sk"])


def ending_date_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct known end years, keyed ascending from their counter; may be empty."""
    feeds, counters = _inputs(spark, folder)
    return star.ending_date_dim(feeds.title_basics, counters["ending_date_sk"])


def series_details_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Every episode row, known title or not, keyed from the series counter."""
    feeds, counters = _inputs(spark, folder)
    return star.series_details_dim(feeds.title_episodes, counters["series_details_starting_sk"])


def media_member_dim(spark: SparkSession, folder: str) -> DataFrame:
    """One keyed row per distinct title-credit-person combination."""
    feeds, counters = _inputs(spark, folder)
    return star.media_member_dim(_members(feeds, counters))


def media_member_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Member keys under one group key per credited title, with the squared repeats."""
    feeds, counters = _inputs(spark, folder)
    members = _members(feeds, counters)
    groups = star.title_group_keys(members, counters["member_bridge_starting_sk"])
    return star.media_member_bridge(members, groups)


def media_member_bridge_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The member bridge with each (group key, member key) pair once."""
    feeds, counters = _inputs(spark, folder)
    members = _members(feeds, counters)
    groups = star.title_group_keys(members, counters["member_bridge_starting_sk"])
    return star.media_member_bridge(members, groups, dedup=True)


def media_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table of the star built from the folder's feeds and counters."""
    feeds, counters = _inputs(spark, folder)
    return star.build_star(feeds, counters).media_fact


def lookup_group_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's group key, NULL for uncredited titles or credits without a person."""
    feeds, counters = _inputs(spark, folder)
    members = _members(feeds, counters)
    groups = star.title_group_keys(members, counters["member_bridge_starting_sk"])
    return star.title_groups(feeds.title_basics, members, groups)


def title_credit_roster(spark: SparkSession, folder: str) -> DataFrame:
    """For each group key, the credited people as a star consumer lists them."""
    feeds, counters = _inputs(spark, folder)
    members = _members(feeds, counters)
    groups = star.title_group_keys(members, counters["member_bridge_starting_sk"])
    pairs = star.media_member_bridge(members, groups, dedup=True)
    people = star.media_member_dim(members).select(
        "media_member_key", "member_id", "primary_name", "job_category", "job_title"
    )
    return pairs.join(people, "media_member_key").select(
        "media_member_group_key", "media_member_key", "member_id", "primary_name", "job_category", "job_title"
    )


def join_credit_member_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Credits matched to the member rows built from them, one row per repeat pair."""
    feeds, counters = _inputs(spark, folder)
    members = _members(feeds, counters)
    left = members.where(F.col("tp_nconst").isNotNull()).select(
        F.col("tb_tconst").alias("tconst"), F.col("tp_nconst").alias("nconst")
    )
    right = members.where(F.col("tp_nconst").isNotNull()).select(
        F.col("tp_tconst").alias("tconst"), F.col("tp_nconst").alias("nconst"), "media_member_key"
    )
    return left.join(right, ["tconst", "nconst"], "inner").select("tconst", "nconst", "media_member_key")


def join_bridge_members(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge rows expanded to member attributes through the member key."""
    feeds, counters = _inputs(spark, folder)
    members = _members(feeds, counters)
    groups = star.title_group_keys(members, counters["member_bridge_starting_sk"])
    bridge = star.media_member_bridge(members, groups)
    people = star.media_member_dim(members).select("media_member_key", "member_id", "primary_name", "job_category")
    return bridge.join(people, "media_member_key", "left").select(
        "media_member_group_key", "media_member_key", "member_id", "primary_name", "job_category"
    )


def _dims(feeds: Feeds, counters: dict[str, int]) -> tuple[DataFrame, DataFrame, DataFrame]:
    basics = feeds.title_basics
    return (
        star.starting_date_dim(basics, counters["starting_date_sk"]),
        star.ending_date_dim(basics, counters["ending_date_sk"]),
        star.series_details_dim(feeds.title_episodes, counters["series_details_starting_sk"]),
    )


def default_unknown_key(spark: SparkSession, folder: str) -> DataFrame:
    """Series, start-year and end-year keys per title row, missing ones set to 1."""
    feeds, counters = _inputs(spark, folder)
    starts, ends, series = _dims(feeds, counters)
    b = feeds.title_basics.select("tconst", "startYear", "endYear")
    y0 = starts.select(F.col("starting_year").alias("startYear"), "starting_date_sk")
    y1 = ends.select(F.col("ending_year").alias("endYear"), "ending_date_sk")
    b = b.join(y0, "startYear", "left").join(y1, "endYear", "left")
    known = b.where(F.col("tconst").isNotNull()).join(star.completed_episodes(b, series), "tconst")
    unknown_titles = b.where(F.col("tconst").isNull()).withColumn("series_details_sk", F.lit(None).cast("long"))
    joined = known.unionByName(unknown_titles)
    return joined.select(
        "tconst",
        unknown("series_details_sk").alias("series_details_sk"),
        unknown("starting_date_sk").alias("starting_date_sk"),
        unknown("ending_date_sk").alias("ending_date_sk"),
    )


def lookup_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys of each title row swapped for surrogate keys, no defaults."""
    feeds, counters = _inputs(spark, folder)
    starts, ends, series = _dims(feeds, counters)
    details = star.media_details_dim(feeds.title_basics, counters["media_details_starting_sk"])
    keyed = star.lookup_keys(feeds.title_basics, details, series, starts, ends, distinct_titles=False)
    return keyed.select("tconst", "media_details_sk", "series_details_sk", "starting_date_sk", "ending_date_sk")


def titles_votes_by_start_year(spark: SparkSession, folder: str) -> DataFrame:
    """Titles and votes per start-year key, the unknown year (key 1) included."""
    feeds, counters = _inputs(spark, folder)
    starts = star.starting_date_dim(feeds.title_basics, counters["starting_date_sk"])
    return votes_by_start_year(feeds.title_basics, feeds.title_ratings, starts)


def votes_by_start_year(basics: DataFrame, ratings: DataFrame, starts: DataFrame) -> DataFrame:
    """Distinct titles and their votes per start-year key; NULL years get key 1.

    Votes are summed per title before the join, so a much-rated title adds
    one row to the shuffle, not one per rating.
    """
    votes = ratings.groupBy("tconst").agg(F.sum("numVotes").alias("numVotes"))
    return rated_titles_by_start_year(basics.select("tconst", "startYear").distinct().join(votes, "tconst", "left"), starts)


def rated_titles_by_start_year(titles: DataFrame, starts: DataFrame) -> DataFrame:
    """``votes_by_start_year`` from one row per title and year: tconst, startYear, numVotes (NULL if unrated)."""
    by_year = titles.groupBy("startYear").agg(F.count("tconst").alias("titles"), F.sum("numVotes").alias("votes"))
    keyed = by_year.join(starts.withColumnRenamed("starting_year", "startYear"), "startYear", "left")
    return keyed.select(
        unknown("starting_date_sk").alias("starting_date_sk"),
        F.col("startYear").alias("starting_year"),
        F.col("titles").cast("long").alias("titles"),
        F.coalesce("votes", F.lit(0)).cast("long").alias("votes"),
    )


def fact_denormalized(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact row joined back to its dimensions into one wide row."""
    feeds, counters = _inputs(spark, folder)
    s = star.build_star(feeds, counters)
    return wide_facts(s.media_fact, s.tables()).select(
        "media_id", "primary_title", "genre", "starting_year", "ending_year", "series_parent_id",
        "season_number", "average_rating", "num_votes", "runtime_minutes",
    )


def wide_facts(facts: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """``facts`` with the attributes that their keys stand for, NULL for unknown ones."""
    d = dims["media_details_dim"].select("media_details_sk", "media_id", "primary_title", "genre")
    y0 = dims["starting_date_dim"].select("starting_date_sk", "starting_year")
    y1 = dims["ending_date_dim"].select("ending_date_sk", "ending_year")
    se = dims["series_details_dim"].select("series_details_sk", "series_parent_id", "season_number")
    return (
        facts.join(d, "media_details_sk", "left")
        .join(y0, "starting_date_sk", "left")
        .join(y1, "ending_date_sk", "left")
        .join(se, "series_details_sk", "left")
    )


def key_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The last key the details dimension issues: its greatest key, NULL when empty."""
    feeds, counters = _inputs(spark, folder)
    return high_water_mark(star.media_details_dim(feeds.title_basics, counters["media_details_starting_sk"]),
                           "media_details_sk")
