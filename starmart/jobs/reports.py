"""Reports on titles, people and series.

Each job takes ``(spark, folder)``. Reports over the star build it from the
folder's feeds and counters and aggregate through surrogate keys, as a consumer
would. ``*_SQL`` constants restate the results in DuckDB SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.jobs import common
from starmart.jobs.star import star_ctes
from starmart.plans import star

# How many people the credit ranking keeps.
TOP_PEOPLE = 20

GENRE_DECADE_REPORT_SQL = "WITH " + ",\n".join(star_ctes()) + """
SELECT d.genre, CAST(floor(s.starting_year / 10) * 10 AS INTEGER) AS decade,
       CAST(count(DISTINCT d.media_id) AS BIGINT) AS titles, CAST(count(*) AS BIGINT) AS fact_rows,
       avg(f.average_rating) AS mean_rating
FROM fact f
JOIN details d ON d.media_details_sk = f.media_details_sk
LEFT JOIN starts s ON s.starting_date_sk = f.starting_date_sk
GROUP BY 1, 2"""

TOP_CREDITED_PEOPLE_SQL = "WITH " + ",\n".join(star_ctes()) + f"""
SELECT m.nconst AS member_id, CAST(count(DISTINCT c.t) AS BIGINT) AS titles
FROM credited c JOIN members m ON m.media_member_key = c.media_member_key
GROUP BY m.nconst
ORDER BY titles DESC, member_id
LIMIT {TOP_PEOPLE}"""

SERIES_SEASON_REPORT_SQL = """WITH best AS (
  SELECT tconst, averageRating AS rating, numVotes AS votes FROM title_ratings
  WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC, averageRating DESC) = 1),
seasons AS (
  SELECT parentTconst AS id, seasonNumber AS season, count(e.tconst) AS episodes, count(b.tconst) AS rated,
         coalesce(sum(votes), 0) AS votes, avg(rating) AS mean
  FROM (SELECT DISTINCT parentTconst, seasonNumber, tconst FROM title_episodes WHERE parentTconst IS NOT NULL) e
  LEFT JOIN best b ON b.tconst = e.tconst GROUP BY ALL)
SELECT s.id AS series_id, CAST(season AS INTEGER) AS season_number,
       (SELECT min(primaryTitle) FROM title_basics t WHERE t.tconst = s.id) AS series_title,
       episodes, rated AS rated_episodes, CAST(votes AS BIGINT) AS votes, mean AS mean_rating,
       (SELECT arg_max(p.mean, p.season) FROM seasons p WHERE p.id = s.id AND p.season < s.season AND p.mean IS NOT NULL)
         AS previous_mean_rating
FROM seasons s"""


def genre_decade_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre and start decade: distinct titles, fact rows and mean rating, through the star.

    A fact row with the unknown start year falls in a NULL decade.
    """
    s = star.build_star(common.feeds(spark, folder), common.counters(spark, folder))
    details = s.media_details_dim.select("media_details_sk", "media_id", "genre")
    starts = s.starting_date_dim
    facts = s.media_fact.join(details, "media_details_sk", "inner").join(starts, "starting_date_sk", "left")
    decade = (F.floor(F.col("starting_year") / 10) * 10).cast("int")
    return facts.groupBy("genre", decade.alias("decade")).agg(
        F.count_distinct("media_id").cast("long").alias("titles"),
        F.count(F.lit(1)).cast("long").alias("fact_rows"),
        F.avg("average_rating").alias("mean_rating"),
    )


def top_credited_people(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty people credited on the most distinct titles, ties broken by id.

    (person, title) pairs are made distinct first, so a person credited on a
    large share of all titles is counted by many tasks, not one.
    """
    feeds = common.feeds(spark, folder)
    rows = star.member_rows(feeds.title_basics, feeds.title_principals, feeds.name_basics)
    pairs = rows.where(F.col("tp_nconst").isNotNull()).select(
        F.col("tp_nconst").alias("member_id"), F.col("tp_tconst").alias("tconst")
    ).distinct()
    counts = pairs.groupBy("member_id").agg(F.count(F.lit(1)).cast("long").alias("titles"))
    return counts.orderBy(F.col("titles").desc(), F.col("member_id").asc()).limit(TOP_PEOPLE)


def series_season_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and season: episodes, votes and mean rating, beside the last earlier season that has ratings.

    Episodes without a season form a row of their own, which has no earlier
    season and is none. An episode's rating is the one with the most votes.
    """
    episodes = common.feed(spark, folder, "title_episodes").where(F.col("parentTconst").isNotNull())
    episodes = episodes.select("parentTconst", "seasonNumber", "tconst").distinct()
    ratings = common.feed(spark, folder, "title_ratings").where("averageRating IS NOT NULL AND numVotes IS NOT NULL")
    best = ratings.groupBy("tconst").agg(F.max(F.struct("numVotes", "averageRating")).alias("best"))
    seasons = episodes.join(best, "tconst", "left").groupBy(
        F.col("parentTconst").alias("series_id"), F.col("seasonNumber").alias("season_number")
    ).agg(
        F.count("tconst").alias("episodes"), F.count("best").alias("rated_episodes"),
        F.coalesce(F.sum("best.numVotes"), F.lit(0)).cast("long").alias("votes"), F.avg("best.averageRating").alias("mean_rating"),
    )
    earlier = Window.partitionBy("series_id").orderBy(F.col("season_number").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    rated = F.when(F.col("season_number").isNotNull(), F.col("mean_rating"))
    seasons = seasons.withColumn("previous_mean_rating", F.last(rated, ignorenulls=True).over(earlier))
    titles = common.feed(spark, folder, "title_basics").groupBy(F.col("tconst").alias("series_id")).agg(F.min("primaryTitle").alias("series_title"))
    return seasons.join(titles, "series_id", "left").select(
        "series_id", "season_number", "series_title", "episodes", "rated_episodes", "votes", "mean_rating", "previous_mean_rating"
    )
