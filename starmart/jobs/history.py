"""Jobs that follow titles, years and people over successive deliveries.

A row's time is the upload time of the file that delivered it, from the listing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.paths import utc_micros
from starmart.jobs import common, runs
from starmart.jobs.common import counter_sql
from starmart.operators.asof import as_of_join
from starmart.plans.genre_people import add_months, estimates
from starmart.plans.stable_years import YEAR_DIMENSIONS, publish_years
from starmart.session import new_work_dir
from starmart.sinks.warehouse import RUN_ID, Warehouse
from starmart.sources.feeds import FILE_PATH

# Upload times that part the titles into three successive loads.
YEAR_LOAD_STARTS = (dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc))

RATINGS_AS_OF_PUBLISH_SQL = """WITH published AS (
  SELECT DISTINCT tconst, last_modified AS t FROM title_basics JOIN file_manifest ON path = file_path WHERE tconst IS NOT NULL),
rated AS (
  SELECT tconst, last_modified AS t, averageRating AS r, numVotes AS n FROM title_ratings JOIN file_manifest ON path = file_path
  WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL)
SELECT p.tconst, p.t AS published_at, r AS average_rating, CAST(n AS BIGINT) AS num_votes, rated.t AS rated_at
FROM published p LEFT JOIN rated ON rated.tconst = p.tconst AND rated.t <= p.t
QUALIFY row_number() OVER (PARTITION BY p.tconst, p.t ORDER BY rated.t DESC NULLS LAST, n DESC, r DESC) = 1"""

REUSED_DIMENSION_KEYS_SQL = f"""WITH loads AS (
  SELECT startYear, endYear, 1{"".join(f" + CAST(epoch_us(last_modified) >= {utc_micros(s)} AS INTEGER)" for s in YEAR_LOAD_STARTS)} AS load
  FROM title_basics JOIN file_manifest ON path = file_path),
years AS (
  SELECT DISTINCT load, 'starting_date_dim' AS dimension, startYear AS year, {counter_sql('starting_date_sk')} AS counter FROM loads
  UNION ALL
  SELECT DISTINCT load, 'ending_date_dim', endYear, {counter_sql('ending_date_sk')} FROM loads),
first AS (SELECT dimension, year, counter, min(load) AS since FROM years WHERE year IS NOT NULL GROUP BY ALL),
keyed AS (SELECT *, counter + row_number() OVER (PARTITION BY dimension ORDER BY since, year) AS k FROM first)
SELECT CAST(load AS INTEGER) AS load, y.dimension, CAST(y.year AS INTEGER) AS year, CAST(k AS BIGINT) AS date_sk, load = since AS is_new
FROM years y JOIN keyed k ON k.dimension = y.dimension AND k.year = y.year"""


def _timed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A feed's rows with their file's upload time; rows of unlisted files are left out."""
    uploads = common.read_table(spark, folder, "file_manifest").select(F.col("path").alias(FILE_PATH), "last_modified")
    return common.feed(spark, folder, name, with_file_path=True).join(uploads, FILE_PATH)


def ratings_as_of_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's rating at every time it was published; later ratings change nothing."""
    titles = _timed(spark, folder, "title_basics").where(F.col("tconst").isNotNull()).withColumnRenamed("last_modified", "published_at")
    ratings = _timed(spark, folder, "title_ratings").where("averageRating IS NOT NULL AND numVotes IS NOT NULL")
    ratings = ratings.withColumnRenamed("last_modified", "rated_at")
    found = as_of_join(titles, ratings, "tconst", "published_at", "rated_at", ["numVotes", "averageRating"])
    return found.select(
        "tconst", "published_at", F.col("averageRating").alias("average_rating"), F.col("numVotes").alias("num_votes"), "rated_at"
    )


def reused_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The keys of each load's years over three loads; a year keeps the key of the first that had it."""
    load = runs.new_load(spark, folder, "stable-years")
    number = reduce(lambda n, start: n + (F.col("last_modified") >= F.lit(start)).cast("int"), YEAR_LOAD_STARTS, F.lit(1))
    titles = _timed(spark, folder, "title_basics").select(number.alias("load"), "startYear", "endYear")
    run_of = {publish_years(load, titles.where(F.col("load") == n)): n for n in range(1, len(YEAR_LOAD_STARTS) + 2)}
    first_run = min(run_of)
    parts = []
    for table, (column, key, name) in YEAR_DIMENSIONS.items():
        seen = titles.select("load", F.col(column).cast("int").alias(name)).distinct()
        parts.append(seen.join(load.warehouse.read(table), name).select(
            "load", F.lit(table).alias("dimension"), F.col(name).alias("year"), F.col(key).alias("date_sk"),
            (F.col(RUN_ID) - first_run + 1 == F.col("load")).alias("is_new"),
        ))
    return reduce(DataFrame.unionAll, parts)


def people_per_genre_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated people per month and genre, and so far, from sketches stored month by month."""
    day = F.date_from_unix_date(F.expr("CAST(unix_micros(last_modified) DIV 86400000000 AS INT)"))
    month = F.trunc(day, "month").alias("month")
    house = Warehouse(spark, new_work_dir(spark, "genre-people"))
    titles = _timed(spark, folder, "title_basics").where(F.col("tconst").isNotNull()).select(month, "genre", "tconst")
    add_months(house, titles, _timed(spark, folder, "title_principals").select(month, "tconst", "nconst"))
    return estimates(house)
