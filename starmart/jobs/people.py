"""Jobs about people: how they are linked through titles, and how their records changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs import common
from starmart.operators.history import validity_periods
from starmart.operators.reach import steps_from
from starmart.sources.feeds import FILE_PATH

# The person that the degrees of separation start from, unless another is given.
START_PERSON = "nm9990000001"

PERSON_HISTORY_SQL = """WITH delivered AS (
  SELECT nconst, last_modified AS t, primaryName AS a, birthYear AS b, deathYear AS c, primaryProfession AS d
  FROM name_basics JOIN file_manifest ON path = file_path WHERE nconst IS NOT NULL),
latest AS (
  SELECT * FROM delivered QUALIFY row_number() OVER (
    PARTITION BY nconst, t ORDER BY a DESC NULLS LAST, b DESC NULLS LAST, c DESC NULLS LAST, d DESC NULLS LAST) = 1),
compared AS (
  SELECT *, row_number() OVER w = 1 OR a IS DISTINCT FROM lag(a) OVER w OR b IS DISTINCT FROM lag(b) OVER w
         OR c IS DISTINCT FROM lag(c) OVER w OR d IS DISTINCT FROM lag(d) OVER w AS changed
  FROM latest WINDOW w AS (PARTITION BY nconst ORDER BY t))
SELECT nconst, CAST(row_number() OVER w AS INTEGER) AS version, a AS primary_name, CAST(b AS INTEGER) AS birth_year,
       CAST(c AS INTEGER) AS death_year, d AS primary_profession, t AS valid_from, lead(t) OVER w AS valid_to
FROM compared WHERE changed WINDOW w AS (PARTITION BY nconst ORDER BY t)"""


def degrees_of_separation(spark: SparkSession, folder: str, start: str = START_PERSON) -> DataFrame:
    """How many shared titles lie between ``start`` and every other credited person; NULL without a chain."""
    titles = common.feed(spark, folder, "title_basics").select("tconst")
    credits = common.feed(spark, folder, "title_principals").select("tconst", "nconst").join(titles, "tconst", "left_semi")
    return steps_from(credits.select(F.col("nconst").alias("member"), F.col("tconst").alias("grp")), start).withColumnRenamed("member", "nconst")


def person_history_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each person's record with the time from and until which it held."""
    uploads = common.read_table(spark, folder, "file_manifest").select(F.col("path").alias(FILE_PATH), "last_modified")
    rows = common.feed(spark, folder, "name_basics", with_file_path=True).where(F.col("nconst").isNotNull()).join(uploads, FILE_PATH)
    periods = validity_periods(rows, "nconst", "last_modified", ["primaryName", "birthYear", "deathYear", "primaryProfession"])
    return periods.withColumnsRenamed({
        "primaryName": "primary_name", "birthYear": "birth_year", "deathYear": "death_year", "primaryProfession": "primary_profession",
    })
