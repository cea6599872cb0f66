"""Data-quality reports on the feeds and checks on the built star.

Each job takes ``(spark, folder)``. Reports aggregate before they shuffle, so a
title or person that holds a large share of all rows is reduced map-side to
one partial row per task. ``*_SQL`` constants restate the results in DuckDB SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import resolve
from starmart.functions.runtime import DECIMAL_TEXT
from starmart.jobs import common
from starmart.jobs.common import counter_sql
from starmart.jobs.star import star_ctes
from starmart.operators.counters import TABLE_COUNTERS, apply_updates, counter_state, updates_frame
from starmart.plans import star
from starmart.session import new_work_dir
from starmart.sources.feeds import FEED_SCHEMAS, FILE_PATH

# Reasons a title row is set aside, in the order they are checked.
QUARANTINE_REASONS = ("missing_tconst", "bad_runtime", "bad_years")

ORPHAN_CREDITS_SQL = """
SELECT p.tconst, p.ordering, p.nconst, p.file_path FROM title_principals p
WHERE p.tconst IS NULL OR NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = p.tconst)"""

ORPHAN_RATINGS_SQL = """
SELECT r.tconst, r.averageRating, r.numVotes, r.file_path FROM title_ratings r
WHERE r.tconst IS NULL OR NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = r.tconst)"""

ORPHAN_EPISODES_SQL = """
WITH t AS (SELECT DISTINCT tconst FROM title_basics WHERE tconst IS NOT NULL),
f AS (
  SELECT e.tconst, e.parentTconst,
         e.tconst IS NULL OR e.tconst NOT IN (SELECT tconst FROM t) AS no_episode,
         e.parentTconst IS NULL OR e.parentTconst NOT IN (SELECT tconst FROM t) AS no_parent
  FROM title_episodes e)
SELECT tconst, parentTconst,
       CASE WHEN no_episode AND no_parent THEN 'both' WHEN no_episode THEN 'episode' ELSE 'parent' END AS missing
FROM f WHERE no_episode OR no_parent"""

UNKNOWN_PEOPLE_SQL = """
SELECT p.nconst, CAST(count(*) AS BIGINT) AS credits FROM title_principals p
WHERE p.nconst IS NOT NULL
  AND EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = p.tconst)
  AND NOT EXISTS (SELECT 1 FROM name_basics n WHERE n.nconst = p.nconst)
GROUP BY p.nconst"""

REPEATED_TITLE_ROWS_SQL = """
WITH rows AS (
  SELECT 'title_basics' AS feed, tconst,
         [tconst, titleType, primaryTitle, originalTitle, CAST(isAdult AS VARCHAR), CAST(startYear AS VARCHAR),
          CAST(endYear AS VARCHAR), CAST(runtimeMinutes AS VARCHAR), genre] AS r
  FROM title_basics
  UNION ALL
  SELECT 'title_ratings', tconst, [tconst, CAST(averageRating AS VARCHAR), CAST(numVotes AS VARCHAR)]
  FROM title_ratings
  UNION ALL
  SELECT 'title_episodes', tconst,
         [tconst, parentTconst, CAST(seasonNumber AS VARCHAR), CAST(episodeNumber AS VARCHAR)]
  FROM title_episodes)
SELECT feed, tconst, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT r) AS BIGINT) AS distinct_rows
FROM rows WHERE tconst IS NOT NULL GROUP BY feed, tconst HAVING count(*) >= 2"""

REDELIVERED_ROWS_SQL = """
SELECT tconst, ordering, nconst, category, job, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT file_path) AS BIGINT) AS files
FROM title_principals GROUP BY tconst, ordering, nconst, category, job HAVING count(*) >= 2"""

PERSON_RECORD_CONFLICTS_SQL = """
SELECT nconst, CAST(count(*) AS BIGINT) AS versions FROM (
  SELECT DISTINCT nconst, primaryName, birthYear, deathYear, primaryProfession FROM name_basics)
GROUP BY nconst HAVING count(*) >= 2"""

FEED_QUARANTINE_SQL = """
WITH c AS (
  SELECT tconst, file_path,
    CASE WHEN tconst IS NULL OR trim(tconst, ' ') = '' THEN 'missing_tconst'
         WHEN runtimeMinutes IS NOT NULL AND CAST(runtimeMinutes AS VARCHAR) <> '\\N'
              AND NOT regexp_full_match(trim(CAST(runtimeMinutes AS VARCHAR), ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
           THEN 'bad_runtime'
         WHEN endYear < startYear THEN 'bad_years' END AS reason
  FROM title_basics)
SELECT tconst, file_path, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'quarantined' END AS status, reason FROM c"""

STAR_INTEGRITY_CHECK_SQL = "WITH " + ",\n".join(star_ctes()) + """
SELECT 'series_details_sk' AS key_column, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE series_details_sk = 1) AS BIGINT) AS defaulted,
       CAST(count(*) FILTER (WHERE series_details_sk IS DISTINCT FROM 1
             AND series_details_sk NOT IN (SELECT series_details_sk FROM series)) AS BIGINT) AS unresolved
FROM fact
UNION ALL
SELECT 'starting_date_sk', count(*), count(*) FILTER (WHERE starting_date_sk = 1),
       count(*) FILTER (WHERE starting_date_sk IS DISTINCT FROM 1
             AND coalesce(starting_date_sk NOT IN (SELECT starting_date_sk FROM starts), true))
FROM fact
UNION ALL
SELECT 'ending_date_sk', count(*), count(*) FILTER (WHERE ending_date_sk = 1),
       count(*) FILTER (WHERE ending_date_sk IS DISTINCT FROM 1
             AND coalesce(ending_date_sk NOT IN (SELECT ending_date_sk FROM ends), true))
FROM fact
UNION ALL
SELECT 'media_details_sk', count(*), 0,
       count(*) FILTER (WHERE coalesce(media_details_sk NOT IN (SELECT media_details_sk FROM details), true))
FROM fact
UNION ALL
SELECT 'media_member_group_key', count(*), count(*) FILTER (WHERE media_member_group_key IS NULL),
       count(*) FILTER (WHERE media_member_group_key IS NOT NULL
             AND media_member_group_key NOT IN (SELECT media_member_group_key FROM bridge))
FROM fact"""

SURROGATE_KEY_AUDIT_SQL = "WITH " + ",\n".join(star_ctes()) + ",\n" + """
audit AS (
  SELECT 'media_details_dim' AS table_name, media_details_sk AS k, 'media_details_starting_sk' AS c, false AS shared FROM details
  UNION ALL SELECT 'starting_date_dim', starting_date_sk, 'starting_date_sk', false FROM starts
  UNION ALL SELECT 'ending_date_dim', ending_date_sk, 'ending_date_sk', false FROM ends
  UNION ALL SELECT 'series_details_dim', series_details_sk, 'series_details_starting_sk', false FROM series
  UNION ALL SELECT 'media_member_dim', media_member_key, 'media_member_starting_sk', false FROM members
  UNION ALL SELECT 'media_member_bridge', media_member_group_key, 'member_bridge_starting_sk', true FROM bridge),
names(table_name, c) AS (VALUES ('media_details_dim', 'media_details_starting_sk'),
  ('starting_date_dim', 'starting_date_sk'), ('ending_date_dim', 'ending_date_sk'),
  ('series_details_dim', 'series_details_starting_sk'), ('media_member_dim', 'media_member_starting_sk'),
  ('media_member_bridge', 'member_bridge_starting_sk')),
counters AS (SELECT n.table_name, coalesce(max(k.sk_value), 1) AS counter
             FROM names n LEFT JOIN key_counters k ON k.stat_name = n.c GROUP BY n.table_name),
per AS (SELECT table_name, count(DISTINCT k) AS n, count(k) AS total, min(k) AS lo, max(k) AS hi,
               bool_or(shared) AS shared FROM audit GROUP BY table_name)
SELECT c.table_name, CAST(coalesce(p.n, 0) AS BIGINT) AS n, CAST(c.counter AS BIGINT) AS counter,
       coalesce(p.n, 0) = 0 OR (p.lo = c.counter + 1 AND p.hi = c.counter + p.n AND (p.shared OR p.total = p.n)) AS ok
FROM counters c LEFT JOIN per p ON p.table_name = c.table_name"""

KEY_COUNTER_STATE_SQL = """
WITH names(stat_name) AS (VALUES ('media_details_starting_sk'), ('media_member_starting_sk'),
  ('member_bridge_starting_sk'), ('series_details_starting_sk'), ('starting_date_sk'), ('ending_date_sk'))
SELECT n.stat_name, CAST(coalesce(max(k.sk_value), 1) AS BIGINT) AS before,
       CAST(coalesce(max(k.sk_value), 1) AS BIGINT) AS after
FROM names n LEFT JOIN key_counters k ON k.stat_name = n.stat_name GROUP BY n.stat_name"""

INCREMENTAL_KEY_CONTINUATION_SQL = f"""
WITH b AS (
  SELECT t.*, CASE WHEN regexp_extract(m.key, '^[^/]+/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1) < '2024/04/01'
                        AND regexp_matches(m.key, '^[^/]+/[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/')
                   THEN 0 ELSE 1 END AS batch
  FROM title_basics t LEFT JOIN file_manifest m ON m.path = t.file_path)
SELECT CAST(batch AS INTEGER) AS batch,
       CAST({counter_sql('media_details_starting_sk')} + row_number() OVER (
         ORDER BY batch, primaryTitle NULLS FIRST, tconst NULLS FIRST, originalTitle NULLS FIRST,
                  titleType NULLS FIRST, genre NULLS FIRST) AS BIGINT) AS media_details_sk,
       tconst AS media_id
FROM b"""

# Date folders of a file key, and the first date of the second batch.
DATE_FOLDERS = r"^[^/]+/([0-9]{4}/[0-9]{2}/[0-9]{2})/"
SECOND_BATCH_FROM = "2024/04/01"


def quarantine_reason(tconst: Column, runtime_text: Column, start: Column, end: Column) -> Column:
    """The first failing check of a title row, NULL when it conforms."""
    text = runtime_text.cast("string")
    bad_runtime = text.isNotNull() & (text != F.lit("\\N")) & ~F.trim(text).rlike(DECIMAL_TEXT)
    return (
        F.when(tconst.isNull() | (F.trim(tconst) == ""), F.lit("missing_tconst"))
        .when(bad_runtime, F.lit("bad_runtime"))
        .when(end < start, F.lit("bad_years"))
    )


def classify_titles(raw: DataFrame) -> DataFrame:
    """Each raw title row with ``status`` and ``reason``; other columns kept."""
    reason = quarantine_reason(F.col("tconst"), F.col("runtimeMinutes"), F.col("startYear"), F.col("endYear"))
    return raw.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    )


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split title rows into accepted and quarantined; quarantined rows go to their own table."""
    classified = classify_titles(common.read_table(spark, folder, "title_basics"))
    out = new_work_dir(spark, "quarantine")
    classified.where(F.col("status") == "quarantined").write.mode("overwrite").parquet(f"{out}/title_basics")
    return classified.select("tconst", FILE_PATH, "status", "reason")


def _titles(spark: SparkSession, folder: str) -> DataFrame:
    return common.feed(spark, folder, "title_basics").select("tconst").where(F.col("tconst").isNotNull()).distinct()


def orphan_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Credits naming no known title (or none), which the member build drops."""
    credits = common.feed(spark, folder, "title_principals", with_file_path=True)
    return credits.join(_titles(spark, folder), "tconst", "left_anti").select("tconst", "ordering", "nconst", FILE_PATH)


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings naming no known title (or none); they never reach the fact."""
    ratings = common.feed(spark, folder, "title_ratings", with_file_path=True)
    return ratings.join(_titles(spark, folder), "tconst", "left_anti").select(
        "tconst", "averageRating", "numVotes", FILE_PATH
    )


def orphan_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes whose own id or series id names no known title."""
    episodes = common.feed(spark, folder, "title_episodes").select("tconst", "parentTconst")
    titles = _titles(spark, folder)
    own = titles.select(F.col("tconst").alias("_own"))
    parent = titles.select(F.col("tconst").alias("_parent"))
    flagged = episodes.join(own, episodes.tconst == own._own, "left").join(
        parent, episodes.parentTconst == parent._parent, "left"
    )
    no_episode = F.col("_own").isNull()
    no_parent = F.col("_parent").isNull()
    missing = F.when(no_episode & no_parent, "both").when(no_episode, "episode").otherwise("parent")
    return flagged.where(no_episode | no_parent).select("tconst", "parentTconst", missing.alias("missing"))


def unknown_people(spark: SparkSession, folder: str) -> DataFrame:
    """People credited on known titles but missing from the people feed, with their credit counts."""
    credits = common.feed(spark, folder, "title_principals").select("tconst", "nconst")
    known = credits.where(F.col("nconst").isNotNull()).join(_titles(spark, folder), "tconst", "left_semi")
    people = common.feed(spark, folder, "name_basics").select("nconst").where(F.col("nconst").isNotNull()).distinct()
    counts = known.groupBy("nconst").agg(F.count(F.lit(1)).cast("long").alias("credits"))
    return counts.join(people, "nconst", "left_anti")


def repeated_title_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Title ids occurring in two or more rows of basics, ratings or episodes.

    Rows are compared as delivered, so runtimes written in different ways differ.
    """
    parts = []
    for name in ("title_basics", "title_ratings", "title_episodes"):
        raw = common.read_table(spark, folder, name)
        cols = [f.name for f in FEED_SCHEMAS[name].fields]
        rows = raw.select(*[F.col(resolve(raw, c)).alias(c) for c in cols]).where(F.col("tconst").isNotNull())
        per_row = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        per_title = per_row.groupBy("tconst").agg(
            F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
        )
        parts.append(per_title.where(F.col("row_count") >= 2).select(F.lit(name).alias("feed"), "*"))
    return reduce(DataFrame.unionAll, parts)


def redelivered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Credit rows arriving identically more than once, with copies and distinct files."""
    credits = common.feed(spark, folder, "title_principals", with_file_path=True)
    cols = [f.name for f in FEED_SCHEMAS["title_principals"].fields]
    per_file = credits.groupBy(*cols, FILE_PATH).agg(F.count(F.lit(1)).alias("_n"))
    per_row = per_file.groupBy(*cols).agg(
        F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("files")
    )
    return per_row.where(F.col("copies") >= 2)


def person_record_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """People delivered with two or more different sets of attributes."""
    names = common.feed(spark, folder, "name_basics").distinct()
    versions = names.groupBy("nconst").agg(F.count(F.lit(1)).cast("long").alias("versions"))
    return versions.where(F.col("versions") >= 2)


def _built_star(spark: SparkSession, folder: str) -> star.Star:
    return star.build_star(common.feeds(spark, folder), common.counters(spark, folder))


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact key column: rows, rows holding the default, and rows that resolve nowhere."""
    s = _built_star(spark, folder)
    spec = [
        ("series_details_sk", s.series_details_dim, "one"),
        ("starting_date_sk", s.starting_date_dim, "one"),
        ("ending_date_sk", s.ending_date_dim, "one"),
        ("media_details_sk", s.media_details_dim, "none"),
        ("media_member_group_key", s.media_member_bridge, "null"),
    ]
    fact = s.media_fact
    long_fact = fact.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("long").alias("v")) for c, _, _ in spec]))
        .alias("kv")
    ).groupBy("kv.key_column", "kv.v").agg(F.count(F.lit(1)).alias("_n"))
    dims = reduce(
        DataFrame.unionAll,
        [d.select(F.lit(c).alias("key_column"), F.col(c).cast("long").alias("v")).distinct() for c, d, _ in spec],
    ).withColumn("_found", F.lit(True))
    # Most facts share a few keys, so facts are counted per key before the join.
    joined = long_fact.join(dims, ["key_column", "v"], "left")
    default = F.lit(False)
    for c, _, kind in spec:
        if kind == "one":
            default = F.when(F.col("key_column") == c, F.col("v") == 1).otherwise(default)
        elif kind == "null":
            default = F.when(F.col("key_column") == c, F.col("v").isNull()).otherwise(default)
    is_default = F.coalesce(default, F.lit(False))
    return joined.groupBy("key_column").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(is_default, F.col("_n")).otherwise(0)).alias("defaulted"),
        F.sum(F.when(~is_default & F.col("_found").isNull(), F.col("_n")).otherwise(0)).alias("unresolved"),
    )


def surrogate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyed table: distinct keys, its counter, and whether keys are exactly counter+1..counter+n."""
    s = _built_star(spark, folder)
    counters = counter_state(common.read_table(spark, folder, "key_counters"))
    keyed = [
        ("media_details_dim", s.media_details_dim, "media_details_sk", False),
        ("starting_date_dim", s.starting_date_dim, "starting_date_sk", False),
        ("ending_date_dim", s.ending_date_dim, "ending_date_sk", False),
        ("series_details_dim", s.series_details_dim, "series_details_sk", False),
        ("media_member_dim", s.media_member_dim, "media_member_key", False),
        ("media_member_bridge", s.media_member_bridge, "media_member_group_key", True),
    ]
    parts = []
    for name, df, key, shared in keyed:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(per_key.agg(
            F.count(F.lit(1)).cast("long").alias("n"),
            F.min(key).cast("long").alias("lo"),
            F.max(key).cast("long").alias("hi"),
            (F.lit(shared) | F.coalesce(F.max("_c") <= 1, F.lit(True))).alias("once"),
        ).select(F.lit(name).alias("table_name"), F.lit(TABLE_COUNTERS[name]).alias("stat_name"), "*"))
    stats = reduce(DataFrame.unionAll, parts)
    joined = stats.join(counters, "stat_name", "left")
    ok = (F.col("n") == 0) | (
        (F.col("lo") == F.col("before") + 1) & (F.col("hi") == F.col("before") + F.col("n")) & F.col("once")
    )
    return joined.select("table_name", "n", F.col("before").alias("counter"), ok.alias("ok"))


def key_counter_state(spark: SparkSession, folder: str, updates: dict[str, int | None] | None = None) -> DataFrame:
    """The six counters before and after applying a run's high-water marks (none by default)."""
    state = counter_state(common.read_table(spark, folder, "key_counters"))
    return apply_updates(state, updates_frame(spark, updates or {}))


def incremental_key_continuation(spark: SparkSession, folder: str) -> DataFrame:
    """Title rows in two batches by file date; batch 1's keys carry on from batch 0's."""
    rows = common.feed(spark, folder, "title_basics", with_file_path=True, row_identity=True)
    listing = common.read_table(spark, folder, "file_manifest").select(
        F.col("path").alias(FILE_PATH), F.regexp_extract("key", DATE_FOLDERS, 1).alias("_date")
    )
    dated = rows.join(listing, FILE_PATH, "left")
    batch = F.when((F.col("_date") != "") & (F.col("_date") < SECOND_BATCH_FROM), 0).otherwise(1)
    batched = dated.withColumn(star.BATCH, batch.cast("int")).drop(FILE_PATH, "_date")
    offset = common.counters(spark, folder)["media_details_starting_sk"]
    keyed = star.media_details_dim(batched, offset, batched=True)
    return keyed.select(F.col(star.BATCH).alias("batch"), "media_details_sk", "media_id")
