"""The film and television star schema: five dimensions, one bridge, one fact.

Every builder is a function from conformed feeds (see ``starmart.sources.feeds``)
and a counter offset to a DataFrame. Keyed tables are materialised once by
``assign_keys``, so a dimension and every table that points to it always agree.

Builders accept ``batched=True`` to build many incremental batches in one
pass. Then basics and episodes carry the batch they belong to in ``_batch``,
and credits, people and ratings carry the first batch that may see them;
a batch sees every row whose ``_batch`` is at most its own. Keys are ordered
by batch first, so batch n+1 continues batch n's keys without a gap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import prefix_columns
from starmart.functions.runtime import runtime_hours, runtime_seconds, truncate_to_int
from starmart.operators.keys import assign_keys
from starmart.operators.lookup import default_unknown_key
from starmart.sources.feeds import FEED_SCHEMAS, ROW_IDENTITY, Feeds

BATCH = "_batch"

# Credits of one person that a join with people keeps together; those of busier people are dealt into shares.
CREDITS_PER_SHARE = 100_000
# Shares for rows that name no person and so match nobody.
BLANK_SHARES = 4096

# Output tables in load order, the fact last.
STAR_TABLES: tuple[str, ...] = (
    "media_details_dim",
    "starting_date_dim",
    "ending_date_dim",
    "series_details_dim",
    "media_member_dim",
    "media_member_bridge",
    "media_fact",
)

# Surrogate key column of each keyed table (the group key for the bridge).
TABLE_KEYS: dict[str, str | None] = {
    "media_details_dim": "media_details_sk",
    "starting_date_dim": "starting_date_sk",
    "ending_date_dim": "ending_date_sk",
    "series_details_dim": "series_details_sk",
    "media_member_dim": "media_member_key",
    "media_member_bridge": "media_member_group_key",
    "media_fact": None,
}

# Order that numbers member rows: the credit's title, billing, person, then attributes.
MEMBER_ORDER: tuple[str, ...] = (
    "tp_tconst", "tp_ordering", "tp_nconst", "nb_primaryname", "tp_job",
    "tp_category", "nb_birthyear", "nb_deathyear", "nb_primaryprofession",
)


def _b(batched: bool) -> list[str]:
    return [BATCH] if batched else []


def _declared(df: DataFrame, feed: str, batched: bool, identity: bool = False) -> DataFrame:
    extra = [c for c in ROW_IDENTITY if identity and c in df.columns]
    return df.select(*[f.name for f in FEED_SCHEMAS[feed].fields], *_b(batched), *extra)


# ---------------------------------------------------------------------------
# Dimensions


def media_details_dim(basics: DataFrame, offset: int, batched: bool = False, work_dir: str | None = None) -> DataFrame:
    """Key every basics row by (primaryTitle, tconst, originalTitle, titleType, genre)."""
    rows = _declared(basics, "title_basics", batched, identity=True)
    order = _b(batched) + ["primaryTitle", "tconst", "originalTitle", "titleType", "genre"]
    keyed = assign_keys(rows, order, "media_details_sk", offset, name="media_details_dim", work_dir=work_dir)
    return keyed.select(
        "media_details_sk",
        F.col("tconst").alias("media_id"),
        F.col("primaryTitle").alias("primary_title"),
        F.col("originalTitle").alias("original_title"),
        F.col("titleType").alias("media_type"),
        "genre",
        *_b(batched),
    )


def year_dim(
    basics: DataFrame, year: str, key: str, out: str, offset: int, batched: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Key the distinct non-null values of a year column, ascending."""
    years = basics.select(*_b(batched), F.col(year)).where(F.col(year).isNotNull()).distinct()
    keyed = assign_keys(years, _b(batched) + [year], key, offset, name=key, work_dir=work_dir)
    return keyed.select(key, F.col(year).cast("int").alias(out), *_b(batched))


def starting_date_dim(basics: DataFrame, offset: int, batched: bool = False, work_dir: str | None = None) -> DataFrame:
    """Key the distinct non-null start years."""
    return year_dim(basics, "startYear", "starting_date_sk", "starting_year", offset, batched, work_dir)


def ending_date_dim(basics: DataFrame, offset: int, batched: bool = False, work_dir: str | None = None) -> DataFrame:
    """Key the distinct non-null end years."""
    return year_dim(basics, "endYear", "ending_date_sk", "ending_year", offset, batched, work_dir)


def series_details_dim(episodes: DataFrame, offset: int, batched: bool = False, work_dir: str | None = None) -> DataFrame:
    """Key every episodes row by (tconst, parentTconst, seasonNumber, episodeNumber)."""
    rows = _declared(episodes, "title_episodes", batched, identity=True)
    order = _b(batched) + ["tconst", "parentTconst", "seasonNumber", "episodeNumber"]
    keyed = assign_keys(rows, order, "series_details_sk", offset, name="series_details_dim", work_dir=work_dir)
    return keyed.select(
        "series_details_sk",
        F.col("tconst").alias("series_episode_id"),
        F.col("parentTconst").alias("series_parent_id"),
        F.col("seasonNumber").alias("season_number"),
        F.col("episodeNumber").alias("episode_number"),
        *_b(batched),
    )


# ---------------------------------------------------------------------------
# Members and bridge


def member_rows(
    basics: DataFrame, principals: DataFrame, names: DataFrame, batched: bool = False
) -> DataFrame:
    """Distinct rows of basics ⟕ credits ⟕ people, columns prefixed tp_ and nb_.

    Of basics only the title id (``tb_tconst``) and a hash of the whole row
    (``tb_row``) are kept: members show nothing else of a title, and its texts
    would be most of what the joins and the sort hold.

    An uncredited title keeps one row with NULL credit and person columns;
    credits of unknown titles vanish; an unknown person keeps the credit's id.

    Repeated rows are dropped from each feed. Joins of distinct rows are
    distinct, so the result is not compared again.
    """
    if batched:
        b = _prefixed_with_batch(basics, "title_basics", "tb_")
        p = _prefixed_with_batch(principals, "title_principals", "tp_", "tp_batch")
        n = _prefixed_with_batch(names, "name_basics", "nb_", "nb_batch")
        b, p, n = _title_rows(b), _distinct_rows(p, "tp_batch"), _distinct_rows(n, "nb_batch")
        visible = (b.tb_tconst == p.tp_tconst) & (p.tp_batch <= b[BATCH])
        seen = p.select("tp_tconst", "tp_batch").distinct()
        unseen = (b.tb_tconst == seen.tp_tconst) & (seen.tp_batch <= b[BATCH])
    else:
        b = prefix_columns(_declared(basics, "title_basics", False), "tb_")
        p = prefix_columns(_declared(principals, "title_principals", False), "tp_")
        n = prefix_columns(_declared(names, "name_basics", False), "nb_")
        b, p, n = _title_rows(b), _distinct_rows(p), _distinct_rows(n)
        visible = b.tb_tconst == p.tp_tconst
        seen = p.select("tp_tconst").distinct()
        unseen = b.tb_tconst == seen.tp_tconst
    # Titles with credits by an inner join, which adaptive execution may split on
    # either side when one title holds a large share of the credits; titles
    # without any credit by an anti join against the distinct credited ids.
    with_credit = b.join(p, visible, "inner")
    without = b.join(seen, unseen, "left_anti").select(
        *b.columns, *[F.lit(None).cast(p.schema[c].dataType).alias(c) for c in p.columns]
    )
    credited = with_credit.unionByName(without)
    busy = (
        p.where(F.col("tp_nconst").isNotNull()).groupBy(F.col("tp_nconst").alias("_busy")).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > CREDITS_PER_SHARE)
        .select("_busy", F.ceil(F.col("_n") / CREDITS_PER_SHARE).alias("_shares"))
    )
    # A person with a large share of the credits, or all rows without a person, would otherwise meet in one task.
    shares = F.when(F.col("tp_nconst").isNull(), BLANK_SHARES).otherwise(F.coalesce("_shares", F.lit(1)))
    credited = credited.join(F.broadcast(busy), F.col("tp_nconst") == F.col("_busy"), "left").withColumn(
        "_share", F.pmod(F.xxhash64("tb_tconst", "tp_ordering", "tb_row"), shares)
    ).drop("_busy", "_shares")
    n = n.join(F.broadcast(busy), F.col("nb_nconst") == F.col("_busy"), "left").withColumn(
        "_person_share", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_shares", F.lit(1)) - 1))
    ).drop("_busy", "_shares")
    same = (credited.tp_nconst == n.nb_nconst) & (credited["_share"] == n["_person_share"])
    if batched:
        same = same & (n.nb_batch <= credited[BATCH])
    return credited.join(n, same, "left").drop("_share", "_person_share", "tp_batch", "nb_batch")


def _title_rows(basics: DataFrame) -> DataFrame:
    """The id of each distinct prefixed basics row, and a hash that tells the rows of a title apart."""
    rows = _distinct_rows(basics)
    texts = [c for c in rows.columns if c != BATCH]
    return rows.select("tb_tconst", F.xxhash64(*texts).alias("tb_row"), *[c for c in rows.columns if c == BATCH])


def _distinct_rows(df: DataFrame, first: str | None = None) -> DataFrame:
    """``df`` without repeated rows; rows that differ in ``first`` only are one, with its least value.

    Rows are shuffled before they are compared, so what a task holds depends on the number of
    partitions and not on how many rows a compressed file packs.
    """
    keys = [c for c in df.columns if c != first]
    spread = df.repartition(*keys)
    return spread.groupBy(*keys).agg(F.min(first).alias(first)) if first else spread.distinct()


def _prefixed_with_batch(df: DataFrame, feed: str, prefix: str, batch_as: str = BATCH) -> DataFrame:
    cols = [F.col(f.name).alias(prefix + f.name.lower()) for f in FEED_SCHEMAS[feed].fields]
    return df.select(*cols, F.col(BATCH).alias(batch_as))


def keyed_members(rows: DataFrame, offset: int, batched: bool = False, work_dir: str | None = None) -> DataFrame:
    """Member rows with ``media_member_key``, all joined columns kept.

    Basics columns break remaining ties, which also spreads the uncredited
    titles (all-NULL credit columns) over many ranges.
    """
    order = _b(batched) + list(MEMBER_ORDER)
    return assign_keys(rows, order, "media_member_key", offset, name="media_member_dim", work_dir=work_dir)


def media_member_dim(members: DataFrame) -> DataFrame:
    """Public member columns of keyed member rows."""
    return members.select(
        "media_member_key",
        F.col("tp_nconst").alias("member_id"),
        F.col("nb_primaryname").alias("primary_name"),
        F.col("tp_job").alias("job_title"),
        F.col("tp_category").alias("job_category"),
        F.col("nb_birthyear").alias("birth_year"),
        F.col("nb_deathyear").alias("death_year"),
        F.col("nb_primaryprofession").alias("primary_profession"),
        *[c for c in members.columns if c == BATCH],
    )


def title_group_keys(members: DataFrame, offset: int, batched: bool = False, work_dir: str | None = None) -> DataFrame:
    """One group key per credited title (a title with a non-NULL person credit).

    Columns ``media_member_group_key``, ``tconst`` (the credit's title id).
    """
    titles = (
        members.where(F.col("tp_nconst").isNotNull())
        .select(*_b(batched), F.col("tp_tconst").alias("tconst"))
        .distinct()
    )
    return assign_keys(titles, _b(batched) + ["tconst"], "media_member_group_key", offset, name="group_keys",
                       work_dir=work_dir)


def media_member_bridge(
    members: DataFrame, groups: DataFrame, batched: bool = False, dedup: bool = False
) -> DataFrame:
    """Pair each member key with its title's group key.

    Without ``dedup`` a (title, person) pair with k member rows yields every
    one of their keys k times, k squared rows in all, as the published bridge
    always has. The repeats come from ``explode`` on each member row, not from
    a self-join, so no pair of rows is ever formed.
    """
    keys = _b(batched) + ["tconst", "nconst"]
    credited = members.where(F.col("tp_nconst").isNotNull()).select(
        *_b(batched),
        F.col("tp_tconst").alias("tconst"),
        F.col("tp_nconst").alias("nconst"),
        "media_member_key",
    )
    with_group = credited.join(groups, _b(batched) + ["tconst"], "inner")
    if dedup:
        out = with_group
    else:
        repeats = credited.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"))
        out = with_group.join(repeats, keys, "inner").withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.col("_k").cast("int")))
        )
    return out.select("media_member_group_key", "media_member_key", *_b(batched))


def title_groups(basics: DataFrame, members: DataFrame, groups: DataFrame, batched: bool = False) -> DataFrame:
    """Each basics title with its group key, NULL, or both.

    The group key when some credit of the title names a person; NULL when the
    title has no credit or has a credit without a person.
    """
    flags = (
        members.where(F.col("tp_tconst").isNotNull())
        .groupBy(*_b(batched), F.col("tp_tconst").alias("tconst"))
        .agg(
            F.bool_or(F.col("tp_nconst").isNotNull()).alias("_has_person"),
            F.bool_or(F.col("tp_nconst").isNull()).alias("_has_blank"),
        )
    )
    titles = basics.select(*_b(batched), "tconst").distinct()
    both = titles.join(flags, _b(batched) + ["tconst"], "left").join(groups, _b(batched) + ["tconst"], "left")
    null_key = F.lit(None).cast("long")
    options = (
        F.when(F.col("_has_person") & F.col("_has_blank"), F.array(F.col("media_member_group_key"), null_key))
        .when(F.col("_has_person"), F.array(F.col("media_member_group_key")))
        .otherwise(F.array(null_key))
    )
    return both.select(*_b(batched), "tconst", F.explode(options).alias("media_member_group_key"))


# ---------------------------------------------------------------------------
# Fact


def lookup_keys(
    basics: DataFrame,
    details: DataFrame,
    series: DataFrame,
    starts: DataFrame,
    ends: DataFrame,
    batched: bool = False,
    distinct_titles: bool = True,
) -> DataFrame:
    """Swap a title's natural keys for surrogate keys, without defaults.

    Columns: tconst, isAdult, runtimeMinutes, media_details_sk,
    series_details_sk, starting_date_sk, ending_date_sk. With
    ``distinct_titles`` the basics rows are first reduced to their distinct
    (tconst, isAdult, runtime, years), which is all the fact needs.
    """
    bk = _b(batched)
    b = basics.select(*bk, "tconst", "isAdult", "runtimeMinutes", "startYear", "endYear")
    if distinct_titles:
        b = b.distinct()
    d = details.select(*bk, F.col("media_id").alias("tconst"), "media_details_sk")
    s = completed_episodes(b, series, batched)
    y0 = starts.select(*bk, F.col("starting_year").alias("startYear"), "starting_date_sk")
    y1 = ends.select(*bk, F.col("ending_year").alias("endYear"), "ending_date_sk")
    # Year keys come from small lookup tables, before any shuffle on the title id.
    b = b.join(y0, bk + ["startYear"], "left").join(y1, bk + ["endYear"], "left")
    # Every known title has its details rows and an episode row, real or blank, so both joins are
    # inner: adaptive execution may then split a title holding a large share of rows on either side.
    known = b.where(F.col("tconst").isNotNull()).join(d, bk + ["tconst"], "inner").join(s, bk + ["tconst"], "inner")
    unknown = b.where(F.col("tconst").isNull()).select(
        *b.columns,
        F.lit(None).cast("long").alias("media_details_sk"),
        F.lit(None).cast("long").alias("series_details_sk"),
    )
    return known.unionByName(unknown)


def completed_episodes(titles: DataFrame, series: DataFrame, batched: bool = False) -> DataFrame:
    """Every episode row's key by its title id, and a NULL key for each known title without one.

    Columns ``tconst`` and ``series_details_sk``. An inner join with these keeps
    all titles that have an id.
    """
    keys = _b(batched) + ["tconst"]
    rows = series.select(*_b(batched), F.col("series_episode_id").alias("tconst"), "series_details_sk")
    ids = titles.where(F.col("tconst").isNotNull()).select(*keys).distinct()
    blank = ids.join(rows.select(*keys).distinct(), keys, "left_anti")
    return rows.unionByName(blank.withColumn("series_details_sk", F.lit(None).cast("long")))


def completed_ratings(titles: DataFrame, ratings: DataFrame, batched: bool = False) -> DataFrame:
    """Every rating, and one without values for each title that has none.

    Columns ``rated_id``, ``averageRating``, ``numVotes``. An inner join with
    these keeps all titles, and adaptive execution can split it on either side
    when one title holds a large share of the ratings. A NULL title id gets a
    row without values, so the join must treat NULLs as equal. When ``batched``,
    a row holds for batches ``rated_from`` to ``rated_until``.
    """
    values = [F.col("averageRating"), F.col("numVotes")]
    blank = [F.lit(None).cast(ratings.schema[c].dataType).alias(c) for c in ("averageRating", "numVotes")]
    rated = ratings.where(F.col("tconst").isNotNull()).withColumnRenamed("tconst", "rated_id")
    ids = titles.select(F.col("tconst").alias("rated_id")).distinct()
    if not batched:
        unrated = ids.join(rated.select("rated_id").distinct(), "rated_id", "left_anti")
        return rated.select("rated_id", *values).unionByName(unrated.select("rated_id", *blank))
    first = rated.groupBy("rated_id").agg(F.min(BATCH).alias("_first"))
    lowest, highest = F.lit(-(2**31)), F.lit(2**31 - 1)
    before = ids.join(first, "rated_id", "left").select(
        "rated_id", *blank, lowest.alias("rated_from"), F.coalesce(F.col("_first") - 1, highest).alias("rated_until")
    )
    since = rated.select("rated_id", *values, F.col(BATCH).alias("rated_from"), highest.alias("rated_until"))
    return since.unionByName(before)


def media_fact(
    keyed_titles: DataFrame, groups_by_title: DataFrame, ratings: DataFrame, batched: bool = False
) -> DataFrame:
    """The fact: keys defaulted, one row per matching rating (or one with NULLs).

    ``keyed_titles`` comes from ``lookup_keys`` and ``groups_by_title`` from
    ``title_groups``, ``ratings`` from ``completed_ratings``. Every factor is a distinct set per title, so their
    product needs no final ``distinct``.
    """
    bk = _b(batched)
    facts = keyed_titles.join(groups_by_title, bk + ["tconst"], "left")
    same = F.col("tconst").eqNullSafe(F.col("rated_id"))
    if batched:
        same = same & F.col(BATCH).between(F.col("rated_from"), F.col("rated_until"))
    rated = facts.join(ratings, same, "inner")
    runtime = F.col("runtimeMinutes")
    return rated.select(
        default_unknown_key("series_details_sk").alias("series_details_sk"),
        default_unknown_key("starting_date_sk").alias("starting_date_sk"),
        default_unknown_key("ending_date_sk").alias("ending_date_sk"),
        F.col("media_details_sk").cast("long").alias("media_details_sk"),
        F.col("media_member_group_key").cast("long").alias("media_member_group_key"),
        F.col("isAdult").alias("is_adult_picture"),
        truncate_to_int(runtime).alias("runtime_minutes"),
        runtime_hours(runtime).alias("runtime_hours"),
        truncate_to_int(runtime_seconds(runtime)).alias("runtime_seconds"),
        F.col("averageRating").alias("average_rating"),
        F.col("numVotes").alias("num_votes"),
        *([facts[BATCH]] if batched else []),
    )


# ---------------------------------------------------------------------------
# The whole star


@dataclass(frozen=True)
class Star:
    """The seven published tables, plus the keyed member rows behind them."""

    media_details_dim: DataFrame
    starting_date_dim: DataFrame
    ending_date_dim: DataFrame
    series_details_dim: DataFrame
    media_member_dim: DataFrame
    media_member_bridge: DataFrame
    media_fact: DataFrame
    members: DataFrame
    group_keys: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The seven published tables in load order."""
        return {name: getattr(self, name) for name in STAR_TABLES}

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def build_star(
    feeds: Feeds, counters: dict[str, int], batched: bool = False, dedup_bridge: bool = False,
    work_dir: str | None = None,
) -> Star:
    """Turn five conformed feeds and six counters into seven consistent tables.

    Keyed intermediates are written below ``work_dir`` (default: new folders
    below ``spark.checkpoint.dir``).
    """
    basics, episodes = feeds.title_basics, feeds.title_episodes
    details = media_details_dim(basics, counters["media_details_starting_sk"], batched, work_dir)
    starts = starting_date_dim(basics, counters["starting_date_sk"], batched, work_dir)
    ends = ending_date_dim(basics, counters["ending_date_sk"], batched, work_dir)
    series = series_details_dim(episodes, counters["series_details_starting_sk"], batched, work_dir)
    rows = member_rows(basics, feeds.title_principals, feeds.name_basics, batched)
    members = keyed_members(rows, counters["media_member_starting_sk"], batched, work_dir)
    groups = title_group_keys(members, counters["member_bridge_starting_sk"], batched, work_dir)
    bridge = media_member_bridge(members, groups, batched, dedup=dedup_bridge)
    keyed_titles = lookup_keys(basics, details, series, starts, ends, batched)
    ratings = completed_ratings(basics, feeds.title_ratings, batched)
    fact = media_fact(keyed_titles, title_groups(basics, members, groups, batched), ratings, batched)
    return Star(
        media_details_dim=details,
        starting_date_dim=starts,
        ending_date_dim=ends,
        series_details_dim=series,
        media_member_dim=media_member_dim(members),
        media_member_bridge=bridge,
        media_fact=fact,
        members=members,
        group_keys=groups,
    )
