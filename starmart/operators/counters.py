"""Surrogate-key counters: the last key issued per dimension.

A counter never advanced reads as 1, so the first real key is 2 and key 1 is
left for "unknown". Applying a run's high-water marks *sets* each counter; a
NULL mark (an empty table) leaves it unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import local_frame

# The six counters the star schema uses, one per keyed table.
COUNTER_NAMES: tuple[str, ...] = (
    "media_details_starting_sk",
    "media_member_starting_sk",
    "member_bridge_starting_sk",
    "series_details_starting_sk",
    "starting_date_sk",
    "ending_date_sk",
)

# Which counter continues which table's keys.
TABLE_COUNTERS: dict[str, str] = {
    "media_details_dim": "media_details_starting_sk",
    "starting_date_dim": "starting_date_sk",
    "ending_date_dim": "ending_date_sk",
    "series_details_dim": "series_details_starting_sk",
    "media_member_dim": "media_member_starting_sk",
    "media_member_bridge": "member_bridge_starting_sk",
}

DEFAULT_COUNTER = 1


def counter_state(counters: DataFrame) -> DataFrame:
    """One row per known counter: ``stat_name``, ``before`` (1 when absent or NULL).

    Other names in the table are ignored. When a name repeats, its greatest
    value wins.
    """
    spark = counters.sparkSession
    names = local_frame(spark, [(n,) for n in COUNTER_NAMES], "stat_name string")
    latest = counters.groupBy("stat_name").agg(F.max("sk_value").alias("sk_value"))
    return names.join(latest, "stat_name", "left").select(
        "stat_name", F.coalesce(F.col("sk_value").cast("long"), F.lit(DEFAULT_COUNTER).cast("long")).alias("before")
    )


def read_counters(counters: DataFrame | None) -> dict[str, int]:
    """The six counters as plain integers.

    Only rows named like one of the six reach the driver, so the transfer is
    bounded by the counter names, not by the table.
    """
    values = {n: DEFAULT_COUNTER for n in COUNTER_NAMES}
    if counters is None:
        return values
    latest: dict[str, int] = {}
    named = counters.where(F.col("stat_name").isin(*COUNTER_NAMES)).select("stat_name", "sk_value")
    for row in named.collect():
        if row["sk_value"] is not None:
            latest[row["stat_name"]] = max(int(row["sk_value"]), latest.get(row["stat_name"], int(row["sk_value"])))
    values.update(latest)
    return values


def apply_updates(state: DataFrame, updates: DataFrame) -> DataFrame:
    """``state`` (stat_name, before) with ``after`` = update if not NULL, else before.

    ``updates`` has columns ``stat_name`` and ``update``.
    """
    return state.join(updates, "stat_name", "left").select(
        "stat_name", "before", F.coalesce(F.col("update").cast("long"), F.col("before")).alias("after")
    )


def updates_frame(spark: SparkSession, updates: Mapping[str, int | None]) -> DataFrame:
    """A ``(stat_name, update)`` frame from a mapping of high-water marks."""
    return local_frame(
        spark,
        [(k, None if v is None else int(v)) for k, v in updates.items()],
        "stat_name string, update bigint",
    )


def counters_frame(spark: SparkSession, values: Mapping[str, int]) -> DataFrame:
    """A ``key_counters`` table from plain values."""
    return local_frame(spark, [(k, int(v)) for k, v in values.items()], "stat_name string, sk_value bigint")
