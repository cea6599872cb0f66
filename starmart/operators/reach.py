"""Distances in a graph of members that meet in groups, such as people on titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize, new_work_dir


def steps_from(links: DataFrame, start: str, work_dir: str | None = None) -> DataFrame:
    """The fewest shared groups between ``start`` and every member of ``links``.

    ``links`` has the columns ``member`` and ``grp``; repeats and NULLs are
    ignored. Returns ``member`` and ``distance``: 0 for ``start``, NULL for
    members that no chain reaches.

    A breadth-first search that goes from members to groups and back, so pairs
    of members are never formed. Each round joins the newest layer only, which
    Spark broadcasts while it is small, and visits no member or group twice.
    Layers are written as they are found, so a lost executor costs one round.
    """
    spark = links.sparkSession
    work = work_dir or new_work_dir(spark, "reach")
    links = materialize(links.where("member IS NOT NULL AND grp IS NOT NULL").select("member", "grp").distinct(), "links", work)

    def layer(name: str, distance: int, rows: DataFrame) -> DataFrame:
        return materialize(rows, f"{name}/distance={distance}", work)

    def seen(name: str) -> DataFrame:
        return spark.read.parquet(f"{work}/{name}")

    distance = 0
    newest = layer("members", 0, links.where(F.col("member") == start).select("member").distinct())
    while not newest.isEmpty():
        groups = links.join(newest, "member", "left_semi").select("grp").distinct()
        if distance:
            groups = groups.join(seen("groups"), "grp", "left_anti")
        groups = layer("groups", distance, groups)
        members = links.join(groups, "grp", "left_semi").select("member").distinct()
        distance += 1
        newest = layer("members", distance, members.join(seen("members"), "member", "left_anti"))
    reached = seen("members").select("member", F.col("distance").cast("int").alias("distance"))
    return links.select("member").distinct().join(reached, "member", "left")
