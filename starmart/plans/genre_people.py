"""A running estimate of how many people are credited per genre, from stored sketches.

Each month's people are kept per genre as a HyperLogLog sketch of a few
kilobytes. Sketches merge without loss, so the total up to any month needs the
stored sketches only, never the titles of earlier months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.sinks.warehouse import Warehouse, new_attempt

SKETCH_TABLE = "genre_people"
#: Registers as a power of two; the standard error is 1.04 / sqrt(2 ** 15) = 0.6%.
REGISTER_BITS = 15


def add_months(house: Warehouse, titles: DataFrame, credits: DataFrame) -> None:
    """Store the sketches of every month of ``titles`` after the last one stored, all in one pass.

    ``titles`` has month, genre and tconst, ``credits`` month, tconst and
    nconst. A month counts the credits delivered in it or before. Rows of
    stored months are filtered out before anything is joined.
    """
    stored = house.read(SKETCH_TABLE)
    last = None if stored is None else stored.agg(F.max("month")).first()[0]
    new = (titles if last is None else titles.where(F.col("month") > F.lit(last))).select("month", "genre", "tconst").distinct()
    people = credits.where("tconst IS NOT NULL AND nconst IS NOT NULL").groupBy("tconst", "nconst").agg(F.min("month").alias("since"))
    sketches = new.join(people, "tconst").where("since <= month").groupBy("month", "genre").agg(
        F.hll_sketch_agg("nconst", REGISTER_BITS).alias("sketch")
    )
    groups = new.select("month", "genre").distinct().alias("g")
    same = (F.col("g.month") == F.col("s.month")) & F.col("g.genre").eqNullSafe(F.col("s.genre"))
    run = (house.next_run_id(), new_attempt())
    house.write(SKETCH_TABLE, *run, groups.join(sketches.alias("s"), same, "left").select("g.month", "g.genre", "sketch"))
    house.commit(*run, ("genre people",))


def estimates(house: Warehouse) -> DataFrame:
    """Per stored month and genre: people of the month, and people of all months so far."""
    so_far = Window.partitionBy("genre").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = house.read(SKETCH_TABLE).withColumn("merged", F.collect_list("sketch").over(so_far))
    total = merged.select("month", "genre", F.explode_outer("merged").alias("part")).groupBy("month", "genre").agg(
        F.hll_union_agg("part").alias("total")
    )
    same = F.col("m.month").eqNullSafe(F.col("t.month")) & F.col("m.genre").eqNullSafe(F.col("t.genre"))
    return merged.alias("m").join(total.alias("t"), same).select(
        "m.month", "m.genre",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("people"),
        F.coalesce(F.hll_sketch_estimate("total"), F.lit(0)).cast("double").alias("people_so_far"),
    )
