"""As-of joins: the row that was valid at a moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, key: str, time: str, right_time: str, values: Sequence[str]) -> DataFrame:
    """Each distinct ``key`` and ``time`` of ``left`` with the latest ``right`` row not after it.

    Adds ``values`` and ``right_time``, NULL where ``right`` has no row yet. Of
    right rows with the same key and time the greatest by ``values`` counts.
    Both sides are reduced before the shuffle and then sorted together once, so
    no pair of rows is formed that is not in the result.
    """
    found = F.struct(F.col(right_time), *values)
    asked = left.select(key, F.col(time).alias("_at"), F.lit(1).alias("_asks")).distinct()
    answers = right.groupBy(key, F.col(right_time).alias("_at")).agg(F.max(found).alias("_found"))
    rows = asked.withColumn("_found", F.lit(None).cast(answers.schema["_found"].dataType)).unionByName(
        answers.withColumn("_asks", F.lit(0))
    )
    so_far = Window.partitionBy(key).orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.withColumn("_latest", F.last("_found", ignorenulls=True).over(so_far)).where("_asks = 1")
    return joined.select(key, F.col("_at").alias(time), *[F.col("_latest")[c].alias(c) for c in (*values, right_time)])
