"""Periods of validity from repeated deliveries of whole records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(rows: DataFrame, key: str, time: str, values: Sequence[str]) -> DataFrame:
    """One row per period in which the ``values`` of a ``key`` stay the same.

    Adds ``version`` (1, 2, … per key), ``valid_from`` and ``valid_to`` (NULL for
    the current period). A return to earlier values starts a new period; the
    same values again do not. NULLs equal each other. Of several rows with one
    key and time the greatest by ``values`` counts, NULLs first. They are reduced
    before the shuffle, so a record delivered very often does not fill one task.
    """
    last = rows.groupBy(key, F.col(time).alias("valid_from")).agg(F.max(F.struct(*values)).alias("_now"))
    order = Window.partitionBy(key).orderBy("valid_from")
    changed = last.withColumn("_before", F.lag("_now").over(order)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    return changed.select(
        key, F.row_number().over(order).alias("version"), *[F.col("_now")[v].alias(v) for v in values],
        "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
    )
