"""Gap-free surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead we range-partition on the full order, sort within each range, and
number rows by their position in the range. The range boundaries come from a
sample, so the ranged rows are written once (``materialize``) before counting
them; every reader then sees the same numbering. A prefix sum over the
per-range counts, one row per range, gives each range its first key, exactly
as ``RDD.zipWithIndex`` does.

Rows that tie on every order column are interchangeable. The remaining columns
break the tie, so one order value holding a large share of all rows is still
spread over many ranges instead of one task. Feed rows also carry their source
file and row position (``ROW_FILE``, ``ROW_INDEX``), so even repeated identical
rows are spread. Every tie-breaker is deterministic: a shuffle recomputed after
a lost executor produces exactly the same ranges, so Spark can retry any stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from starmart.session import local_frame, materialize
from starmart.sources.feeds import ROW_IDENTITY

_PART = "_sm_range"
_POS = "_sm_pos"
_START = "_sm_start"
# Bits of monotonically_increasing_id that hold the row position in a partition.
_POSITION_BITS = 33


def _orderable(df: DataFrame, name: str) -> bool:
    dtype = df.schema[name].dataType
    return not isinstance(dtype, (ArrayType, MapType, StructType))


def range_number(
    df: DataFrame, order_by: Sequence[str], name: str = "ranked", work_dir: str | None = None
) -> DataFrame:
    """Materialise ``df`` range-partitioned and sorted, with each row's range and position.

    Adds ``_sm_range`` (range index, ascending with the order) and
    ``_sm_pos`` (0-based position within the range).
    """
    order = list(order_by)
    ties = [c for c in df.columns if c not in order and _orderable(df, c)]
    sort_cols = [F.col(c).asc_nulls_first() for c in order + ties]
    ranged = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _POS,
            F.monotonically_increasing_id()
            - F.shiftleft(F.col(_PART).cast("long"), _POSITION_BITS),
        )
    )
    return materialize(ranged, name, work_dir)


def range_starts(ranged: DataFrame) -> DataFrame:
    """Rows before each range, one row per range.

    As in ``RDD.zipWithIndex``, the per-range counts (one small row per range,
    bounded by the partition count, not by the data) are summed on the driver
    and shipped back as a broadcast table.
    """
    counts = sorted(
        (r[_PART], r["_n"]) for r in ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    starts, total = [], 0
    for part, n in counts:
        starts.append((part, total))
        total += n
    return local_frame(ranged.sparkSession, starts, f"{_PART} int, {_START} long")


def assign_keys(
    df: DataFrame,
    order_by: Sequence[str],
    key: str,
    offset: int | Column = 0,
    name: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Add ``key`` = offset + rank, ranks 1..n ascending by ``order_by``, NULLs first.

    Equivalent to ``row_number() over (order by …) + offset`` for any input
    partitioning, but runs on all ranges in parallel. The key is the first
    column of the result. The ranged rows are written under ``work_dir``
    (default: a new folder below ``spark.checkpoint.dir``).
    """
    ranged = range_number(df, order_by, name or f"keys_{key}", work_dir)
    starts = range_starts(ranged)
    base = offset if isinstance(offset, Column) else F.lit(int(offset))
    keyed = ranged.join(F.broadcast(starts), _PART)
    return keyed.select(
        (base.cast("long") + F.col(_START) + F.col(_POS) + F.lit(1)).alias(key),
        *[F.col(c) for c in df.columns if c not in ROW_IDENTITY],
    )


def assign_group_keys(
    df: DataFrame,
    group_by: Sequence[str],
    key: str,
    offset: int | Column = 0,
    null_groups: bool = True,
) -> DataFrame:
    """Give every row of a group one shared key: offset + dense rank of the group.

    The distinct groups are keyed with ``assign_keys`` and joined back; a NULL
    group value is a group of its own when ``null_groups`` is true.
    """
    groups = df.select(*group_by).distinct()
    keyed = assign_keys(groups, group_by, key, offset, name=f"groups_{key}")
    renamed = keyed.select(key, *[F.col(c).alias(f"_g_{c}") for c in group_by])
    cond = [
        (df[c].eqNullSafe(renamed[f"_g_{c}"]) if null_groups else df[c] == renamed[f"_g_{c}"])
        for c in group_by
    ]
    joined = df.join(renamed, cond, "inner")
    return joined.select(*[df[c] for c in df.columns], renamed[key])


def high_water_mark(df: DataFrame, key: str) -> DataFrame:
    """The greatest key issued, one row; NULL when ``df`` is empty."""
    return df.agg(F.max(key).cast("long").alias("high_water"))
