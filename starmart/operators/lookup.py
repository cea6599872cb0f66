"""Key lookups: joining natural keys to surrogate keys, with the unknown default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key that stands for "unknown" in the fact.
UNKNOWN_KEY = 1


def default_unknown_key(key: Column | str) -> Column:
    """A missing dimension key becomes the unknown key 1."""
    c = F.col(key) if isinstance(key, str) else key
    return F.coalesce(c, F.lit(UNKNOWN_KEY).cast("long"))


def fanout_left_join(left: DataFrame, right: DataFrame, on: tuple[str, str]) -> DataFrame:
    """``left`` left-joined to ``right``, for a right side with many rows per key.

    Adaptive execution can split a skewed partition only on the preserved side
    of an outer join, so a key holding a large share of ``right`` would land
    in one task. Here keys present on the right take an inner join (either side
    may be split) and the remaining left rows an anti join against the distinct
    right keys, pre-aggregated before the shuffle; they get NULL right columns.
    ``on`` pairs a left column with a right column; the two sides' column names
    must differ.
    """
    own, other = on
    matched = left.join(right, left[own] == right[other], "inner")
    keys = right.select(other).distinct()
    rest = left.join(keys, left[own] == keys[other], "left_anti").select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right.columns]
    )
    return matched.unionByName(rest)
