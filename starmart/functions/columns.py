"""Column-level helpers: case-insensitive resolution, prefixing and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve(df: DataFrame, name: str) -> str:
    """The actual name of ``name`` in ``df``, matched case-insensitively."""
    lowered = {c.lower(): c for c in df.columns}
    try:
        return lowered[name.lower()]
    except KeyError:
        raise KeyError(f"column {name!r} not found among {df.columns}") from None


def column(df: DataFrame, name: str) -> Column:
    """``df``'s column ``name``, matched case-insensitively."""
    return df[resolve(df, name)]


def prefix_columns(df: DataFrame, prefix: str, lower: bool = True) -> DataFrame:
    """Rename every column to ``prefix`` + its name (lower-cased by default).

    Lets five feeds share one join without name clashes; a rename is a pure
    projection, so Catalyst folds it into the scan.
    """
    names = [prefix + (c.lower() if lower else c) for c in df.columns]
    return df.toDF(*names)


def row_text(df: DataFrame) -> Column:
    """A JSON rendering of the whole row, NULL fields included."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
