"""Runtime measures of a title: parsing raw minutes and deriving the published units.

The feed delivers minutes as free text. A value counts only when, trimmed of
spaces, it is a plain decimal number: optional sign, digits, optional fraction.
Everything else (``\\N``, empty text, ``n/a``) is NULL. Hours and seconds are
derived from the unrounded minutes, and only the published minutes and seconds
are truncated to integers, after the derivation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

# Accepted shape of a minutes value after trimming spaces.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def decimal_text(col: Column | str) -> Column:
    """Text read as a double when it is a plain decimal number, else NULL."""
    trimmed = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def runtime_minutes(col: Column | str, dtype: DataType | None = None) -> Column:
    """Minutes as a double, whether the source column is numeric or text."""
    c = F.col(col) if isinstance(col, str) else col
    if dtype is not None and isinstance(dtype, NumericType):
        return c.cast("double")
    return decimal_text(c.cast("string"))


def runtime_hours(minutes: Column | str) -> Column:
    """Hours from minutes, unrounded; NULL stays NULL."""
    return (F.col(minutes) if isinstance(minutes, str) else minutes) / F.lit(60.0)


def runtime_seconds(minutes: Column | str) -> Column:
    """Seconds from minutes, unrounded; NULL stays NULL."""
    return (F.col(minutes) if isinstance(minutes, str) else minutes) * F.lit(60.0)


def truncate_to_int(value: Column | str) -> Column:
    """Truncate a double toward zero into an int; NULL outside the int range."""
    return (F.col(value) if isinstance(value, str) else value).try_cast("int")
