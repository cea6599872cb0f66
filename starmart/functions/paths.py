"""Column functions over object-store listings: keys, claims and file ages.

A feed's files land under ``tobeprocessed…/YYYY/MM/DD/HH/`` and are claimed by
moving them under ``processing/``. Only Parquet files exactly four folders
below ``processing/`` are read. These helpers express those rules as Spark
column expressions so that a listing of any size is filtered on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key prefix of a file waiting to be claimed (case-sensitive, no slash needed).
PENDING_PREFIX = "tobeprocessed"
# First key segment of a claimed file.
CLAIMED_SEGMENT = "processing"
# A readable key: processing/, four non-empty folders, then a Parquet file name.
READABLE_KEY = r"^processing/[^/]+/[^/]+/[^/]+/[^/]+/[^/]+\.parquet\z"
# A key with dated folders: status/yyyy/mm/dd/hh/ and then at least one more character.
DATED_KEY = r"^[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/.+$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_pending(key: Column | str) -> Column:
    """True when the key waits to be claimed."""
    return _c(key).startswith(PENDING_PREFIX)


def claimed_key(key: Column | str) -> Column:
    """The key after claiming: its first segment replaced by ``processing``."""
    return F.regexp_replace(_c(key), r"^[^/]*(/|$)", CLAIMED_SEGMENT + "/")


def is_readable(key: Column | str) -> Column:
    """True when a reader of ``processing/*/*/*/*/*.parquet`` would load the file."""
    return _c(key).rlike(READABLE_KEY)


def is_readable_pending(key: Column | str) -> Column:
    """True for a pending file that becomes readable once claimed."""
    return is_pending(key) & is_readable(claimed_key(key))


def effective_key(key: Column | str) -> Column:
    """Key after claiming any pending file; other keys are unchanged."""
    return F.when(is_pending(key), claimed_key(key)).otherwise(_c(key))


def split_uri(path: Column | str) -> tuple[Column, Column, Column]:
    """Bucket, key and claimed key of an ``scheme://bucket/key`` URI.

    The URI is split on '/': the bucket is the third piece, the key the pieces
    from the fourth on, and the claimed key ``processing/`` plus the pieces
    from the fifth on.
    """
    parts = F.split(_c(path), "/")
    n = F.size(parts)
    bucket = parts.getItem(2)
    key = F.array_join(F.slice(parts, 4, F.greatest(n - 3, F.lit(0))), "/")
    rest = F.array_join(F.slice(parts, 5, F.greatest(n - 4, F.lit(0))), "/")
    return bucket, key, F.concat(F.lit(CLAIMED_SEGMENT + "/"), rest)


def uri_of(path: Column | str, key: Column | str) -> Column:
    """``s3a://<bucket of path>/<key>``."""
    bucket, _, _ = split_uri(path)
    return F.concat(F.lit("s3a://"), bucket, F.lit("/"), _c(key))


def utc_micros(moment: dt.datetime | str) -> int:
    """Microseconds since the epoch of a UTC moment; naive values are UTC."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def age_minutes(last_modified: Column | str, run_start: dt.datetime | str) -> Column:
    """Whole minutes from upload to run start.

    The difference is floored to whole seconds, then divided by 60 truncating
    toward zero, so 59 s gives 0, -30 s gives 0 and -90 s gives -1.
    """
    diff = F.lit(utc_micros(run_start)) - F.unix_micros(_c(last_modified))
    return trunc_div(floor_div(diff, MICROS_PER_SECOND), 60)


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer division rounding toward negative infinity."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def trunc_div(value: Column, divisor: int) -> Column:
    """Exact integer division rounding toward zero."""
    return F.when(value >= 0, floor_div(value, divisor)).otherwise(-floor_div(-value, divisor))


def _dated_part(key: Column, index: int) -> Column:
    return F.regexp_extract(key, DATED_KEY, index).cast("int")


def folder_hour(key: Column | str) -> Column:
    """UTC hour named by the dated folders of a key, NULL for other keys."""
    k = _c(key)
    stamp = F.try_make_timestamp(
        _dated_part(k, 1), _dated_part(k, 2), _dated_part(k, 3), _dated_part(k, 4),
        F.lit(0), F.lit(0), F.lit("UTC"),
    )
    return F.when(k.rlike(DATED_KEY), stamp)


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole minutes from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return trunc_div(diff, MICROS_PER_MINUTE)
