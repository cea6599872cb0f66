"""The five film and television feeds: declared schemas and conforming loads.

Feeds arrive as Parquet whose physical types are not promised (minutes come as
text, numbers may be strings). Loading selects the declared columns, matched
case-insensitively, and converts each to its declared type without failing on
bad values. Extra columns never reach the model, so they cannot change a
``distinct`` or leak into the fact.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starmart.functions.columns import resolve
from starmart.functions.runtime import runtime_minutes
from starmart.session import local_frame

# Declared schema of each feed, in output column order.
FEED_SCHEMAS: dict[str, StructType] = {
    "title_basics": StructType([
        StructField("tconst", StringType()),
        StructField("titleType", StringType()),
        StructField("primaryTitle", StringType()),
        StructField("originalTitle", StringType()),
        StructField("isAdult", IntegerType()),
        StructField("startYear", IntegerType()),
        StructField("endYear", IntegerType()),
        StructField("runtimeMinutes", DoubleType()),
        StructField("genre", StringType()),
    ]),
    "title_principals": StructType([
        StructField("tconst", StringType()),
        StructField("ordering", IntegerType()),
        StructField("nconst", StringType()),
        StructField("category", StringType()),
        StructField("job", StringType()),
    ]),
    "name_basics": StructType([
        StructField("nconst", StringType()),
        StructField("primaryName", StringType()),
        StructField("birthYear", IntegerType()),
        StructField("deathYear", IntegerType()),
        StructField("primaryProfession", StringType()),
    ]),
    "title_ratings": StructType([
        StructField("tconst", StringType()),
        StructField("averageRating", DoubleType()),
        StructField("numVotes", LongType()),
    ]),
    "title_episodes": StructType([
        StructField("tconst", StringType()),
        StructField("parentTconst", StringType()),
        StructField("seasonNumber", IntegerType()),
        StructField("episodeNumber", IntegerType()),
    ]),
}

# Column prefix of each feed when the five are joined side by side.
FEED_PREFIXES: dict[str, str] = {
    "title_basics": "tb_",
    "title_principals": "tp_",
    "name_basics": "nb_",
    "title_ratings": "tr_",
    "title_episodes": "te_",
}

FEED_NAMES: tuple[str, ...] = (
    "title_basics",
    "title_principals",
    "title_ratings",
    "name_basics",
    "title_episodes",
)

# Column that names the file a row came from.
FILE_PATH = "file_path"
# Source file (as a 64-bit hash of its path) and position of a row as read: a
# deterministic identity that tells apart even identical repeated rows, used only
# to break ties when numbering. A hash collision could only leave a tie.
ROW_FILE = "_row_file"
ROW_INDEX = "_row_index"
ROW_IDENTITY = (ROW_FILE, ROW_INDEX)
# Feeds whose dimensions number individual rows, so repeated rows need telling apart.
ROW_KEYED_FEEDS = ("title_basics", "title_episodes")


def _convert(source: Column, source_type: DataType, target: StructField) -> Column:
    if target.name == "runtimeMinutes":
        return runtime_minutes(source, source_type)
    if source_type == target.dataType:
        return source
    if isinstance(target.dataType, StringType):
        return source.cast("string")
    if isinstance(source_type, StringType):
        return F.trim(source).try_cast(target.dataType)
    return source.try_cast(target.dataType)


def conform(df: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``df`` to ``feed``'s declared schema, plus the ``keep`` columns.

    Names resolve case-insensitively; a declared column that is missing is
    NULL of its type. Values are never trimmed or case-folded, except that
    numeric text is trimmed before conversion.
    """
    schema = FEED_SCHEMAS[feed]
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name.lower() in types:
            src = df[resolve(df, field.name)]
            cols.append(_convert(src, types[field.name.lower()], field).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    for name in keep:
        cols.append(df[resolve(df, name)].alias(name))
    return df.select(*cols)


def with_row_identity(raw: DataFrame) -> DataFrame:
    """Add each row's source file and position, from the Parquet ``_metadata`` column."""
    return raw.withColumn(ROW_FILE, F.xxhash64(F.col("_metadata.file_path"))).withColumn(
        ROW_INDEX, F.col("_metadata.row_index")
    )


def read_feed_table(
    spark: SparkSession, path: str, feed: str, keep: tuple[str, ...] = (), row_identity: bool = False
) -> DataFrame:
    """Read one feed stored as a Parquet table and conform it.

    With ``row_identity`` the rows also carry ``ROW_FILE`` and ``ROW_INDEX``.
    """
    raw = spark.read.parquet(path)
    if row_identity:
        return conform(with_row_identity(raw), feed, keep + ROW_IDENTITY)
    return conform(raw, feed, keep)


def scan_feed_files(
    spark: SparkSession, root: str, feed: str, with_file_path: bool = True, row_identity: bool = False
) -> DataFrame:
    """Read the Parquet files exactly four folders below ``root/processing/``.

    Shallower and deeper files are ignored by the glob itself, so no listing
    of them reaches the driver. The source file of each row comes from the
    ``_metadata`` column. Rows that are to be numbered need ``row_identity``.
    """
    raw = spark.read.parquet(f"{root.rstrip('/')}/processing/*/*/*/*/*.parquet")
    keep: tuple[str, ...] = ()
    if row_identity:
        raw, keep = with_row_identity(raw), ROW_IDENTITY
    if with_file_path:
        raw, keep = raw.withColumn(FILE_PATH, F.col("_metadata.file_path")), (FILE_PATH, *keep)
    return conform(raw, feed, keep)


def read_landed_feed(spark: SparkSession, root: str, feed: str, files: list[str] | None = None) -> DataFrame:
    """Rows of every file below ``<root>/<feed>``, or of ``files`` only, tagged with their file."""
    if files == []:
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMAS[feed].fields)
        raw = local_frame(spark, [], f"{fields}, {FILE_PATH} string, {ROW_FILE} bigint, {ROW_INDEX} bigint")
    else:
        reader = spark.read.option("recursiveFileLookup", "true")
        raw = reader.parquet(*(files or [f"{root.rstrip('/')}/{feed}"]))
        raw = with_row_identity(raw.withColumn(FILE_PATH, F.col("_metadata.file_path")))
    return conform(raw, feed, (FILE_PATH, *(ROW_IDENTITY if feed in ROW_KEYED_FEEDS else ())))


@dataclass(frozen=True)
class Feeds:
    """The five conformed feeds of one load."""

    title_basics: DataFrame
    title_principals: DataFrame
    name_basics: DataFrame
    title_ratings: DataFrame
    title_episodes: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def map(self, fn) -> "Feeds":
        """Apply ``fn(name, df)`` to each feed."""
        return Feeds(**{f.name: fn(f.name, getattr(self, f.name)) for f in fields(self)})


def read_feeds(spark: SparkSession, folder: str, keep: tuple[str, ...] = (), row_identity: bool = True) -> Feeds:
    """Read the five feeds stored as ``<folder>/<feed>.parquet`` tables.

    With ``row_identity``, rows of the feeds keyed row by row carry their
    source file and position.
    """
    return Feeds(**{
        name: read_feed_table(
            spark, f"{folder}/{name}.parquet", name, keep, row_identity and name in ROW_KEYED_FEEDS
        )
        for name in FEED_NAMES
    })
