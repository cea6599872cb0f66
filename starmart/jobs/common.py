"""Reading a folder of tables: ``<folder>/<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.counters import read_counters
from starmart.sources.feeds import FILE_PATH, Feeds, read_feed_table, read_feeds


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def feed(
    spark: SparkSession, folder: str, name: str, with_file_path: bool = False, row_identity: bool = False
) -> DataFrame:
    """One conformed feed, optionally with its source file path.

    Rows that are to be numbered need ``row_identity``, which spreads identical rows over many ranges.
    """
    keep = (FILE_PATH,) if with_file_path else ()
    return read_feed_table(spark, table_path(folder, name), name, keep, row_identity)


def feeds(spark: SparkSession, folder: str, with_file_path: bool = False) -> Feeds:
    keep = (FILE_PATH,) if with_file_path else ()
    return read_feeds(spark, folder.rstrip("/"), keep)


def counters(spark: SparkSession, folder: str) -> dict[str, int]:
    """The six key counters of the folder's ``key_counters`` table."""
    return read_counters(read_table(spark, folder, "key_counters"))


# SQL fragment (DuckDB) reading a counter, 1 when absent or NULL.
def counter_sql(name: str) -> str:
    return f"coalesce((SELECT max(sk_value) FROM key_counters WHERE stat_name = '{name}'), 1)"


# SQL fragment (DuckDB) parsing raw runtime text as the loaders do.
def runtime_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim(CAST({col} AS VARCHAR), ' '), '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST(trim(CAST({col} AS VARCHAR), ' ') AS DOUBLE) END"
    )


# SQL fragment (DuckDB) truncating a double toward zero into an int, NULL outside the range.
def trunc_int_sql(expr: str) -> str:
    return f"CASE WHEN trunc({expr}) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc({expr}) AS INTEGER) END"
