"""Loading the star into a relational warehouse in one transaction.

``DataFrame.write.jdbc`` commits each partition on its own, so a failure can
leave part of a table loaded. The load therefore runs in two steps: Spark
writes every table in parallel into a staging table of its own, then one
connection moves all staged rows into the target tables inside a single
transaction, the fact last. Only SQL statements pass through the driver, never
rows. Target tables must exist; columns are matched by position.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

STAGING_SUFFIX = "_staging"


def stage_tables(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str],
                 suffix: str = STAGING_SUFFIX) -> None:
    """Write each table to ``<name><suffix>``, replacing an earlier staging copy."""
    for name, df in tables.items():
        df.write.jdbc(url, f"{name}{suffix}", mode="overwrite", properties=dict(properties))


def publish_staged(spark: SparkSession, names: list[str], url: str, properties: Mapping[str, str],
                   suffix: str = STAGING_SUFFIX) -> None:
    """Append every staged table to its target in one transaction, in the given order."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for name in names:
            stmt.executeUpdate(f"INSERT INTO {name} SELECT * FROM {name}{suffix}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def load_star(spark: SparkSession, tables: Mapping[str, DataFrame], url: str,
              properties: Mapping[str, str]) -> None:
    """Stage the star's tables in parallel, then publish them together, the fact last."""
    order = [n for n in tables if n != "media_fact"] + [n for n in tables if n == "media_fact"]
    stage_tables({n: tables[n] for n in order}, url, properties)
    publish_staged(spark, order, url, properties)
