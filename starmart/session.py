"""Where jobs keep the tables they materialise.

Gap-free keys and multi-table publishing both need a result that is computed
once and then read many times. We cut lineage by writing such results as
Parquet under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach; a recomputation after a lost executor then reads the
same rows instead of re-sampling ranges or re-ordering ties.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Folders that ``materialize`` made in this process and that are still there.
_materialized: list[str] = []


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster for materialised intermediates.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local master without either setting gets a fresh temporary folder;
    a cluster without one is a configuration error, because a machine-local
    folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="starmart-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "materialised keys and published runs are written there"
    )


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the caller created earlier in the same run."""
    fs, hpath = file_system(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder no other run uses, below the shared folder."""
    return f"{shared_dir(spark)}/starmart/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table", work_dir: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet and return a DataFrame reading it back.

    Unlike a checkpointed RDD, the result keeps Parquet's column pruning and
    filter pushdown for every later reader, and it is computed in a single job.
    """
    spark = df.sparkSession
    folder = work_dir
    if folder is None:
        folder = new_work_dir(spark, "materialized")
        _materialized.append(folder)
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def remove_materialized(spark: SparkSession) -> int:
    """Delete every folder that ``materialize`` made itself in this process; returns how many.

    Results built on them read from them, so call this once those results have
    been written or are no longer wanted. Folders that a caller named are kept.
    """
    removed = 0
    while _materialized:
        remove_own_folder(spark, _materialized.pop())
        removed += 1
    return removed


def _sql_literal(value) -> str:
    """A value as SQL text, to be cast to its column's type."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def local_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small DataFrame of literal rows, built inside the JVM.

    ``spark.createDataFrame(list)`` is backed by a Python RDD, so every task
    that reads it starts a Python worker. Small control tables (counters,
    per-range offsets, batch dates) are instead one SQL ``VALUES`` list: a
    single call to the JVM, no Python process in any task, and the optimizer
    sees their exact size.
    """
    fields = StructType.fromDDL(schema).fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    names = [f"c{i}" for i in range(len(fields))]
    values = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    casts = ", ".join(
        f"CAST({n} AS {f.dataType.simpleString()}) AS `{f.name}`" for n, f in zip(names, fields)
    )
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({', '.join(names)})")
