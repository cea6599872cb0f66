"""Feeds read as streams of arriving files.

``ingest_feed_stream`` appends every new readable file of one feed to a Parquet
table. The file sink and the checkpoint make it exactly-once: a stopped and
restarted stream resumes where it left off, without losing or repeating rows.

``run_star_stream`` drives the star load from file arrivals. One stream lists
arriving pending files of all five feeds (``binaryFile``, content never read);
each micro-batch records its arrivals and runs an incremental star load
through ``foreachBatch``. A batch in which some feed has no readable pending
file loads nothing, and its files wait for a later batch. Run ids come from
the warehouse's commits, so a replayed micro-batch either finds its files
already claimed or publishes a new attempt at the same run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.plans.runs import StarLoad
from starmart.session import local_frame, path_exists
from starmart.sinks.warehouse import ATTEMPT, RUN_ID
from starmart.sources.feeds import FEED_NAMES
from starmart.sources.manifest import BINARY_FILE_SCHEMA, file_listing

# Files older than this, relative to the newest file seen, would be skipped by a
# restarted file stream; late uploads are normal here, so the horizon is wide.
MAX_FILE_AGE = "36500d"
READABLE_GLOB = "processing/*/*/*/*/*.parquet"
PENDING_GLOB = "tobeprocessed*/*/*/*/*/*.parquet"
ARRIVALS_TABLE = "arrivals"


def feed_file_stream(
    spark: SparkSession, feed_root: str, schema: StructType, max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of readable files under ``feed_root`` as a stream, oldest files first.

    A batch may be bounded by files or by bytes, not by both. Feeds of many
    small files need bytes, as every batch costs about the same time.
    """
    reader = spark.readStream.format("parquet").schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(f"{feed_root.rstrip('/')}/{READABLE_GLOB}")


def ingest_feed_stream(
    spark: SparkSession,
    feed_root: str,
    schema: StructType,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> None:
    """Append every file that arrived since the last run to ``sink``, then stop."""
    query = (
        feed_file_stream(spark, feed_root, schema, max_files_per_trigger, max_bytes_per_trigger)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _history_listing(spark: SparkSession, root: str) -> DataFrame:
    """Files already claimed before streaming starts (metadata only)."""
    parts = []
    for feed in FEED_NAMES:
        folder = f"{root}/{feed}/processing"
        if not path_exists(spark, folder):
            continue
        files = spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true").load(folder)
        parts.append(file_listing(files.select("path", "modificationTime"), root))
    if not parts:
        return local_frame(spark, [], "feed string, path string, key string, last_modified timestamp")
    return reduce(DataFrame.unionByName, parts)


def run_star_stream(
    spark: SparkSession, landing_root: str, load: StarLoad, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Load the star from files that arrived since the last run, then stop.

    ``landing_root`` holds one folder per feed, laid out as the object store
    keys them (``<feed>/processing/…`` for history, ``<feed>/tobeprocessed…``
    for arrivals).
    """
    root = landing_root.rstrip("/")
    history = _history_listing(spark, root)
    warehouse = load.warehouse

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        arrivals = file_listing(batch.select("path", "modificationTime"), root)
        warehouse.write(ARRIVALS_TABLE, batch_id, "arrived", arrivals)
        landed = warehouse.read_all(ARRIVALS_TABLE).where(F.col(RUN_ID) <= batch_id).drop(RUN_ID, ATTEMPT)
        listing = history.unionByName(landed)
        load.run(load.folder_source(root, "incremental", listing), mode="incremental", require_ready=True)

    arrivals = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        arrivals = arrivals.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = arrivals.load(f"{root}/*/{PENDING_GLOB}").select("path", "modificationTime")
    query = (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
