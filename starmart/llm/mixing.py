"""Mixing sources to target weights by systematic sampling.

A source's target fixes how often its documents are wanted on average. Summing
those expected copies along the source and adding one random offset gives each
document a stretch of the number line; it is taken once for every whole number
in its stretch. Nothing is drawn per document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.textarrays import free_name
from starmart.session import materialize

#: Weights by a source's place in code-point order, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)
#: All targets together, as a share of all words.
BUDGET = 1.5
#: No source and no document is taken more often than this.
MOST_COPIES = 2
#: A document with more than one in so many of its source's words is placed before the others.
LARGE_SHARE = 256
#: Parts into which each size class of a source is cut to sum copies in parallel.
PARTS = 128


def text_words(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """Columns source, source_size, target from rows of (source, size): one row per source.

    The budget is shared by weight. A source cannot take more than
    ``MOST_COPIES`` times its size; what is above is shared among the others by
    weight. Sorted by limit over weight, the sources at their limit come first,
    so running sums give the final share without repeated passes.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source meets in these windows, never one per document.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place % len(weights) + 1))
    limit = limit.withColumn("limit", F.col("source_size") * float(MOST_COPIES))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    zero = F.lit(0.0)
    left = F.sum("source_size").over(every) * budget - F.coalesce(F.sum("limit").over(before), zero)
    share = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), zero))
    shared = limit.withColumn("share", share)
    free = F.min(F.when(F.col("share") * F.col("weight") < F.col("limit"), F.col("share"))).over(every)
    first_free = F.max(F.when(F.col("share") * F.col("weight") < F.col("limit"), F.col("share"))).over(every)
    target = F.least("limit", F.coalesce(F.greatest(free, first_free) * F.col("weight"), "limit"))
    return shared.select("source", "source_size", target.alias("target"))


def _copies(rate: Column, rank: Column, source: Column, seed: int) -> Column:
    """Whole numbers between the sums of expected copies before and after the ``rank``-th document."""
    offset = (F.pmod(F.xxhash64(source, F.lit(seed)), F.lit(1024)) + 0.5) / 1024
    return (F.floor(rate * rank + offset) - F.floor(rate * (rank - 1) + offset)).cast("int")


def mix(docs: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET, seed: int = 7) -> DataFrame:
    """doc_id, source, size, source_size, target and copies for every row of ``docs``.

    Expected copies start equal within a source. The few documents that hold a
    noticeable share of their source are placed first, and the rate of the
    others makes up for what those took or left, so the words taken come near
    the target. The others are summed in order of size class. Empty texts have
    size 0 and may be taken; an empty table gives no rows; repeated rows are
    placed one after another.
    """
    sized = materialize(docs.select("doc_id", "source", text_words(F.col("text")).alias("size")), "sizes")
    totals = materialize(source_targets(sized, weights, budget), "targets")
    same = sized["source"].eqNullSafe(totals["source"])
    rows = sized.join(totals, same).select(sized["*"], "source_size", "target")
    rows = rows.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rows = rows.withColumn("large", F.col("size") * LARGE_SHARE > F.col("source_size"))

    # At most LARGE_SHARE documents of a source are large.
    rank = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("size"), "doc_id"))
    large = rows.where("large").withColumn("copies", _copies(F.col("rate"), rank, F.col("source"), seed))
    settled = large.groupBy("source").agg(F.sum("size").alias("large_size"), F.sum(F.col("size") * F.col("copies")).alias("large_taken"))
    settled = settled.withColumnRenamed("source", "_source")

    small = rows.where(~F.col("large")).join(settled, F.col("source").eqNullSafe(F.col("_source")), "left")
    remaining = F.col("target") - F.coalesce("large_taken", F.lit(0))
    rate = F.try_divide(remaining, F.col("source_size") - F.coalesce("large_size", F.lit(0)))
    small = small.withColumn("rate", F.coalesce(F.least(F.greatest(rate, F.lit(0.0)), F.lit(float(MOST_COPIES))), F.lit(0.0)))
    small = small.withColumn("class", F.floor(F.log2(F.col("size") + 1) * 4)).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTS)))
    part = ["source", "class", "part"]
    counts = small.groupBy(*part).agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("source").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*[F.col(c).alias(f"_{c}") for c in part], F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    small = small.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy("size", "doc_id")))
    small = small.drop("_source").join(counts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("class") == F.col("_class")) & (F.col("part") == F.col("_part")))
    small = small.withColumn("copies", _copies(F.col("rate"), F.col("rank") + F.col("ahead"), F.col("source"), seed))
    out = ["doc_id", "source", "size", "source_size", "target", "copies"]
    return large.select(*out).unionByName(small.select(*out))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the mix takes: doc_id, size, source_size, target, taken (in words), copies, source."""
    mixed = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")


def take_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them."""
    name = free_name(docs, "copies")
    taken = mix(docs).groupBy(F.col("doc_id").alias("_doc_id")).agg(F.max("copies").alias(name)).where(F.col(name) > 0)
    repeated = docs.join(taken, docs["doc_id"].eqNullSafe(taken["_doc_id"]))
    return repeated.withColumn(name, F.explode(F.sequence(F.lit(1), F.col(name)))).select(*[docs[c] for c in docs.columns])
