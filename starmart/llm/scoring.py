"""Scoring texts with a log-bilinear language model.

Frequent words are classes of their own; the others are grouped by their
ending. A token's probability is that of its class after the class before it,
times its share of the class. The log-bilinear model gives the first factor: a
linear map of the context's vector is compared with the vector of every class.
It is trained with noise-contrastive estimation on the corpus's counts of
neighbouring classes, which have a fixed bound. Afterwards batched matrix
products give the normalised probabilities for all contexts at once, so that
scoring a token is a lookup.

Counts of words are exact and cover the whole training part. The most frequent
are broadcast; those of rare words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta
from starmart.session import materialize

CLASSES = 1024
ENDINGS = 64
#: Most frequent words whose counts every task holds, 1.5 MB.
LEXICON = 1 << 16
DIMENSIONS = 32
NOISE = 20
STEPS = 250
ADDED = 0.1  # to every count
END = int(ta.mix(np.array([2**40], np.uint64)).view(np.int64)[0])


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token, each row closed by END, and the tokens before each row."""
    starts, ends, first = ta.word_spans(data, offsets)
    words = ta.span_hashes(data, starts, ends).view(np.int64)
    last = ta.mix(data[ends - 1].astype(np.uint64) * np.uint64(257) + data[np.maximum(starts, ends - 2)] + np.uint64(7))
    endings = (last % np.uint64(ENDINGS)).astype(np.int64)
    return np.insert(words, first[1:], END), np.insert(endings, first[1:], 0), first + np.arange(len(first))


def count_words(docs: DataFrame) -> DataFrame:
    """word (its hash), ending, n over all texts and their ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(*part)[:2] for part in ta.slices(batch.column(0))]
            if found:
                words, endings = (np.concatenate(x) for x in zip(*found, strict=True))
                words, at, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(endings[at]), pa.array(n)], ["word", "ending", "n"])

    counted = docs.select("text").mapInArrow(run, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """The frequent words by hash, their counts and classes, and each class's share left to words it groups."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    grouped: np.ndarray  # log10 of what a grouped class's counts are divided by
    total: int
    distinct: int

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not held here) and class of each token."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[at] == words
        return np.where(held, self.counts[at], -1), np.where(held, self.classes[at], CLASSES - ENDINGS + endings)


def lexicon(counts: DataFrame) -> Lexicon:
    """The ``LEXICON`` most frequent words of ``counts``; END is always among them."""
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    top = counts.orderBy(F.desc(F.col("word") == END), F.desc("n"), "word").limit(LEXICON).toArrow().to_pandas()
    words, endings, n = (top[c].to_numpy(np.int64) for c in ("word", "ending", "n"))
    if not len(words):
        words, endings, n = np.array([END]), np.array([0]), np.array([0])
    alone = CLASSES - ENDINGS
    classes = np.where(np.arange(len(words)) < alone, np.arange(len(words)), alone + endings)
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toArrow().to_pandas()
    size = np.zeros(ENDINGS)
    size[by_ending["ending"].to_numpy(np.int64)] = by_ending["n"] + ADDED * by_ending["v"]
    np.subtract.at(size, endings[:alone], n[:alone] + ADDED)
    order = np.argsort(words)
    return Lexicon(words[order], n[order], classes[order], np.log10(np.maximum(size, 0) + ADDED), int(total or 0), int(distinct))


def count_neighbours(docs: DataFrame, shared) -> np.ndarray:
    """How often each class follows each other class; the first word follows an end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for part in ta.slices(batch.column(0), 8 * ta.SLICE_BYTES):
                words, endings, _ = tokens(*part)
                _, classes = shared.value.look_up(words, endings)
                table += np.bincount(np.concatenate([classes[-1:], classes[:-1]]) * CLASSES + classes, minlength=len(table))
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(table[at])], ["pair", "n"])

    pairs = docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    table = np.zeros(CLASSES * CLASSES)
    table[pairs["pair"].to_numpy(np.int64)] = pairs["n"]
    return table.reshape(CLASSES, CLASSES)


def train(pairs: np.ndarray, steps: int = STEPS, seed: int = 3) -> np.ndarray:
    """log10 of each class's probability after each class, from counts of neighbours.

    Noise-contrastive estimation tells the corpus's neighbours from ``NOISE``
    times as many drawn by frequency. As the counts hold all pairs, each step
    uses the expected loss of all of them instead of a sample.
    """
    rng = np.random.default_rng(seed)
    share = (pairs.sum(axis=0) + ADDED) / (pairs.sum() + ADDED * CLASSES)
    data, noise = pairs / max(1.0, pairs.sum()), NOISE * pairs.sum(axis=1, keepdims=True) / max(1.0, pairs.sum()) * share
    context, word = (rng.normal(0, 0.1, (CLASSES, DIMENSIONS)) for _ in range(2))
    state = [context, np.eye(DIMENSIONS), word, np.log(share)]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in state]
    for step in range(1, steps + 1):
        context, through, word, bias = state
        seen = context @ through
        odds = 1 / (1 + np.exp(np.clip(np.log(NOISE * share) - seen @ word.T - bias, -30, 30)))
        slope = (data + noise) * odds - data
        back = slope @ word
        slopes = [back @ through.T, context.T @ back, slope.T @ seen, slope.sum(axis=0)]
        for k, g in enumerate(slopes):  # Adam
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            state[k] = state[k] - 0.05 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    context, through, word, bias = state
    scores = context @ through @ word.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a model of the rows where ``training`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (word
    frequencies alone) and score. A null or empty text is its end alone.
    """
    kept = docs.where(training)
    counts = materialize(count_words(kept), "word_counts")
    words = lexicon(counts)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(words)
    model = spark.sparkContext.broadcast(train(count_neighbours(kept, shared)))
    base = float(np.log10(words.total + ADDED * (words.distinct + 1)))
    total = words.total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for part in ta.slices(batch.column(1)):
                hashes, endings, first = tokens(*part)
                count, classes = shared.value.look_up(hashes, endings)
                before = np.concatenate([classes[-1:], classes[:-1]])
                rare, grouped = count < 0, classes >= CLASSES - ENDINGS
                own = np.where(rare, 0.0, np.log10(np.maximum(count, 0) + ADDED))
                score = model.value[before, classes] + np.where(grouped, own - shared.value.grouped[np.maximum(0, classes - CLASSES + ENDINGS)], 0.0)
                made.append((np.diff(first), ta.sums(count > 0, first), ta.sums(own - base, first), ta.sums(score, first), ta.sums(rare, first), hashes[rare]))
            n_tokens, n_known, plain, score, n_rare, rare = (np.concatenate(x) for x in zip(*made, strict=True))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_rare)]), pa.int32()), pa.array(rare))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_tokens, n_known, plain, score)), lists], names)

    names = ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    scored = docs.select("doc_id", "text").mapInArrow(run, fields)
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scored")

    # Rare words: their counts are joined, and each adds the same to both scores.
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    value = F.log10(F.coalesce("n", F.lit(0)) + ADDED)
    rare = rare.groupBy("row").agg(F.sum(value).alias("more"), F.count("n").alias("more_known"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """Documents that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document's text, with a tenth of the documents held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, ~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
