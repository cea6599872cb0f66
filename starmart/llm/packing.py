"""Packing documents into as few fixed-length token sequences as possible.

Packing depends only on how many pieces there are of each length, a histogram
with one entry per length. A configuration is a set of lengths that fits one
sequence. The linear program over configurations is solved by multiplicative
weights: each round prices the lengths, finds the configuration worth most by
dynamic programming, and lowers the price of what is covered. The solution is
rounded down to whole sequences and the rest is filled best-fit first. Spark
then gives every piece its place by its rank among pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.session import materialize

SEQUENCE_TOKENS = 4096
END_ID = 1
ROUNDS = 300
#: Share of a configuration's remaining pieces that one round takes.
STEP = 0.5
#: Parts into which pieces of one length are cut to be ranked in parallel.
PARTS = 128
#: Words whose ids a Python worker remembers, about 200 MB.
KNOWN_WORDS = 1_000_000


class WordIds:
    """Token ids as little-endian bytes, tokenized once per white-space separated word.

    Right for tokenizers that join no token across white space, as those do
    that split words before merging.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}

    def __call__(self, text: bytes) -> bytes:
        words = text.split()
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) + len(new) > KNOWN_WORDS:
                self.known.clear()
                new = list(set(words))
            found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)
            self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, found, strict=True))
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(1)
def word_ids(tokenizer_file: str) -> WordIds:
    """The tokenizer that all tasks of a Python worker share, with the words it remembers."""
    return WordIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32: every text's ids and one end id, cut only where longer than ``capacity``.

    A null or empty text is its end id alone.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer_file)
        for batch in batches:
            rows, pieces, sizes, sums = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = ids_of(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    pieces.append(piece)
                    sizes.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            pieces = np.array(pieces, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(pieces), pa.array(pieces.astype(np.int64) * capacity),
                 pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _dearest(prices: np.ndarray) -> dict[int, int]:
    """The configuration of highest total price: how often it holds each length."""
    capacity = len(prices) - 1
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = prices[1 : room + 1] + best[room - 1 :: -1][:room]
        last[room] = k = int(worth.argmax())
        best[room] = worth[k]
        if worth[k] <= best[room - 1]:
            best[room], last[room] = best[room - 1], -1
    held, room = {}, capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
            continue
        length = int(last[room]) + 1
        held[length] = held.get(length, 0) + 1
        room -= length
    return held


def _fill(held: dict[int, int], left: np.ndarray) -> dict[int, int]:
    """``held`` without what is no longer ``left``, its free room filled with the longest lengths that fit."""
    held = {length: min(n, int(left[length])) for length, n in held.items() if left[length] > 0}
    room = len(left) - 1 - sum(length * n for length, n in held.items())
    open_lengths = np.flatnonzero(left[: room + 1])
    for length in open_lengths[::-1]:
        if length <= room and (n := min(room // length, int(left[length]) - held.get(int(length), 0))) > 0:
            held[int(length)] = held.get(int(length), 0) + int(n)
            room -= int(n) * int(length)
            if room < open_lengths[0]:
                break
    return held


def configurations(histogram: np.ndarray, rounds: int = ROUNDS) -> list[tuple[int, dict[int, int]]]:
    """(times, how often each length) for whole sequences that together hold exactly ``histogram[length]`` pieces of each length."""
    capacity = len(histogram) - 1
    left, out = histogram.astype(np.int64).copy(), []

    def take(held: dict[int, int], share: float) -> None:
        most = min(int(left[length]) // n for length, n in held.items())
        times = max(1, int(most * share))
        out.append((times, held))
        for length, n in held.items():
            left[length] -= times * n

    if left[capacity]:
        take({capacity: 1}, 1.0)
    weights = np.arange(capacity + 1) / capacity
    for _ in range(rounds):
        if not left.any():
            break
        held = _fill(_dearest(np.where(left > 0, weights, -1.0)), left)
        take(held, STEP)
        for length, n in held.items():  # covered lengths lose weight by the share covered
            weights[length] *= np.exp(-0.02 * min(1.0, n * STEP / max(1, histogram[length])) - 0.002)
    while left.any():
        take(_fill({int(np.flatnonzero(left)[-1]): 1}, left), 1.0)
    return out


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset: whole pieces, side by side from offset 0.

    Repeated rows are pieces of their own. An empty table stays empty.
    """
    pieces = materialize(pieces, "pieces")
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS))
    counts = pieces.groupBy("length", part.alias("part")).agg(F.count("*").alias("n"))
    ahead = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    table = counts.withColumn("ahead", ahead).toArrow().to_pandas()  # PARTS rows per length at most
    histogram = np.bincount(table["length"], table["n"], capacity + 1).astype(np.int64)

    # For pieces of one length, by rank: the first rank, sequence and offset of each configuration that holds it.
    places, given, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for times, held in configurations(histogram):
        offset = 0
        for length, n in held.items():
            places.append((length, given[length], sequence, offset, n))
            given[length] += times * n
            offset += length * n
        sequence += times
    places = np.array(sorted(places), np.int64).reshape(-1, 5)
    keys = (places[:, 0] << 48) | places[:, 1]
    before = np.zeros((capacity + 1, PARTS), np.int64)
    before[table["length"], table["part"]] = table["ahead"]
    shared = pieces.sparkSession.sparkContext.broadcast((keys, places, before))

    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("_part", part).withColumn("_rank", F.row_number().over(within) - 1)
    names = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, places, before = shared.value
        for batch in batches:
            length, own = (batch.column(n).to_numpy().astype(np.int64) for n in ("length", "_part"))
            rank = batch.column("_rank").to_numpy() + before[length, own]
            _, first, sequence, offset, n = places[np.searchsorted(keys, (length << 48) | rank, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sequence + (rank - first) // n), pa.array(offset + (rank - first) % n * length)],
                [*names, "sequence_id", "offset"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack ``docs``; the tokenizer defaults to the 49k word vocabulary in the folder TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path, capacity), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the rows of ``docs``, repeated ones as often as they come."""
    return pack_documents(docs)
