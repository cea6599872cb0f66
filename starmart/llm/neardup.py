"""Finding near-duplicate texts with MinHash bands and odd sketches.

A text's set is its distinct runs of ``SHINGLE`` words. Texts with equal sets
form one class, and one text stands for it from then on. Bands of MinHash
samples put similar texts into common buckets; an odd sketch, a bitmap of the
parities of the samples' hashes, tells from the number of differing bits
whether a pair can be as similar as asked. A second bitmap, of the parities of
the whole set's hashes, never differs in more bits than the sets in shingles,
so it rules pairs out for certain. What remains is confirmed on the full sets,
and links are followed to connected components.

No bucket is expanded into all its pairs. First every text is compared with one
text of each of its buckets, which already connects a group of near copies.
Then only texts that are still in different components are compared with each
other, in blocks of bounded size: first each with the nearest texts of every
other component, which joins nearly all that belong together, then with all
texts of the components that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta
from starmart.session import materialize

SHINGLE = 5
SIMILARITY = 80  # per cent
#: 25 bands of 5 samples miss a pair of similarity 0.8 once in 20,000 times.
BANDS, ROWS = 25, 5
SKETCH_BITS = 512
SET_BITS = 1024
#: Pairs are confirmed from an estimated similarity this much below the one asked for, over four standard errors.
MARGIN = 0.15
#: Texts of a bucket that are compared with others in one task.
BLOCK = 4096
#: Texts of another component that a text is confirmed against first, the nearest by sketch, in each common bucket.
NEAREST = 3
#: Bits of the filter that keeps texts nobody asks for out of a shuffle, 8 MB.
FILTER_BITS = 1 << 26

_SAMPLES = BANDS * ROWS
_SKETCH_WORDS, _SET_WORDS = SKETCH_BITS // 64, SET_BITS // 64
_FACTORS = ta.mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = ta.mix(np.arange(1001, _SAMPLES + 1001, dtype=np.uint64))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words has its whole sequence as one."""
    for data, offsets in ta.slices(column):
        starts, ends, first = ta.word_spans(data, offsets)
        words = ta.span_hashes(data, starts, ends)
        for k in range(len(offsets) - 1):
            own = words[first[k] : first[k + 1]]
            yield np.unique(ta.window_hashes(own, min(size, len(own)))) if len(own) else own


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The least value of each sample's hash function over the set."""
    least = np.full(_SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 4096):
        part = shingles[k : k + 4096]
        np.minimum(least, ((part ^ _SHIFTS[:, None]) * _FACTORS[:, None]).min(axis=1), out=least)
    return least


def _sketch(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches from rows of samples."""
    rows = samples.reshape(len(samples), BANDS, ROWS)
    keys = np.zeros((len(samples), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = ta.mix(keys * np.uint64(0xD1342543DE82EF95) + rows[:, :, k])
    bits = ta.mix(samples + _SHIFTS) % np.uint64(SKETCH_BITS)
    odd = np.zeros((len(samples), SKETCH_BITS), np.uint8)
    np.bitwise_xor.at(odd, (np.arange(len(samples))[:, None], bits.astype(np.int64)), 1)
    return keys.view(np.int64), np.packbits(odd, axis=1).view(np.int64)


def set_parity(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of the parities of the set's hashes; two differ in at most as many bits as their sets in shingles."""
    odd = np.bincount((ta.mix(shingles + np.uint64(7)) % np.uint64(SET_BITS)).astype(np.int64), minlength=SET_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """Bits in which two sketches differ on average when the sets have this similarity."""
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * _SAMPLES * (1 - similarity))))


def sketches(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles, a hash of the set in two numbers, bands, odd; texts without words have no bands.

    ``odd`` holds the words of the odd sketch, those of the set's parities and the set's size.
    """

    def lists(values: np.ndarray, full: np.ndarray) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(full)]) * values.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.reshape(-1)), mask=pa.array(~full))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, samples, whole = [], [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                sizes.append(len(shingles))
                marks.append((shingles.sum(dtype=np.uint64), ta.mix(shingles + np.uint64(1)).sum(dtype=np.uint64)))
                if len(shingles):
                    samples.append(minhash(shingles))
                    whole.append(np.append(set_parity(shingles), len(shingles)))
            keys, odd = _sketch(np.array(samples, np.uint64).reshape(-1, _SAMPLES))
            odd = np.concatenate([odd, np.array(whole, np.int64).reshape(-1, _SET_WORDS + 1)], axis=1)
            marks, full = np.array(marks, np.uint64).view(np.int64).reshape(-1, 2), np.array(sizes, np.int64) > 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]), lists(keys, full), lists(odd, full)],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "odd"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, odd array<long>"
    )


def _alike(a: str, b: str) -> Column:
    """Whether the texts with ``odd`` in columns ``a`` and ``b`` can be similar enough."""

    def differing(first: int, words: int) -> Column:
        places = range(first + 1, first + words + 1)
        return sum((F.bit_count(F.element_at(a, k).bitwiseXOR(F.element_at(b, k))) for k in places), F.lit(0))

    likely = differing(0, _SKETCH_WORDS) <= most_differing_bits(SIMILARITY / 100 - MARGIN)
    sizes = F.element_at(a, -1) + F.element_at(b, -1)
    return likely & (differing(_SKETCH_WORDS, _SET_WORDS) * (100 + SIMILARITY) <= sizes * (100 - SIMILARITY))


def confirm(pairs: DataFrame, docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().select((slot + 1).alias("slot"))
    parts = wanted.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    filled = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for part, bits in zip(*parts.toArrow().to_pydict().values(), strict=True):
        filled[part - 1] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(filled.reshape(-1))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(1).to_numpy()
            asked = pa.array((shared.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1)
            made = [s.tobytes() for s in shingle_sets(batch.column(2).filter(asked), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(asked), pa.array(made, pa.binary())], ["id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= SIMILARITY * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id IS NOT NULL").select("id", slot.alias("slot"), "text")
    full = materialize(texts.mapInArrow(sets, "id long, shingles binary"), "sets")
    first, second = (full.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    joined = pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b")
    return joined.mapInArrow(compare, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """id, component for every id in ``links`` (a, b): the smallest id that links lead to.

    Each round takes the smallest component among the neighbours and then that
    component's own, so a chain shortens by half and more.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    state = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    before = None
    while True:
        total = state.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return state
        before = total
        near = both.join(state.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        state = state.join(near, F.col("id") == F.col("a")).select("id", F.least("component", "near").alias("component"))
        state = materialize(state, "components")
        jump = state.select(F.col("id").alias("component"), F.col("component").alias("next"))
        state = materialize(state.join(jump, "component").select("id", F.col("next").alias("component")), "components")


def _first_pairs(buckets: DataFrame) -> DataFrame:
    """Each text with one text of every bucket it is in, drawn by hash: key, id, centre."""
    drawn = F.min(F.struct(F.xxhash64("key", "id").alias("draw"), "id"))
    centres = buckets.groupBy("key").agg(drawn.alias("centre"), F.count("*").alias("n")).where("n > 1")
    centres = materialize(centres.select("key", F.col("centre.id").alias("centre")), "centres")
    return materialize(buckets.join(centres, "key"), "members")


def _pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def _like_pairs(rows: list[np.ndarray], nearest: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (asking id, id) of one block that can be similar enough and are in different components.

    With ``nearest``, each asking text gets only so many texts of every other
    component, those whose sketches are most like its own.
    """
    ids, component, odd, asks = rows
    a, b = np.flatnonzero(~asks), np.flatnonzero(asks)
    step = max(1, (1 << 17) // max(1, len(a)))
    for part in (b[k : k + step] for k in range(0, len(b), step)):
        away = sum(np.bitwise_count(odd[part, None, w] ^ odd[None, a, w]).astype(np.int16) for w in range(_SKETCH_WORDS))
        x, y = np.nonzero((away <= most_differing_bits(SIMILARITY / 100 - MARGIN)) & (component[part, None] != component[None, a]))
        one, other = odd[part[x]], odd[a[y]]
        apart = np.bitwise_count(one[:, _SKETCH_WORDS:-1] ^ other[:, _SKETCH_WORDS:-1]).sum(axis=1, dtype=np.int64)
        sizes = (one[:, -1] + other[:, -1]).astype(np.int64)
        possible = apart * (100 + SIMILARITY) <= sizes * (100 - SIMILARITY)
        x, y = x[possible], y[possible]
        if nearest is not None and len(x):
            order = np.lexsort((away[x, y], component[a[y]], x))
            x, y = x[order], y[order]
            run = np.flatnonzero(np.concatenate([[True], (x[1:] != x[:-1]) | (component[a[y[1:]]] != component[a[y[:-1]]])]))
            near = np.arange(len(x)) - np.repeat(run, np.diff(np.append(run, len(x)))) < nearest
            x, y = x[near], y[near]
        if len(x):
            yield ids[part[x]], ids[a[y]]


def _remaining_pairs(members: DataFrame, found: DataFrame, odd: DataFrame, nearest: int | None) -> DataFrame:
    """Pairs in a common bucket that are in different components and can be similar enough.

    Texts outside a bucket's largest component are compared with all of the
    bucket. Both sides are dealt into blocks, so a task holds two blocks at most.
    """
    own = members.join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    shares = own.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = shares.groupBy("key").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("kinds"))
    blocks = [F.ceil(n / BLOCK).cast("int").alias(c) for n, c in ((F.col("n"), "blocks"), (F.col("n") - F.col("largest.n"), "asking_blocks"))]
    mixed = materialize(mixed.where("kinds > 1").select("key", F.col("largest.component").alias("largest"), *blocks), "mixed")
    rows = own.join(mixed, "key").join(odd, "id")

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    columns = ["key", "block", "asking_block", "id", "component", "odd", "asks"]
    all_rows = rows.withColumn("block", dealt("blocks")).withColumn("asking_block", every("asking_blocks")).withColumn("asks", F.lit(False))
    asking = rows.where(F.col("component") != F.col("largest")).withColumn("block", every("blocks")).withColumn("asking_block", dealt("asking_blocks"))
    place = ["key", "block", "asking_block"]
    together = all_rows.select(columns).union(asking.withColumn("asks", F.lit(True)).select(columns)).repartition(*place).sortWithinPartitions(*place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                sketch = batch.column(5).flatten().to_numpy().reshape(batch.num_rows, -1).view(np.uint64)
                new = [np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1), batch.column(3).to_numpy(), batch.column(4).to_numpy(), sketch, batch.column(6).to_numpy(zero_copy_only=False)]
                held = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
            if held is None:
                continue
            at = held[0]
            bounds = [0, *(np.flatnonzero((at[1:] != at[:-1]).any(axis=1)) + 1), *([len(at)] if batch is None else [])]
            for i, j in zip(bounds, bounds[1:]):
                for pairs in _like_pairs([x[i:j] for x in held[1:]], nearest):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["a", "b"])
            held = [x[bounds[-1] :] for x in held]

    return _pairs(together.mapInArrow(run, "a long, b long"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches that have rows, then None."""
    yield from (b for b in batches if b.num_rows)
    yield None


def _join_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` (id, component) after ``links`` (a, b) between texts of different components."""
    for c in "ab":
        named = found.select(F.col("id").alias(c), F.col("component").alias(f"in_{c}"))
        links = links.join(named, c, "left")
    # These links join whole components, so only those are searched again.
    joined = components(links.select(F.coalesce("in_a", "a").alias("a"), F.coalesce("in_b", "b").alias("b")))
    new = joined.join(found, "id", "left_anti")
    onward = joined.select(F.col("id").alias("component"), F.col("component").alias("next"))
    moved = found.join(onward, "component", "left").select("id", F.coalesce("next", "component").alias("component"))
    return materialize(moved.union(new), "components")


def near_duplicates(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles, component_id, kept for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to. Texts without
    words are linked with nothing. Rows that repeat a doc_id count as one node.
    """
    marked = materialize(sketches(docs, size), "sketches")
    set_of = ["set_a", "set_b", "n_shingles"]
    classes = marked.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*set_of).agg(F.min(F.struct("doc_id", "bands", "odd")).alias("first"), F.count("*").alias("copies"))
    classes = materialize(classes.select(*set_of, "copies", F.col("first.doc_id").alias("id"), "first.bands", "first.odd"), "classes")
    odd = classes.select("id", "odd")

    members = _first_pairs(classes.select("id", F.explode("bands").alias("key")))
    pairs = _pairs(members.select(F.col("id").alias("a"), F.col("centre").alias("b")))
    for c in "ab":
        pairs = pairs.join(odd.select(F.col("id").alias(c), F.col("odd").alias(f"odd_{c}")), c)
    links = confirm(materialize(pairs.where(_alike("odd_a", "odd_b")).select("a", "b"), "pairs"), docs, size)
    links = materialize(links, "links")
    found = components(links)
    for nearest in (NEAREST, None):
        pairs = materialize(_remaining_pairs(members, found, odd, nearest), "pairs")
        if pairs.isEmpty():
            break
        found = _join_components(found, materialize(confirm(pairs, docs, size), "links"))

    alike = classes.where("copies > 1").select(*(F.col(c).alias(f"_{c}") for c in set_of), F.col("id").alias("first"))
    alike = materialize(alike, "copies")
    same = (F.col("set_a") == F.col("_set_a")) & (F.col("set_b") == F.col("_set_b")) & (F.col("n_shingles") == F.col("_n_shingles"))
    nodes = marked.join(alike, same, "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("node"))
    component = F.coalesce("component", "node")
    out = nodes.join(found, F.col("node") == F.col("id"), "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by sets of four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), 4)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` without all but the first of each group of near duplicates."""
    name = ta.free_name(docs, "dropped")
    dropped = near_duplicates(docs.select("doc_id", "text")).where(~F.col("kept")).select(F.col("doc_id").alias(name))
    return docs.join(dropped, F.col("doc_id") == F.col(name), "left_anti")
