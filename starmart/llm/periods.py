"""Finding stretches of a text that repeat with a fixed period of words.

Generated and scraped texts often end in a loop: one word, line or paragraph
over and over. A run is a stretch at least ``REPEATS`` periods long that no
neighbouring word extends; all but its first period can be dropped.

Periods are sought octave by octave. Boundaries stand one octave's least period
apart, so every run holds several; the Z-values there (how far the words from
a boundary agree, forwards and backwards, with those one period on) give the
whole run. A long text is cut into overlapping tiles whose length grows with
the octave. Tiles are solved on their own, and the fragments that they find are
brought together by text and period and stitched. A text no longer than
``WHOLE_BYTES`` is one tile and needs neither step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm import textarrays as ta

REPEATS = 4
#: The fewest words that make a run, however short its period.
SHORTEST = 6
#: Words in the smallest tile of a long text; a tile holds periods up to a sixteenth of its length.
TILE = 4096
#: Texts of at most so many bytes are solved where they are read.
WHOLE_BYTES = 1 << 15

FIELDS = (
    "n_runs long, start long, length long, period long, exponent_milli long, "
    "runs_sha256 string, collapsed_sha256 string"
)
_TILE_FIELDS = "text_key string, low long, high long, first long, words binary"
_FRAGMENT_FIELDS = "text_key string, period long, start long, stop long"


def _agreement(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading entries of two arrays are equal; ``other`` may be shorter."""
    done, size = 0, 64
    while done < len(other):
        differ = one[done : done + size][: len(other) - done] != other[done : done + size]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + size, size * 2
    return len(other)


def stretches(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, stop, smallest period) of all stretches of at least ``REPEATS`` periods, and of shorter ones that end where ``words`` does.

    ``words`` are scrambled 64-bit values; no stretch is longer than ``longest``.
    """
    found = []
    reach = np.zeros(len(words), np.int64)  # how far a stretch already found goes on from each place
    window, step = words, 1
    while REPEATS * step <= longest and len(window) > step:
        # From here on a window is 2 * step words, so that one which recurs step to 2 * step
        # words on is inside any run of such a period, whichever boundary comes first.
        window = window[:-step] * np.uint64(0x9E3779B97F4A7C15) + window[step:]
        window ^= window >> np.uint64(29)
        boundary = np.repeat(window[::step], step)[: max(0, len(window) - step)]
        again = np.flatnonzero(window[step:] == boundary) + step
        at = (again // step - 1) * step
        # Inside a stretch found before, a recurrence is a multiple of its period.
        new = reach[at] < again + 2 * step
        for b, j in zip(at[new].tolist(), again[new].tolist(), strict=True):
            if reach[b] >= j + 2 * step:
                continue
            start = b - _agreement(words[:j][::-1], words[:b][::-1])
            stop = j + _agreement(words[b:], words[j:])
            if stop - start < 2 * (j - b):
                continue  # the windows' hashes agree, their words do not
            np.maximum(reach[start:stop], stop, out=reach[start:stop])
            if stop - start >= REPEATS * (j - b) or start == 0 or stop == len(words):
                found.append((start, stop, j - b))
        step *= 2
    return found


def _long_enough(length: int, period: int) -> bool:
    return length >= max(SHORTEST, REPEATS * period)


def summarise(text: bytes, runs: list[tuple[int, int, int]]) -> tuple:
    """One text's FIELDS from its runs, (start, period, length) in that order."""
    words = text.split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, period, length in runs:
            kept[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(kept)]
    listed = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
    start, period, length = max(runs, key=lambda r: (r[2], -r[0], -r[1]), default=(None, None, None))
    return (
        len(runs), start, length, period, 1000 * length // period if runs else None,
        hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(b" ".join(words)).hexdigest(),
    )


def _columns(rows: list[tuple]) -> dict[str, pa.Array]:
    types = [pa.int64()] * 5 + [pa.string()] * 2
    names = [f.split()[0] for f in FIELDS.split(", ")]
    return {n: pa.array([r[k] for r in rows], t) for k, (n, t) in enumerate(zip(names, types, strict=True))}


def _solve_whole(column: pa.Array) -> dict[str, pa.Array]:
    """FIELDS of texts that are one tile each, many texts at a time."""
    rows = []
    for data, offsets in ta.slices(column):
        starts, ends, first = ta.word_spans(data, offsets)
        hashes = ta.span_hashes(data, starts, ends, lower=False)
        count = len(offsets) - 1
        # A value that occurs nowhere else after each text keeps stretches inside it.
        marks = ta.mix(np.arange(1, count + 1, dtype=np.uint64) << np.uint64(40))
        words = np.insert(hashes, first[1:], marks)
        begins = first[:-1] + np.arange(count)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
        for start, stop, period in stretches(words, int(np.diff(first).max(initial=0))):
            if _long_enough(stop - start, period):
                row = int(np.searchsorted(begins, start, "right")) - 1
                runs[row].append((start - int(begins[row]), period, stop - start))
        raw = data.tobytes()
        rows += [summarise(raw[offsets[k] : offsets[k + 1]], sorted(runs[k])) for k in range(count)]
    return _columns(rows)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Long texts as tiles: for each octave of periods, overlapping stretches of numbered words."""
    schema = pa.schema([("text_key", pa.string()), ("low", pa.int64()), ("high", pa.int64()), ("first", pa.int64()), ("words", pa.binary())])
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for data, offsets in ta.slices(pa.array([text.as_py()], pa.string())):
                starts, ends, _ = ta.word_spans(data, offsets)
                numbers = np.unique(ta.span_hashes(data, starts, ends, lower=False), return_inverse=True)[1].astype(np.int32)
            low, length, tiles = 1, TILE, []
            while length < len(numbers):
                high = length // 16
                for first in range(0, len(numbers) - length // 2, length // 2):
                    tiles.append((key, low, high, first, numbers[first : first + length].tobytes()))
                low, length = high, length * 2
            tiles.append((key, low, len(numbers) + 1, 0, numbers.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*tiles, strict=True), schema.types, strict=True)], schema=schema)


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of runs in each tile, at their places in the text."""
    schema = pa.schema([("text_key", pa.string()), ("period", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])
    for batch in batches:
        for tile in batch.to_pylist():
            words = ta.mix(np.frombuffer(tile["words"], np.int32).astype(np.uint64) + np.uint64(1))
            found = [
                (tile["text_key"], period, tile["first"] + start, tile["first"] + stop)
                for start, stop, period in stretches(words, len(words))
                if tile["low"] <= period < tile["high"]
            ]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), schema.types, strict=True)], schema=schema)


def _stitched(fragments: DataFrame) -> DataFrame:
    """Runs of each text, as a sorted array of (start, period, length).

    Two fragments with the same period belong to one run if they share at least a period.
    """
    order = Window.partitionBy("text_key", "period").orderBy("start", "stop")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > before - F.col("period"), F.lit(True)).cast("int")
    numbered = fragments.distinct().withColumn("apart", apart).withColumn("run", F.sum("apart").over(order))
    runs = numbered.groupBy("text_key", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    runs = runs.withColumn("length", F.col("stop") - F.col("start"))
    runs = runs.where(F.col("length") >= F.greatest(F.lit(SHORTEST), REPEATS * F.col("period")))
    return runs.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def find_runs(docs: DataFrame, into: str = "repeats") -> DataFrame:
    """``docs`` with a struct of FIELDS that describes the runs of ``text``.

    Words are runs of anything but ASCII white space, compared exactly and
    counted from 0. ``start``, ``length``, ``period`` and ``exponent_milli`` are
    those of the longest run (ties: first, then least period), null without
    one. ``runs_sha256`` digests all runs, ``collapsed_sha256`` the words left
    when every run keeps its first period only. A null or empty text has no
    words and no runs. Long equal texts are solved once, so copies cost little;
    columns besides ``text`` pass through, whatever their names.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    short = ta.map_texts(docs.where(size <= WHOLE_BYTES), _solve_whole, FIELDS, into)
    key, runs = ta.free_name(docs, "text_key"), ta.free_name(docs, "runs")
    long = docs.where(size > WHOLE_BYTES).withColumn(key, F.sha2("text", 256))
    tiles = long.select(key, "text").mapInArrow(_cut, _TILE_FIELDS).dropDuplicates(["text_key", "low", "first"])
    found = _stitched(tiles.mapInArrow(_solve_tiles, _FRAGMENT_FIELDS)).toDF(f"{key}_", runs)
    joined = long.join(found, F.col(key) == F.col(f"{key}_"), "left").select(*[long[c] for c in docs.columns], runs)
    added = T.StructField(into, T._parse_datatype_string(FIELDS))
    names = [*docs.columns, into]
    at = docs.columns.index("text")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, listed = batch.column(at).cast(pa.large_binary()), batch.column(batch.num_columns - 1).to_pylist()
            made = _columns([
                summarise(text.as_py(), [(r["start"], r["period"], r["length"]) for r in own or ()])
                for text, own in zip(texts, listed, strict=True)
            ])
            struct = pa.StructArray.from_arrays(list(made.values()), list(made))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], struct], names)

    return short.unionAll(joined.mapInArrow(finish, T.StructType([*docs.schema.fields, added])))
