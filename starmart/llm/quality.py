"""Rejecting documents by simple counts and by n-gram perplexity.

The language model is a modified Kneser-Ney model over the bytes of the texts,
so signs, capitals and small letters are all told apart. Spark counts the
n-grams by language; the model keeps them as sorted codes with their
probabilities. A document is rejected when its perplexity lies outside its
language's band, which the documents themselves set.

Junk that a model has learned from is cheap to predict. So a first model, of
all documents, only finds those that are typical of their language, by
perplexity per character and per word; the model that judges learns from these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm import textarrays as ta
from starmart.session import materialize

ORDER = 4
BITS = 8
CLASSES = 1 << BITS

#: How many spreads from its language's median a document's log-perplexity may lie, below and above.
BAND = (4.0, 8.0)
#: The same for a document that the judging model learns from, on both sides.
TYPICAL = 1.5
#: Least spread, so that very even texts do not make a narrow band.
LEAST_SPREAD = 0.01
#: Characters for which a text's perplexity is taken as settled; shorter texts get a wider band.
SETTLED_CHARS = 1000
#: Different n-grams that one task holds while it counts.
HELD_NGRAMS = 1 << 21

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def ngram_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of the n-gram that ends at each byte, padded with white space, and a mask of bytes to count.

    White space is all one, and runs of it count once, so layout does not weigh.
    """
    classes = np.where(data < 33, 0, data)
    padded = np.zeros(len(data) + (ORDER - 1), np.int64)
    padded[ORDER - 1 :] = classes
    codes = np.zeros(len(data), np.int64)
    for k in range(ORDER):
        codes = (codes << BITS) | padded[k : k + len(data)]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    for k in range(ORDER - 1):  # n-grams must not reach into the row before
        at = firsts + k
        at = at[at < len(data)]
        codes[at] &= (1 << (BITS * (k + 1))) - 1
    counted = np.ones(len(data), bool)
    counted[1:] = (classes[1:] > 0) | (classes[:-1] > 0)
    return codes, counted


def _add_up(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different codes, sorted, and the sum of each one's counts."""
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)])
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more."""
    n1, n2, n3, n4 = (max(1, int((counts == k).sum())) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The model of one language: for each order its sorted n-gram codes, their probabilities, its contexts and their back-off weights.

    Contexts are the codes without the last byte. Lower orders count the
    different bytes before an n-gram, not its occurrences.
    """
    tables = [_add_up(codes, counts)]
    for order in range(ORDER - 1, 0, -1):
        tables.insert(0, np.unique(tables[0][0] & ((1 << (BITS * order)) - 1), return_counts=True))
    model: list = []
    for order, (seen, n) in enumerate(tables):
        discount = _discounts(n)[np.minimum(n, 3)]
        contexts, first, own = np.unique(seen >> BITS, return_index=True, return_inverse=True)
        total = np.add.reduceat(n, first)
        left = np.add.reduceat(discount, first) / total
        shorter = model[-1][1][np.searchsorted(model[-1][0], seen & ((1 << (BITS * order)) - 1))] if model else 1 / CLASSES
        model.append((seen, (n - discount) / total[own] + left[own] * shorter, contexts, left))
    return [(seen.astype(np.uint32), p.astype(np.float32), contexts.astype(np.uint32), left.astype(np.float32)) for seen, p, contexts, left in model]


def resolve(model: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], codes: np.ndarray) -> np.ndarray:
    """-log10 of the probability of each n-gram, looked up in the sorted codes and backed off where one is missing."""

    def find(table: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: np.ndarray | float) -> np.ndarray:
        at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
        return np.where(table[at] == wanted, values[at], other)

    out = np.full(len(codes), 1 / CLASSES)
    for order, (seen, probabilities, contexts, left) in enumerate(model, 1):
        own = (codes & ((1 << (BITS * order)) - 1)).astype(np.uint32)
        out = find(seen, probabilities, own, find(contexts, left, own >> np.uint32(BITS), 1.0) * out)
    return -np.log10(out)


def word_counts(data: np.ndarray, offsets: np.ndarray, window: int = 8) -> dict[str, np.ndarray]:
    """Per row: words, code points in words, symbols, repeated lines, and words in windows of ``window`` words found more than once."""
    starts, ends, first = ta.word_spans(data, offsets)
    hashes = ta.span_hashes(data, starts, ends, lower=False)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    windows = ta.window_hashes(hashes, window)
    whole = rows[: len(windows)] == rows[len(rows) - len(windows) :]
    at = np.flatnonzero(whole)
    keys = ta.mix(windows[at] + rows[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    steps = np.zeros(len(rows) + 1, np.int64)
    steps[at[repeated]] += 1
    np.subtract.at(steps, at[repeated] + window, 1)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(breaks + 1, offsets[:-1])
    line_starts = line_starts[line_starts < len(data)]
    line_rows = np.searchsorted(offsets, line_starts, "right") - 1
    # A line ends at the next break or with its own text.
    line_ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)], offsets[line_rows + 1])
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_rows = line_starts[worded], line_ends[worded], line_rows[worded]
    lines = ta.mix(ta.span_hashes(data, line_starts, line_ends, lower=False) + line_rows.astype(np.uint64))
    n_rows = len(offsets) - 1
    different = np.unique(lines, return_index=True)[1]
    return {
        "n_words": np.diff(first),
        "word_chars": ta.sums(~ta.SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": ta.sums(_IS_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_rows, minlength=n_rows) - np.bincount(line_rows[different], minlength=n_rows),
        "n_repeat_words": ta.sums(np.cumsum(steps)[:-1] > 0, first),
    }


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_chars long, log_perplexity double"


def _measured(column: pa.Array, langs: list, models: dict) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """For each run of rows its ``MEASURES``, and the rows and codes of the n-grams to count.

    A language without a model is scored as if every byte were as likely.
    """
    known = {lang: k for k, lang in enumerate(dict.fromkeys(langs))}
    ids, row = np.array([known[lang] for lang in langs], np.int64), 0
    for data, offsets in ta.slices(column):
        part, own = word_counts(data, offsets), ids[row : row + len(offsets) - 1]
        codes, counted = ngram_codes(data, offsets)
        rows = np.repeat(np.arange(len(own)), np.diff(offsets))
        # Each different n-gram of a language is looked up once.
        found = pa.array(codes | (own[rows] << (BITS * ORDER))).dictionary_encode()
        different = found.dictionary.to_numpy()
        cost = np.zeros(len(different))
        for lang, k in known.items():
            at = np.flatnonzero(different >> (BITS * ORDER) == k)
            cost[at] = resolve(models.get(lang, []), different[at])
        part["n_chars"] = ta.sums(counted, offsets)
        with np.errstate(invalid="ignore"):
            part["log_perplexity"] = ta.sums(cost[found.indices.to_numpy()] * counted, offsets) / part["n_chars"]
        yield part, rows[counted], codes[counted]
        row += len(own)


def _fails(n_words, n_repeat_words):
    """Fewer than 20 words, or more than 30% of the words in repeated windows; for columns and arrays."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def count_ngrams(docs: DataFrame, models: dict | None = None, bands: dict | None = None) -> DataFrame:
    """Columns lang, code, n: how often each n-gram occurs in each language's texts; a null language is one of its own.

    With ``models`` and ``bands`` (by language the median and spread of
    log-perplexity per character and per word), only texts that pass the simple
    counts and are typical by both are counted.
    """
    shared = docs.sparkSession.sparkContext.broadcast((models, bands))

    def texts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of the batch and codes of the n-grams to count."""
        models, bands = shared.value
        langs, row = batch.column(1).to_pylist(), 0
        if models is None:
            for data, offsets in ta.slices(batch.column(0)):
                codes, counted = ngram_codes(data, offsets)
                yield np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(offsets))[counted], codes[counted]
                row += len(offsets) - 1
            return
        for part, rows, codes in _measured(batch.column(0), langs, models):
            n = len(part["n_words"])
            middle, spread, word_middle, word_spread = np.array([bands.get(lang, (np.nan,) * 4) for lang in langs[row : row + n]]).T
            by_word = part["log_perplexity"] * part["n_chars"] / np.maximum(1, part["n_words"])
            typical = ~_fails(part["n_words"], part["n_repeat_words"])
            typical &= np.abs(part["log_perplexity"] - middle) <= TYPICAL * spread
            typical &= np.abs(by_word - word_middle) <= TYPICAL * word_spread
            yield rows[typical[rows]] + row, codes[typical[rows]]
            row += n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        held, size = [], 0

        def release() -> pa.RecordBatch:
            codes, counts = held[0]
            names = pa.DictionaryArray.from_arrays(pa.array(codes >> (BITS * ORDER)), pa.array(list(known), pa.string())).cast(pa.string())
            return pa.RecordBatch.from_arrays([names, pa.array(codes & ((1 << (BITS * ORDER)) - 1)), pa.array(counts)], ["lang", "code", "n"])

        for batch in batches:
            ids = np.array([known.setdefault(lang, len(known)) for lang in batch.column(1).to_pylist()], np.int64)
            for rows, codes in texts(batch):
                found = pc.value_counts(pa.array(codes | (ids[rows] << (BITS * ORDER))))
                held.append((found.field(0).to_numpy(), found.field(1).to_numpy()))
                size += len(found)
                if size > HELD_NGRAMS:
                    held = [_add_up(*map(np.concatenate, zip(*held, strict=True)))]
                    size = len(held[0][0])
                    if size > HELD_NGRAMS // 2:
                        yield release()
                        held, size = [], 0
        if held:
            held = [_add_up(*map(np.concatenate, zip(*held, strict=True)))]
            yield release()

    counts = docs.select("text", F.col("lang").cast("string").alias("lang")).mapInArrow(run, "lang string, code long, n long")
    return counts.groupBy("lang", "code").agg(F.sum("n").alias("n"))


def _models(counts: DataFrame) -> dict:
    """A model for each language of ``counts``."""
    models = {}
    for lang, part in counts.toArrow().to_pandas().groupby("lang", dropna=False):
        models[lang if isinstance(lang, str) else None] = kneser_ney(part["code"].to_numpy(), part["n"].to_numpy())
    return models


def train(docs: DataFrame) -> dict:
    """The models by language, from the n-gram counts of all typical ``docs``."""
    first = _models(count_ngrams(docs))
    measured = measure(docs.select("text", F.col("lang").cast("string").alias("lang")), models=first).select("lang", "quality")
    q = F.col("quality")
    by_word = q["log_perplexity"] * q["n_chars"] / q["n_words"]
    found = measured.where(~_fails(q["n_words"], q["n_repeat_words"])).groupBy("lang")
    found = found.agg(_middle_and_spread(q["log_perplexity"]).alias("c"), _middle_and_spread(by_word).alias("w")).collect()
    bands = {r["lang"]: (r["c"][0], max(r["c"][1], LEAST_SPREAD), r["w"][0], max(r["w"][1], LEAST_SPREAD)) for r in found}
    # A language none of whose texts is typical keeps its first model.
    return first | _models(count_ngrams(docs, first, bands))


def measure(docs: DataFrame, into: str = "quality", models: dict | None = None) -> DataFrame:
    """``docs`` with a struct of counts and the mean -log10 probability per character under its language's model.

    A null or empty text has counts of 0 and a null perplexity.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs) if models is None else models)
    text, lang = docs.columns.index("text"), docs.columns.index("lang")
    added, names = T._parse_datatype_string(MEASURES), [*docs.columns, into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [part for part, _, _ in _measured(batch.column(text), batch.column(lang).cast(pa.string()).to_pylist(), shared.value)]
            if parts:
                made = [pa.array(np.concatenate([p[f] for p in parts]), from_pandas=True) for f in added.names]
                struct = pa.StructArray.from_arrays(made, added.names)
                yield pa.RecordBatch.from_arrays([*batch.columns, struct], names)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, added)]))


def judge(measured: DataFrame, bands: DataFrame, quality: str = "quality") -> DataFrame:
    """``measured`` with booleans base_failed and kept in the struct column.

    Fewer than 20 words, or more than 30% of the words in repeated windows,
    fail a document at once. Otherwise it stays when its perplexity lies in its
    language's band; the band widens for short texts, whose perplexity is noisy.
    """
    q = F.col(quality)
    lang, band = ta.free_name(measured, "band_lang"), ta.free_name(measured, "band")
    bands = bands.select(F.col("lang").alias(lang), F.struct("middle", "spread").alias(band))
    failed = _fails(q["n_words"], q["n_repeat_words"])
    away = (q["log_perplexity"] - F.col(band)["middle"]) / F.greatest(F.col(band)["spread"], F.lit(LEAST_SPREAD))
    away = away * F.sqrt(F.least(q["n_chars"], F.lit(SETTLED_CHARS)) / SETTLED_CHARS)
    kept = ~failed & F.coalesce(away.between(-BAND[0], BAND[1]), F.lit(False))
    # One row per language, as many as there are models, which every task holds anyway.
    return measured.join(F.broadcast(bands), measured["lang"].eqNullSafe(bands[lang]), "left").select(
        *[measured[c] for c in measured.columns if c != quality],
        q.withField("base_failed", failed).withField("kept", kept).alias(quality),
    )


def _middle_and_spread(values: Column) -> Column:
    """Median, and the standard deviation that the quartiles would have in a normal distribution; a fifth of outliers hardly moves them."""
    points = F.percentile_approx(values, [0.25, 0.5, 0.75], 10000)
    return F.array(points[1], (points[2] - points[0]) / 1.349)


def perplexity_bands(measured: DataFrame, quality: str = "quality") -> DataFrame:
    """Median and spread of log-perplexity by language, over all documents that pass the simple counts."""
    q = F.col(quality)
    found = measured.where(~_fails(q["n_words"], q["n_repeat_words"])).groupBy("lang").agg(_middle_and_spread(q["log_perplexity"]).alias("p"))
    return found.select("lang", F.col("p")[0].alias("middle"), F.col("p")[1].alias("spread"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document: doc_id, the counts, base_failed, kept and log_perplexity."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    measured = materialize(measure(docs).drop("text"), "quality")
    return judge(measured, perplexity_bands(measured)).select("doc_id", "quality.*").drop("n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules."""
    name = ta.free_name(docs, "quality")
    measured = materialize(measure(docs, name), "measured")
    return judge(measured, perplexity_bands(measured, name), name).where(F.col(name)["kept"]).select(*docs.columns)
