"""Scoring whole texts for toxicity with a subsequence string kernel.

Two words are alike when they share subsequences of ``LENGTH`` characters; a
skipped character halves a subsequence's weight, and signs between letters do
not count, so ``id.iot`` and ``idxiot`` still resemble ``idiot``. A support vector
machine over this kernel, with Nyström landmarks, learns which words mark toxic
text. Only whole texts have labels, so each round takes as examples the words of
toxic texts that the last machine found toxic, and the clean words that it took
for toxic ones. As the kernel is a sum over subsequences, the trained machine
folds into one table of subsequence weights, and scoring a text takes a few
array passes. A text's score comes from its worst words.

Only labels and texts are learned from; a score depends on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta

LENGTH = 5
DECAY = 0.5
#: Characters that may be skipped between neighbours of a subsequence.
SKIPS = ((0, 0, 0, 0), (1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1))
TABLE_BITS = 21
SIGN = 28

#: The fitting sample: so many labelled documents of each class at most.
SAMPLE_DOCS = 4000
LANDMARKS = 1000
#: Clean words that each round learns from: the ones that look worst, the most frequent, and others by chance.
CLEAN_WORDS = (5000, 1500, 4000)
ROUNDS = 4
#: Each toxic word is also learned in so many disguises.
DISGUISES = 1
#: A first example's beginning occurs so often in toxic texts, and its share there is exp(ODDS) times that in clean ones.
SUPPORT = 6
ODDS = 3.5
THRESHOLD = 0.3


def _symbols() -> np.ndarray:
    """A byte's symbol: 0 white space, letters, digits, signs, and the bytes of other characters."""
    out = np.full(256, SIGN, np.int64)
    out[:33] = 0
    for k in range(26):
        out[65 + k] = out[97 + k] = 1 + k
    out[48:58] = 27
    out[128:] = 29 + np.arange(128) % 35
    return out


SYMBOLS = _symbols()
_SIGNS = "".join(chr(k) for k in range(33, 127) if SYMBOLS[k] == SIGN)


def _joined(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows without signs, with a space around each, and single letters spaced out (``i d i o t``) joined to a word."""
    letters = SYMBOLS[data] != SIGN
    data, offsets = data[letters], np.concatenate([[0], np.cumsum(letters)])[offsets]
    data, offsets = np.insert(data, offsets, 32), offsets + np.arange(len(offsets))
    space = ta.SPACE[data]
    alone = np.zeros(len(data), bool)
    alone[1:-1] = ~space[1:-1] & space[:-2] & space[2:]
    between = np.zeros(len(data), bool)
    between[1:-1] = space[1:-1] & alone[:-2] & alone[2:]
    between[offsets] = False
    if not between.any():
        return data, offsets
    return data[~between], offsets - np.concatenate([[0], np.cumsum(between)])[offsets]


def subsequences(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, float, np.ndarray]]:
    """For each pattern of skips: the table place of the subsequence that starts at each symbol, its weight, and whether it stays in one word."""
    n = len(symbols)
    padded = np.concatenate([symbols, np.zeros(LENGTH + 8, np.int64)])
    blank = padded == 0
    for skips in SKIPS:
        at, key, inside = 0, symbols.copy(), np.ones(n, bool)
        for k, skip in enumerate(skips):
            for passed in range(at + 1, at + 1 + skip):
                inside &= ~blank[passed : passed + n]
            at += 1 + skip
            key = (key << 6) | padded[at : at + n]
            if k < LENGTH - 2:
                inside &= ~blank[at : at + n]
        place = ((key * 0x9E3779B1) & 0xFFFFFFFF) >> (32 - TABLE_BITS)
        yield place, DECAY ** sum(skips), inside


def word_scores(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table's weight of each word's subsequences over the length of the word's own vector, and words before each row."""
    data, offsets = _joined(data, offsets)
    starts, ends, first = ta.word_spans(data, offsets)
    total, norm = np.zeros(len(data)), np.zeros(len(data))
    for place, weight, inside in subsequences(SYMBOLS[data]):
        total += np.where(inside, table[place], 0) * weight
        norm += inside * weight**2
    bounds = np.stack([starts - 1, ends])
    sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (total, norm)]
    value, length = (s[bounds[1]] - s[bounds[0]] for s in sums)
    return value / np.sqrt(np.maximum(length, 1)), first


@dataclass
class ToxicityModel:
    """Subsequence weights, the words' threshold, and the weights of a text's features."""

    table: np.ndarray
    bias: float
    weights: np.ndarray


def features(column: pa.Array, table: np.ndarray, bias: float) -> np.ndarray:
    """Per text: its highest word score, the mean of its three highest, and how many words score above 0, in logs."""
    parts = []
    for data, offsets in ta.slices(column):
        scores, first = word_scores(data, offsets, table)
        scores = scores - bias
        out = np.full((len(offsets) - 1, 4), -1.0)
        out[:, 2], out[:, 3] = np.log1p(ta.sums(scores > 0, first)), 1
        for k in np.flatnonzero(np.diff(first)):
            own = scores[first[k] : first[k + 1]]
            top = np.partition(own, -3)[-3:] if len(own) > 3 else own
            out[k, 0], out[k, 1] = top.max(), top.mean()
        parts.append(np.clip(out, -3, 3))
    return np.concatenate(parts) if parts else np.zeros((0, 4))


def _fit_words(words: list[str], toxic: np.ndarray, seed: int = 5) -> tuple[np.ndarray, float]:
    """Train the support vector machine on words and fold it into a table of subsequence weights."""
    data = np.frombuffer("".join(words).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(w.encode()) for w in words)])
    joined, bounds = _joined(data, offsets)
    found = list(subsequences(SYMBOLS[joined]))
    rng = np.random.default_rng(seed)
    chosen = np.concatenate([rng.permutation(np.flatnonzero(toxic == y))[: LANDMARKS // 2] for y in (1, 0)])

    norm = np.sqrt(np.maximum(1, ta.sums(sum(inside * weight**2 for _, weight, inside in found), bounds)))
    table = np.zeros(1 << TABLE_BITS)

    def add(word: int, amount: float) -> None:
        for place, weight, inside in found:
            own = slice(bounds[word], bounds[word + 1])
            np.add.at(table, place[own][inside[own]], amount * weight / norm[word])

    # One large matrix: the kernel's columns, which the landmarks' root then turns into inputs some rows at a time.
    inputs = np.ones((len(words), len(chosen) + 1))
    parts = [slice(k, k + 1024) for k in range(0, len(words), 1024)]
    for k, word in enumerate(chosen):
        add(word, 1.0)
        inputs[:, k] = ta.sums(sum(table[place] * inside * weight for place, weight, inside in found), bounds) / norm
        for place, _, _ in found:
            table[place[bounds[word] : bounds[word + 1]]] = 0
    values, vectors = np.linalg.eigh(inputs[chosen, :-1])
    root = vectors / np.sqrt(np.maximum(values, 1e-3))
    for part in parts:
        inputs[part, :-1] = inputs[part, :-1] @ root

    # Squared hinge loss by Newton steps on the words inside the margin; classes weigh alike.
    sign, share = np.where(toxic == 1, 1.0, -1.0), np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum()))
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        inside = sign * (inputs @ weights) < 1
        left, right = 1e-4 * np.eye(len(weights)), np.zeros(len(weights))
        for part in parts:
            own, amount = inputs[part][inside[part]], share[part][inside[part]]
            left += (own * amount[:, None]).T @ own
            right += own.T @ (amount * sign[part][inside[part]])
        solved = np.linalg.solve(left, right)
        if np.allclose(solved, weights, atol=1e-6):
            break
        weights = solved
    for word, amount in zip(chosen, root @ weights[:-1], strict=True):
        add(word, amount)
    return table.astype(np.float32), -float(weights[-1])


def _fit_texts(inputs: np.ndarray, toxic: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (share * (p - toxic)) + 1e-3 * weights
        weights = weights - np.linalg.solve((inputs * (share * p * (1 - p) + 1e-9)[:, None]).T @ inputs + 1e-3 * np.eye(len(weights)), slope)
    return weights


def _first_examples(words: pd.DataFrame, sampled: dict[int, int]) -> np.ndarray:
    """Words of which some beginning is frequent in toxic texts and rare in clean ones.

    Insults come with many endings; their beginning gathers the evidence that
    each form alone lacks. A small sample makes do with less support.
    """
    bad, good = np.zeros((2, len(words), 5))
    for k in range(4, 9):
        long = np.flatnonzero(words["word"].str.len() >= k)
        sums = words.iloc[long].groupby(words["word"].iloc[long].str[:k])[["bad", "good"]].transform("sum")
        bad[long, k - 4], good[long, k - 4] = sums["bad"], sums["good"]
    odds = np.log((bad + 0.1) / sampled[1] / ((good + 0.5) / sampled[0]))

    toxic = words["bad"].to_numpy() > 0
    for support in range(SUPPORT, 0, -1):
        best = np.where(bad >= support, odds, -np.inf).max(axis=1)
        chosen = np.flatnonzero(toxic & (best > ODDS * support / SUPPORT))
        if len(chosen):
            break
    return chosen


def disguised(word: str, rng: np.random.Generator) -> str:
    """``word`` with one letter put in or doubled."""
    at = int(rng.integers(1, len(word)))
    return word[:at] + (word[at - 1] if rng.random() < 0.5 else chr(97 + int(rng.integers(26)))) + word[at:]


def _fit_rounds(words: pd.DataFrame, sampled: dict[int, int]) -> tuple[np.ndarray, float]:
    """The machine after ``ROUNDS`` rounds over all ``words`` (word, bad, good: toxic and clean texts that hold it)."""
    first = _first_examples(words, sampled)
    odds = np.log((words["bad"] + 0.1) / sampled[1] / ((words["good"] + 0.1) / sampled[0])).to_numpy()
    clean = np.flatnonzero(words["good"])
    frequent = clean[np.argsort(-words["good"].to_numpy()[clean], kind="stable")][: CLEAN_WORDS[1]]
    rng, toxic, worst = np.random.default_rng(5), first, clean[:0]
    for _ in range(ROUNDS):
        others = rng.permutation(clean)[: CLEAN_WORDS[2] + CLEAN_WORDS[0] - len(worst)]
        negative = np.setdiff1d(np.concatenate([worst, frequent, others]), toxic)
        if not len(toxic) or not len(negative):
            return np.zeros(1 << TABLE_BITS, np.float32), 0.0
        insults = words["word"].iloc[toxic].tolist()
        insults += [disguised(word, rng) for word in insults for _ in range(DISGUISES)]
        examples = insults + words["word"].iloc[negative].tolist()
        table, bias = _fit_words(examples, np.repeat([1, 0], [len(insults), len(negative)]))
        scores = np.concatenate([word_by_word(pa.array(words["word"].iloc[k : k + 50000]), table) for k in range(0, len(words), 50000)]) - bias
        worst = clean[np.argsort(-scores[clean], kind="stable")][: CLEAN_WORDS[0]]
        toxic = np.union1d(np.flatnonzero((scores > 0.3) & (words["bad"] > 0) & (odds > 1.5)), first[scores[first] > -0.5])
    return table, bias


def word_by_word(words: pa.Array, table: np.ndarray) -> np.ndarray:
    """The score of each single word; 0 for one without letters."""
    out = []
    for data, offsets in ta.slices(words):
        scores, first = word_scores(data, offsets, table)
        own = np.zeros(len(first) - 1)
        own[np.diff(first) > 0] = scores[first[:-1][np.diff(first) > 0]]
        out.append(own)
    return np.concatenate(out)


def _copy_marks(column: pa.Array) -> dict[str, np.ndarray]:
    """The least hash of three consecutive words of each text; near copies mostly share it, other texts do not."""
    parts = []
    for data, offsets in ta.slices(column):
        starts, ends, first = ta.word_spans(data, offsets)
        windows = ta.window_hashes(np.append(ta.span_hashes(data, starts, ends), np.zeros(2, np.uint64)), 3)
        marks = np.zeros(len(offsets) - 1, np.uint64)
        filled = np.diff(first) > 0
        if filled.any():
            # Windows that reach into the next text are left out where the text has others.
            last = np.repeat(first[1:] - 2, np.diff(first))
            inner = (np.arange(len(windows)) < last) | np.repeat(np.diff(first) < 3, np.diff(first))
            marks[filled] = np.minimum.reduceat(np.where(inner, windows, np.uint64(2**64 - 1)), first[:-1][filled])
        parts.append(marks.astype(np.int64))
    return {"mark": np.concatenate(parts) if parts else np.zeros(0, np.int64)}


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``SAMPLE_DOCS`` labelled documents of each class.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1, null
    rows are ignored). Of near copies one counts, or their rare words would look
    like a mark of their label. With one class only, every text gets that
    class's share as its score.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        level = 4.0 if counts.get(1) else -4.0
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), 0.0, np.array([0, 0, 0, level]))
    by_hash = (F.xxhash64("_id"), F.col("_id"))
    sample = known.where("toxic = 1").orderBy(*by_hash).limit(SAMPLE_DOCS).union(known.where("toxic = 0").orderBy(*by_hash).limit(SAMPLE_DOCS))
    texts = docs.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select(F.col("doc_id").alias("row"), "toxic", F.coalesce("text", F.lit("")).alias("text"))
    texts = ta.map_texts(texts, _copy_marks, "mark long", "copy").persist()

    single = texts.groupBy("copy.mark", "toxic").agg(F.min("row").alias("row"))
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _SIGNS, "abcdefghijklmnopqrstuvwxyz")
    spoken = texts.join(F.broadcast(single.select("row")), "row").select("toxic", F.explode(F.array_distinct(F.split(lower, r"[\x20\x09-\x0D]+"))).alias("word"))
    words = spoken.where(F.length("word").between(3, 40)).groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    sampled = {y: min(n, SAMPLE_DOCS) for y, n in counts.items()}
    table, bias = _fit_rounds(words.orderBy("word").toArrow().to_pandas(), sampled)

    measured = ta.map_texts(texts.drop("copy"), lambda c: dict(zip("abcd", features(c, table, bias).T, strict=True)), "a double, b double, c double, d double", "f")
    rows = measured.select("toxic", "f.*").toArrow().to_pandas()
    texts.unpersist()
    toxic = rows.pop("toxic").to_numpy()
    share = np.array([counts[y] / sampled[y] for y in (0, 1)])[toxic]
    return ToxicityModel(table, bias, _fit_texts(rows.to_numpy(), toxic, share))


def score_texts(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct of score (0 to 1) and predicted (1 from ``THRESHOLD`` on); null counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast((model.table, model.bias, model.weights))

    def compute(column: pa.Array) -> dict[str, np.ndarray]:
        table, bias, weights = shared.value
        score = 1 / (1 + np.exp(-np.clip(features(column, table, bias) @ weights, -30, 30)))
        return {"score": score, "predicted": (score >= THRESHOLD).astype(np.int32)}

    return ta.map_texts(docs, compute, "score double, predicted int", into)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score_texts(docs, train(docs, labels)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "toxicity.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    name = ta.free_name(docs, "toxicity")
    scored = score_texts(docs, train(docs.select("doc_id", "text"), labels), name)
    return scored.where(F.col(name)["predicted"] == 0).select(*docs.columns)
