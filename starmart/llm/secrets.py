"""Finding secrets in whole texts and telling live ones from copied examples.

Patterns find candidates. Whether one looks live is decided over the whole
corpus: each candidate's hash is counted by the distinct repositories and owners
that hold it. A key from a tutorial turns up at many owners; a real one stays
with its own. Candidates of the base kinds are always reported, further kinds
only while they look live.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta
from starmart.session import materialize

#: Secrets held by more owners or repositories than this count as copied examples.
MOST_OWNERS = 2
MOST_REPOSITORIES = 20
#: Bits a character that a live secret has at least; words and placeholders have fewer.
LEAST_BITS = 2.5
#: A secret with more than this share of all candidates is looked up by broadcast; so there are at most so many of them.
COMMON_SHARE = 1 / 1000

#: Base kinds: a pattern, the group that is the secret, and the fewest characters it has.
BASE_KINDS = {
    "assign": (rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (rb"AKIA[A-Z0-9]+", 0, 20),
    "hex": (rb"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
#: Further kinds, reported only if they look live.
MORE_KINDS = {
    "private_key": (rb"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----\s*([A-Za-z0-9+/=\s]*)", 1, 64),
    "github": (rb"(?<![A-Za-z0-9])gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    "web_token": (rb"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    "login": (rb"://[^\s:/@]+:([^\s@/]+)@", 1, 6),
    # Long runs of mixed characters that no other kind holds.
    "mixed": (rb"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{24,}", 0, 24),
}
KINDS = [*BASE_KINDS, *MORE_KINDS]
_PATTERNS = [(re.compile(p), group, least) for p, group, least in [*BASE_KINDS.values(), *MORE_KINDS.values()]]
_ASSIGNED = (b"password", b"passwd", b"secret", b"token", b"api")

_FOUND = "array<struct<start: long, kind: int, stop: long, secret: binary, varied: boolean>>"
_FOUND_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("stop", pa.int64()), ("secret", pa.binary()), ("varied", pa.bool_())]))


def _bits(secret: bytes) -> float:
    """Entropy of a secret's characters, in bits each."""
    share = np.bincount(np.frombuffer(secret, np.uint8))
    share = share[share > 0] / len(secret)
    return float(-(share * np.log2(share)).sum())


def candidates(text: bytes) -> list[dict]:
    """Candidates in a text by start, then kind; places count code points."""
    found = []
    lower = text.lower()
    for kind, (pattern, group, least) in enumerate(_PATTERNS):
        if kind == 0 and not any(word in lower for word in _ASSIGNED):
            continue
        others = iter(sorted(found) if KINDS[kind] == "mixed" else ())
        other, covered = next(others, None), 0
        for match in pattern.finditer(text):
            while other and other[0] <= match.start():
                other, covered = next(others, None), max(covered, other[2])
            secret = match[group]
            if len(secret) >= least and match.start() >= covered:
                found.append((match.start(), kind, match.end(), secret))
    places, passed, points = {}, 0, 0
    for place in sorted({p for start, _, stop, _ in found for p in (start, stop)}):
        points += len(text[passed:place].decode("utf-8", "replace"))
        places[place], passed = points, place
    return [
        {"start": places[start], "kind": kind, "stop": places[stop],
         "secret": hashlib.blake2b(secret, digest_size=16).digest(), "varied": _bits(secret) >= LEAST_BITS}
        for start, kind, stop, secret in sorted(found)
    ]


def _live_by_row(found: DataFrame) -> DataFrame:
    """Per ``row``, the secrets in it that look live: varied, and held by few owners and repositories."""
    each = found.where(F.size("found") > 0).select("row", "owner", "repository", F.explode("found").alias("c"))
    each = each.select("row", "owner", "repository", "c.secret", "c.varied")
    held = each.groupBy("secret", "owner", "repository").agg(F.count("*").alias("n"), F.first("varied").alias("varied"))
    held = held.groupBy("secret", "owner").agg(F.count("*").alias("repositories"), F.sum("n").alias("n"), F.first("varied").alias("varied"))
    held = held.groupBy("secret").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.sum("n").alias("n"), F.first("varied").alias("varied")
    )
    own = F.col("varied") & (F.col("owners") <= MOST_OWNERS) & (F.col("repositories") <= MOST_REPOSITORIES)
    held = materialize(held.select("secret", "n", own.alias("live")), "secrets")
    total = held.agg(F.sum("n")).first()[0] or 0
    common, rare = (held.where(F.col("n") > total * COMMON_SHARE), held.where(F.col("n") <= total * COMMON_SHARE))
    each = each.select("row", "secret").distinct()
    met = each.join(F.broadcast(common.where("live")), "secret").select("row", "secret")
    others = each.join(F.broadcast(common), "secret", "left_anti").join(rare.where("live"), "secret").select("row", "secret")
    return met.unionAll(others).groupBy("row").agg(F.collect_set("secret").alias("live"))


def find_secrets(docs: DataFrame, repository: Column, owner: Column, into: str = "secrets") -> DataFrame:
    """The columns of ``docs`` but ``text``, with a struct that describes the secrets in it.

    n_assign, n_access and n_hex count spans of the base kinds; base_sha256
    digests them and ``spans`` lists all, as ``kind:start:end`` joined by
    commas, by start and then kind. n_live and n_copied count the distinct
    secrets that look live and the other ones. A null or empty text has none.
    A null repository or owner counts as one of its own. Repeated rows are
    reported each, and count once towards repositories.
    """
    kept = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("kept"), repository.alias("repository"), owner.alias("owner"), "text")

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        return {"found": pa.array([candidates(text or b"") for text in column.cast(pa.binary()).to_pylist()], _FOUND_TYPE)}

    scanned = ta.map_texts(rows, compute, f"found {_FOUND}", "s")
    found = materialize(scanned.select(F.monotonically_increasing_id().alias("row"), "kept", "repository", "owner", "s.found"), "secrets_found")
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")

    base = F.filter("found", lambda s: s["kind"] < len(BASE_KINDS))

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(BASE_KINDS)]
    live = F.coalesce("live", F.array().cast("array<binary>"))
    shown = F.filter("found", lambda s: (s["kind"] < len(BASE_KINDS)) | F.array_contains("live", s["secret"]))
    distinct = F.size(F.array_distinct(F.transform("found", lambda s: s["secret"])))
    return found.join(_live_by_row(found), "row", "left").withColumn("live", live).select(
        "kept",
        F.struct(
            *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(shown).alias("spans"),
            F.size("live").cast("long").alias("n_live"), (distinct - F.size("live")).cast("long").alias("n_copied"),
        ).alias("made"),
    ).select("kept.*", F.col("made").alias(into))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document. A document stands for a repository, its source for the owner."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return find_secrets(docs, F.col("doc_id"), F.col("source")).select("doc_id", "secrets.*")
