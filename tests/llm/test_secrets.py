"""Secret scans. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from starmart.llm import secrets

PATTERNS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 0, 20),
    "hex": (r"[0-9a-f]+", 0, 0, 24),
}


def base_spans(text: str | None) -> dict[str, list[tuple[int, int, str]]]:
    return {
        kind: [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(p, text or "", flags) if len(m[group]) >= least]
        for k, (kind, (p, flags, group, least)) in enumerate(PATTERNS.items())
    }


def made_up(seed: int, letters: str, size: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(letters) for _ in range(size))


def scan(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, who string, row string, live string").repartition(3)
    out = secrets.find_secrets(docs, F.col("doc_id"), F.col("who"))
    assert out.columns == ["doc_id", "who", "row", "live", "secrets"]
    return [(r["doc_id"], r["secrets"]) for r in out.orderBy("doc_id").collect()]


def test_base_kinds_match_plain_patterns(spark):
    rng = random.Random(1)
    parts = ["password", "Token", "API_KEY", "apikey", "ſecret", "secret", "=", ":", " ", "  ", '"', "'", "é漢", "\n", "AKIA", "abcdef",
             "0123456789", "x-y/z", "ABCDEFGH12345678", "ab", "deadbeefdeadbeefdeadbeef"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    texts += [None, "", "secret=token:abcdefgh", "AKIA" * 9, "password" + " " * 5000, "eyJ" * 30000, "a" * 50000]
    got = scan(spark, [(k, t, None, "r", None) for k, t in enumerate(texts)])
    assert len(got) == len(texts)
    for doc_id, r in got:
        want = base_spans(texts[doc_id])
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(len(v) for v in want.values())
        joined = ",".join(s for _, _, s in sorted(sum(want.values(), [])))
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert {s for v in want.values() for _, _, s in v} <= set(r["spans"].split(","))


def test_copied_examples_are_told_from_live_secrets(spark):
    letters = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789"
    example, own = "ghp_" + made_up(1, letters, 36), "ghp_" + made_up(2, letters, 36)
    rows = [(k, f"use {example} here", f"owner{k % 5}", None, None) for k in range(10)]
    rows += [(10, f"é {own} and {example}", "owner1", None, None), (11, own, "owner1", None, None), (11, own, "owner1", None, None)]
    rows += [(12, "token = aaaaaaaaaaaa", "owner2", None, None)]
    got = scan(spark, rows)
    assert len(got) == len(rows)
    assert all(r["spans"] == "" and (r["n_live"], r["n_copied"]) == (0, 1) for k, r in got if k < 10)
    assert [r["spans"] for k, r in got if k == 10] == ["github:2:42"]
    assert [(r["spans"], r["n_live"]) for k, r in got if k == 11] == [("github:0:40", 1)] * 2
    assert [(r["spans"], r["n_live"], r["n_copied"]) for k, r in got if k == 12] == [("assign:0:20", 0, 1)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert secrets.find_secrets(docs, F.col("doc_id"), F.col("source")).count() == 0
