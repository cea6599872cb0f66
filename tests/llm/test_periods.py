"""Periodic runs against a brute-force search over every start and period."""

from __future__ import annotations

import hashlib
import random

import pytest

from starmart.llm import periods


def brute(text: str | None) -> tuple:
    """Runs by trying every period; smallest periods win because larger ones lie inside them."""
    words = (text or "").encode().split()
    n, runs = len(words), []
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            stop = start + period
            while stop < n and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(6, 4 * period) and not any(a <= start and stop <= a + size for a, size, _ in runs):
                runs.append((start, stop - start, period))
            start = max(start + 1, stop - period + 1)
    runs.sort(key=lambda r: (r[0], r[2]))
    dropped = {k for start, size, period in runs for k in range(start + period, start + size)}
    best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
    listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
    kept = b" ".join(w for k, w in enumerate(words) if k not in dropped)
    top = (best[0], best[1], best[2], 1000 * best[1] // best[2]) if best else (None,) * 4
    return (len(runs), *top, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def looping_text(rng: random.Random) -> str:
    """Made-up words with loops, loops of loops, and near loops."""
    words: list[str] = []
    for _ in range(rng.randint(0, 6)):
        unit = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 5, 8, 13]))]
        if rng.random() < 0.3:
            unit = unit * 4 + ["x"]
        words += unit * rng.randint(1, 7) + unit[: rng.randint(0, len(unit))]
        words += [rng.choice("abcdefgh") for _ in range(rng.randint(0, 9))]
    return rng.choice([" ", "\n", " \t"]).join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    fixed = [None, "", " \n\t ", "a", "a " * 5, "a " * 6, "a " * 7, "a b " * 4, "A a " * 9, "a a " * 7, "é é é é é é é"]
    return fixed + [looping_text(rng) for _ in range(400)]


def found(spark, texts) -> list[tuple]:
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "runs int, text string, text_key string").repartition(3)
    out = periods.find_runs(rows)
    assert out.columns == ["runs", "text", "text_key", "repeats"]
    return [tuple(r) for r in out.orderBy("runs").select("repeats.*").collect()]


def test_short_texts_match_brute_force(spark, texts):
    assert found(spark, texts) == [brute(t) for t in texts]


def test_tiles_are_stitched_to_the_same_runs(spark, texts, monkeypatch):
    monkeypatch.setattr(periods, "WHOLE_BYTES", 0)
    monkeypatch.setattr(periods, "TILE", 32)
    texts = [*texts, texts[60], " ".join(filter(None, texts[20:60])), "a b c " * 300, "a " * 1500 + "b " * 700]
    assert found(spark, texts) == [brute(t) for t in texts]


def test_no_documents(spark):
    assert periods.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
