"""Spelling variants against a search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starmart.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def brute(texts: list[str | None]) -> set[tuple]:
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    seen = Counter(w.translate(upper) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in seen.items() if len(w) >= 6 and n >= 5}
    form, near = {}, {}
    for w, n in words.items():
        others = [o for o in words if one_apart(w, o)]
        near[w] = len(others)
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 5 * n else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, near[w], words.get(form[w])) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up words with chains of misspellings of misspellings."""
    rng = random.Random(5)
    words: list[str] = []
    for _ in range(25):
        word = "".join(rng.choice("abcdeéÀ×z") for _ in range(rng.randint(5, 9)))
        for n in (700, 130, 25, 5):
            words += [word if rng.random() < 0.8 else word.title()] * n
            k = rng.randrange(len(word))
            word = rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice("abcdeé") + word[k:], word[:k] + rng.choice("abcdeé") + word[k + 1 :]])
    words += ["aaaaaa"] * 30 + ["aaaaaaa"] * 6 + ["aaaaab"] * 6 + ["a" * 5000] * 5 + ["a" * 4999 + "b"] * 25
    rng.shuffle(words)
    return [None, "", "12 -", *(rng.choice([" ", ", ", "1"]).join(words[k : k + 40]) for k in range(0, len(words), 40))]


def test_variants_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    got = [tuple(r) for r in spelling.group_variants(docs).collect()]
    want = brute(texts)
    assert len(got) == len(want) and set(got) == want
    assert sum(r[1] is not None and r[2] != r[1] for r in want) > 5


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling.group_variants(docs).count() == 0
    assert spelling.group_variants(docs.limit(0)).count() == 0


def test_signatures_of_few_words_are_not_broadcast(spark, capsys):
    words = spark.createDataFrame([("planet", 50), ("plnaet", 6), ("planets", 9)], "word string, n long")
    pairs = spelling.near_words(words)
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [tuple(r) for r in pairs.collect()] in ([("planet", 50, "planets", 9)], [("planets", 9, "planet", 50)])
