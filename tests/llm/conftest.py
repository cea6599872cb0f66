"""Small tables with odd rows for the text operators."""

from __future__ import annotations

import pytest

WORDS = [f"{a}{b}" for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("dor", "fen", "gal", "him", "jos", "kur", "lap", "mez")]


def prose(seed: int, n: int = 60) -> str:
    """Invented words, the same for the same seed."""
    return " ".join(WORDS[(seed * 7919 + k * k * 31 + k * seed) % len(WORDS)] for k in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with nulls, empty and long texts, repeated rows, ties and a column named like results."""
    long = " ".join(prose(k) for k in range(300))
    rows = [(k, prose(k), "en" if k % 3 else None, f"s{k % 3}" if k % 5 else None, 1.0) for k in range(40)]
    rows += [(100, None, "en", "s0", None), (101, "", "en", "s1", None), (102, long, "en", "s1", None), (103, " \n\t ", None, None, None)]
    rows += [(104, prose(1), "en", "s0", None), (105, prose(2) + " more", "en", "s0", None), rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
