"""Finding licence notices in whole texts.

One pass of an Aho-Corasick automaton over the words of a text finds every
notice phrase and every licence identifier tag. What follows a tag is a licence
expression such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``; a
shunting-yard parser evaluates it to its licences and to how much it restricts
re-use.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta

#: Notice phrases, their labels, and how much each restricts re-use (0 to 1).
BASE_PHRASES = {
    "cc by": ("cc-by", 0.2),
    "general public license": ("gpl", 0.7),
    "all rights reserved": ("reserved", 1.0),
}
MORE_PHRASES = {
    "apache license version 2 0": ("apache-2.0", 0.1),
    "mit license": ("mit", 0.1),
    "permission is hereby granted free of charge": ("mit", 0.1),
    "mozilla public license": ("mpl", 0.4),
    "lesser general public license": ("lgpl", 0.5),
    "affero general public license": ("agpl", 0.8),
    "redistribution and use in source and binary forms": ("bsd", 0.1),
    "cc by nc": ("cc-by-nc", 0.8),
    "cc by sa": ("cc-by-sa", 0.4),
    "cc by nd": ("cc-by-nd", 0.8),
    "cc0": ("cc0", 0.0),
    "public domain": ("public-domain", 0.0),
    "terms of use": ("terms", 0.6),
}
TAG = "spdx license identifier"
#: How much a licence named in an expression restricts re-use, by the start of its name.
NAME_RESTRICTION = {"agpl": 0.8, "gpl": 0.7, "lgpl": 0.5, "mpl": 0.4, "cc-by-nc": 0.8, "cc-by-nd": 0.8, "cc-by-sa": 0.4, "cc-by": 0.2, "cc0": 0.0}
PERMISSIVE = 0.1

_WORDS = np.full(256, 32, np.uint8)  # everything but letters and digits separates words
for _k in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    _WORDS[_k] = _k
_WORDS[65:91] = np.arange(97, 123)
_WORDS = _WORDS.tobytes()

_EXPRESSION = re.compile(r"spdx-license-identifier[^\S\n]*:[^\S\n]*([^\n]*)", re.I | re.A)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}


def evaluate(expression: str) -> tuple[frozenset[str], float] | None:
    """The licences an expression names and how much it restricts re-use; None if it starts with no licence.

    ``or`` lets the reader choose the freer side, ``and`` binds to both, and
    ``with`` adds an exception that lifts half of the restriction. Text after a
    well-formed expression is ignored, as in a comment that goes on.
    """
    values: list[tuple[frozenset[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left[0], left[1] / 2))
        else:
            values.append((left[0] | right[0], (min if operator == "or" else max)(left[1], right[1])))

    operand = True
    for token in _TOKEN.findall(expression):
        low = token.lower()
        if operand and low not in _BINDS and token != ")":
            if token == "(":
                waiting.append(token)
                continue
            start = max((n for n in NAME_RESTRICTION if low.startswith(n)), key=len, default=None)
            values.append((frozenset([low]), NAME_RESTRICTION.get(start, PERMISSIVE)))
            operand = False
        elif not operand and low in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[low]:
                apply()
            waiting.append(low)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand and waiting and waiting[-1] in _BINDS:
        waiting.pop()  # an operator with nothing after it
    while waiting:
        if waiting[-1] == "(" or len(values) < 2:
            waiting.pop()
        else:
            apply()
    return values[-1] if values else None


def automaton() -> ahocorasick.Automaton:
    """Finds all phrases and tags as whole words in a text whose words are joined by single spaces."""
    found = ahocorasick.Automaton()
    for phrase, (label, restricts) in {**MORE_PHRASES, **BASE_PHRASES}.items():
        found.add_word(f" {phrase} ", (phrase, label, restricts))
    found.add_word(f" {TAG} ", (TAG, None, 0.0))
    found.make_automaton()
    return found


FIELDS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan(text: bytes, phrases: ahocorasick.Automaton) -> tuple:
    """One text's FIELDS."""
    words = text.translate(_WORDS).split()
    joined = " " + b" ".join(words).decode("latin-1") + " "
    places, base, labels, score, tagged = [], set(), set(), 0.0, False
    for end, (phrase, label, restricts) in phrases.iter(joined):
        if phrase == TAG:
            tagged = True
            continue
        if phrase in BASE_PHRASES:
            places.append(joined.count(" ", 0, end - len(phrase)) - 1)
            base.add(label)
        labels.add(label)
        score = max(score, restricts)
    if tagged:
        for expression in _EXPRESSION.findall(text.decode("utf-8", "replace")):
            if value := evaluate(expression):
                labels |= value[0]
                score = max(score, value[1])
    return (
        len(words), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)), score,
    )


def scan_licences(docs: DataFrame, into: str = "licence") -> DataFrame:
    """``docs`` with a struct of FIELDS; a null or empty text has no words, no labels and score 0.

    Places count words from 0. Labels are distinct, sorted and joined by commas.
    Each text is scanned by itself, so repeated rows and skew do not matter.
    """
    names = [f.split()[0] for f in FIELDS.split(", ")]
    kept: list[ahocorasick.Automaton] = []

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        if not kept:
            kept.append(automaton())
        rows = [scan(text or b"", kept[0]) for text in column.cast(pa.binary()).to_pylist()]
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        return {n: pa.array([r[k] for r in rows], t) for k, (n, t) in enumerate(zip(names, types, strict=True))}

    return ta.map_texts(docs, compute, FIELDS, into)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: doc_id and FIELDS."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return scan_licences(docs).select("doc_id", "licence.*")
