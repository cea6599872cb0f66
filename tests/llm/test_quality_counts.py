"""Counts of many texts that share one batch, each against a plain count of its own."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from starmart.llm import quality
from starmart.llm import textarrays as ta


def plain(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts_stay_inside_each_text():
    rng = random.Random(2)
    parts = ["a", "b", "é#", "漢 %", " ", "\n", "\n", "\n\n", "a b\n", "\r\n", "|", "one two three four five six seven eight nine "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(600)]
    texts += [None, "", "\n", "a\na", "a\na\n", "a", "a"]
    rng.shuffle(texts)
    got = [quality.word_counts(data, offsets) for data, offsets in ta.slices(pa.array(texts))]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = list(zip(*[np.concatenate([g[c] for g in got]).tolist() for c in columns]))
    assert rows == [plain(t) for t in texts]
