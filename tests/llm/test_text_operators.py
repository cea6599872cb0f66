"""The text operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import io
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import licences, mainhtml, mixing, neardup, neighbours, packing, quality, scoring, toxicity, warc


def test_mix_comes_near_its_targets(docs, no_docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r["copies"] <= 2 for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    size = sum(r["size"] for r in rows)
    assert math.isclose(sum(v[0]["target"] for v in by_source.values()), 1.5 * size)
    for own in by_source.values():
        assert own[0]["target"] <= 2 * own[0]["source_size"] + 1e-6
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(5)).collect())
    assert mixing.mix(no_docs).count() == 0


def test_licence_phrases_and_expressions(spark):
    texts = ["All rights reserved. CC BY, cc-by 4.0", None, "", "SPDX-License-Identifier: MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)"]
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").select("licence.*").collect()
    assert tuple(rows[0])[:5] == (9, 3, 0, 5, "cc-by,reserved")
    assert tuple(rows[1]) == tuple(rows[2]) == (0, 0, None, None, "", "", 0.0)
    assert rows[3]["labels"] == "gpl-2.0-only,mit" and rows[3]["base_labels"] == ""
    assert licences.evaluate("A AND (GPL-3.0 OR MIT)") == (frozenset({"a", "gpl-3.0", "mit"}), 0.1)
    assert licences.evaluate("") is None and licences.evaluate("or and") is None


def test_scores_match_counts_and_beat_word_frequencies(docs, no_docs):
    rows = scoring.score_texts(docs.select("doc_id", "text"), F.col("doc_id") % 5 != 0).collect()
    tokens = [(r["doc_id"], [*(r["text"] or "").lower().split(), None]) for r in docs.collect()]
    seen = Counter(t for k, own in tokens if k % 5 for t in own)
    total, distinct = sum(seen.values()), len(seen)
    want = {k: sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own) for k, own in tokens}
    for r in rows:
        assert math.isclose(r["base_score"], want[r["doc_id"]], rel_tol=1e-6, abs_tol=1e-6)
    assert len(rows) == len(tokens)
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)
    assert scoring.score_texts(no_docs.select("doc_id", "text"), F.lit(True)).count() == 0


def test_pages_survive_the_archive(spark, tmp_path):
    html = "<p>" + "déjà vu " * 30
    rows = [(1, "http://a", html), (2, "http://b", html), (3, None, "short"), (4, "http://c", "short"), (5, "http://d", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    read = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/w"), payloads=True).collect()}
    assert [read[k]["refers_to"] for k in range(1, 6)] == [None, 1, None, None, None]
    assert read[1]["payload"].decode() == html and read[2]["payload_bytes"] == len(html.encode())
    assert read[2]["payload_digest"] == read[1]["payload_digest"] and read[5]["payload_bytes"] == 0
    member = warc.record(1, "http://a", b"x" * 500, None, "2000-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(member + member[:-20])))


def _linked_by_all_pairs(texts: dict[int, str | None]) -> tuple[dict, dict]:
    """Each text's set of four-word shingles and its component, from comparing all pairs."""
    sets = {}
    for key, text in texts.items():
        own = (text or "").lower().split()
        sets[key] = {tuple(own[k : k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component, before = {k: k for k in sets}, None
    while component != before:
        before = dict(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return sets, component


def test_near_duplicates_match_all_pairs(docs, no_docs):
    rows = {r["doc_id"]: r for r in neardup.near_duplicates(docs, 4).collect()}
    sets, component = _linked_by_all_pairs({r["doc_id"]: r["text"] for r in docs.collect()})
    assert {k: r["component_id"] for k, r in rows.items()} == component
    assert all(r["kept"] == (k == component[k]) and r["n_shingles"] == len(sets[k]) for k, r in rows.items())
    assert neardup.near_duplicates(no_docs).count() == 0


def test_texts_near_the_least_similarity_are_linked_as_by_all_pairs(spark, monkeypatch):
    """Made-up families whose members lie on both sides of the limit, so that the nearest texts alone don't decide."""
    monkeypatch.setattr(neardup, "NEAREST", 1)
    draw = random.Random(5)
    texts = {}
    for family in range(5):
        words = [f"w{draw.randrange(5000)}" for _ in range(150)]
        for member in range(40):
            changed = list(words)
            for _ in range(draw.randrange(2, 8)):
                changed[draw.randrange(150)] = f"x{draw.randrange(5000)}"
            texts[family * 40 + member] = " ".join(changed)
    found = neardup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == _linked_by_all_pairs(texts)[1]


def test_sequences_hold_every_token_once(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, 256).collect()
    tokenizer = Tokenizer.from_file(path)
    sizes = Counter()
    for r in rows:
        sizes[r["doc_id"]] += r["length"]
    repeats = Counter(r["doc_id"] for r in docs.collect())
    for r in docs.collect():
        assert sizes[r["doc_id"]] == repeats[r["doc_id"]] * (len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.1 * sum(sizes.values()) / 256 + 1
    assert packing.pack_documents(no_docs, path).count() == 0


def test_vector_search_finds_nearly_all_neighbours(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    points[7] = points[8]
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16)]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(found) == set(range(0, 1500, 20)) and all(len(v) == 10 for v in found.values())
    hits = 0
    for k, own in found.items():
        scores = points @ points[k]
        scores[k] = -np.inf
        hits += len(set(own) & set(np.argsort(-scores)[:10]))
    assert hits / 10 / len(found) >= 0.9
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_vector_search_finds_neighbours_among_very_unequal_lengths(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(8000, 32)) * rng.lognormal(0, 1, (8000, 1))
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, vec array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).select("query_id", "vec_id").collect()
    scores = points[::20] @ points.T
    scores[np.arange(400), np.arange(0, 8000, 20)] = -np.inf
    true = {(20 * q, int(v)) for q, own in enumerate(np.argsort(-scores, axis=1)[:, :20]) for v in own}
    assert len(true & {tuple(r) for r in found}) >= 0.95 * len(true)


def test_vector_search_in_blocks_with_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 16)
    monkeypatch.setattr(neighbours, "REACH", 1.0)
    points = np.random.default_rng(3).normal(size=(300, 4))
    rows = [(k, [float(x) for x in points[k]]) for k in [*range(300), *range(0, 300, 3), *range(0, 300, 3)]]
    vectors = spark.createDataFrame(rows, "vec_id long, vec array<double>")
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    hits = [len(set(own) & set(np.argsort(-scores[k])[:5])) for k, own in found.items()]
    assert set(found) == set(range(0, 300, 20)) and all(len(set(own)) == 5 for own in found.values())
    assert sum(hits) >= 0.95 * 5 * len(found)


def test_main_text_leaves_out_what_surrounds_it():
    page = (
        "<html><head><title>t</title></head><body><nav><a href=/>home</a></nav><div class='cookie-notice'>We use cookies, many, many.</div>"
        "<article><h1>Title &amp; more</h1><p>One,\n two <b>three</b>.<p>Four<script>var a='</p>';</script> five.</p></article>"
        "<section id=comments><p>Nice, really, very nice read, thank you.</p></section><footer>end</footer></body></html>"
    )
    assert mainhtml.main_text(page) == "Title & more\nOne, two three.\nFour five."
    assert mainhtml.main_text(None) == mainhtml.main_text("") == mainhtml.main_text("<p></b><") .replace("<", "") == ""


def test_main_text_keeps_all_parts_of_a_long_article():
    long = "".join(f"<p>Paragraph {k}, which is long, has commas, and goes on for a while, as they do.</p>" for k in range(80))
    parts = f"<h1>Title</h1><p>Short.</p><div>{long}</div><ul><li>One</li></ul><div><p>Last words.</p></div>"
    links = "<div><a href=/a>Another page</a> <a href=/b>One more</a></div>"
    for page in (f"<article>{parts}</article>{links}", f"<main><div>{parts}</div></main>{links}", f"<div>{parts}{links}</div>", f"<div>{parts.replace(long, f'<div>{long}</div>')}</div>"):
        lines = mainhtml.main_text(f"<html><body><nav>Menu</nav>{page}<footer>End</footer></body></html>").split("\n")
        assert lines[:2] == ["Title", "Short."] and lines[-2:] == ["One", "Last words."] and len(lines) == 84


def test_toxicity_learns_marked_words_and_their_disguises(spark, docs):
    # Invented labels: texts with a made-up insult are marked toxic.
    clean = [r["text"] for r in docs.where("doc_id < 40").collect()]
    rows = [(k, f"{t} grobnak {t[:20]}" if k % 2 else t, k % 2) for k, t in enumerate(clean * 4)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    tests = [clean[5], f"{clean[5]} grobnak", f"{clean[5]} grob.nak", f"{clean[5]} g r o b n a k", None, ""]
    scored = toxicity.score_texts(spark.createDataFrame(list(enumerate(tests)), "id int, text string"), model).orderBy("id").collect()
    assert [r["toxicity"]["predicted"] for r in scored] == [0, 1, 1, 1, 0, 0]


def test_quality_counts(docs, no_docs):
    # A deliberately repetitive text, made up for the test.
    text = "a b c d e f g h\nx # é\na b c d e f g h\n\nx # é".encode()
    made = quality.word_counts(np.frombuffer(text, np.uint8), np.array([0, len(text), len(text)]))
    assert {k: v.tolist() for k, v in made.items()} == {"n_words": [22, 0], "word_chars": [22, 0], "n_symbols": [2, 0], "n_dup_lines": [2, 0], "n_repeat_words": [22, 0]}
    measured = quality.measure(docs)
    rows = quality.judge(measured, quality.perplexity_bands(measured)).collect()
    assert len(rows) == docs.count()
    assert [r["doc_id"] for r in rows if r["doc_id"] < 40 and not r["quality"]["kept"] and not r["quality"]["base_failed"]] == []
    assert not any(r["quality"]["kept"] for r in rows if r["doc_id"] in (100, 101, 103))
    assert quality.measure(no_docs).count() == 0


def test_planted_junk_is_rejected_and_clean_texts_stay(spark):
    """Made-up texts: every tenth is a list of words between bars, every tenth has signs after its words."""
    draw = random.Random(7)
    parts = ["ba", "ke", "li", "mo", "nu", "ra", "so", "ti", "dor", "fen", "gal", "him", "jos", "kur", "lap", "mez"]
    rows = []
    for k in range(400):
        words = ["".join(draw.choices(parts, k=draw.randrange(1, 4))) for _ in range(200)]
        if k % 10 == 3:
            text = " | ".join(words)
        elif k % 10 == 7:
            text = " ".join(w + draw.choice(["%%%", "&&&", "$$$"]) for w in words)
        else:
            text = " ".join(words)
        rows.append((k, text, "en"))
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    judged = {r["doc_id"]: r["quality"] for r in quality.judge(measured, quality.perplexity_bands(measured)).collect()}
    assert not any(q["base_failed"] for q in judged.values())
    assert [k for k, q in judged.items() if q["kept"] != (k % 10 not in (3, 7))] == []


def test_kneser_ney_sums_to_one():
    rng = np.random.default_rng(1)
    codes = np.unique(rng.integers(0, 1 << 32, 5000) & 0x0F0F0F0F)
    model = quality.kneser_ney(codes, rng.integers(1, 9, len(codes)))
    contexts = np.concatenate([codes >> quality.BITS, rng.integers(0, 1 << 24, 1000)])
    cost = quality.resolve(model, (contexts[:, None] << quality.BITS | np.arange(quality.CLASSES)).reshape(-1))
    assert np.allclose((10.0 ** -cost).reshape(-1, quality.CLASSES).sum(axis=1), 1, atol=1e-3)
