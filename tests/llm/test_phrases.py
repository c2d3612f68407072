"""Phrase mining on small made-up texts, compared with counting everything."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnscope.llm import phrases
from churnscope.llm.phrases import mine_phrases

FOLD = {upper: upper + 32 for upper in range(65, 91)}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts with set phrases, all separators, odd rows and repeated ones."""
    random = np.random.default_rng(8)
    words = ["alpha", "Beta", "ga\x85mma", "délta", "eps", "x" * 70, "zeta", "eta"]
    fixed = ["new york city hall", "as well as", "red tape"]
    found = []
    for i in range(240):
        parts = [str(random.choice(words + fixed * 2)) for _ in range(25)]
        gaps = random.choice([" ", "  ", "\t", ", ", ". ", "\n", " ; "], 25, p=[.7, .05, .05, .05, .05, .05, .05])
        found.append((i, "".join(a + b for a, b in zip(parts, gaps)), ["en", "de", None][i % 3], "clash"))
    return found + [(900, None, "en", None), (901, "", "en", None), (902, " ,. ", "fr", None), found[0], found[0]]


def expected(rows: list[tuple], top: int, min_count: int) -> list[tuple]:
    counts, totals, result = defaultdict(Counter), Counter(), []
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i: i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i: i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= 80 * f[p[i: i + k]]}
        found = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score)
                   for i, (score, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(result)


@pytest.mark.parametrize(("top", "shards", "slot_bits"), [(2000, 3, 16), (7, 1, 4)])
def test_phrases_match_full_counts(spark, rows, top, shards, slot_bits):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string").repartition(5)
    found = mine_phrases(docs, top, min_count=12, shards=shards, slot_bits=slot_bits)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, top, 12)
    assert len(expected(rows, 2000, 12)) > 40


def test_rare_phrases_are_not_kept_from_scan_to_scan(spark, monkeypatch):
    # Made-up texts: 3000 words that occur once each, around one phrase that is frequent in the last texts only.
    rows = [(i, " ".join([f"w{i}x{k}" for k in range(50)] + ["red tape"] * (i > 45)), "en", None) for i in range(60)]
    kept, delete = [], phrases.delete

    def count_and_delete(session, path):
        kept.append(session.read.parquet(path).count())
        delete(session, path)

    monkeypatch.setattr(phrases, "delete", count_and_delete)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string").coalesce(1)
    assert sorted(map(tuple, mine_phrases(docs, min_count=12, shards=3).collect())) == expected(rows, 2000, 12) != []
    assert max(kept) < 10


def test_words_that_are_language_codes_count_in_their_own_language(spark):
    # Made-up texts: each language's texts hold the other's code as a word.
    rows = [(i, text, lang, None) for i in range(15) for text, lang in (("es la de es", "en"), ("en la de en", "es"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string").coalesce(1)
    assert sorted(map(tuple, mine_phrases(docs, min_count=12).collect())) == expected(rows, 2000, 12)


def test_no_texts_give_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
