"""Source mixing against targets worked out in exact fractions."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from fractions import Fraction

from churnscope.llm import jobs


def _targets(sizes: dict) -> dict:
    """Each source's share of all words by weights 1, 2, 3 in turn, at most three times its own size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: 1 + i % 3 for i, name in enumerate(names)}
    left, targets, free = Fraction(sum(sizes.values())), {}, set(names)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > 3 * sizes[s]}
        if not full:
            return {**targets, **{s: unit * weight[s] for s in free}}
        for s in full:
            targets[s] = Fraction(3 * sizes[s])
            left -= targets[s]
        free -= full
    return targets


def test_sources_meet_their_targets(spark, tmp_path):
    rng = random.Random(3)
    # The last two names change places when compared by UTF-16 units instead of code points.
    many = {"a": 4000, "b": 20, "c": 900, None: 700, "": 300, "�": 500, "\U0001f600": 600}
    docs = [(source, " ".join(["word"] * rng.randint(1, 12)) + rng.choice(["", "\n", " x"]))
            for source, n in many.items() for _ in range(n)]
    docs += [("a", None), ("b", ""), ("c", " \t\x0b")]
    rng.shuffle(docs)
    rows = [(i, text, source) for i, (source, text) in enumerate(docs)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")

    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, _ in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, _, source in rows:
        sizes[source] += size[i]
    targets = _targets(sizes)
    assert targets["b"] == 3 * sizes["b"]

    mixed = {r["doc_id"]: r for r in jobs.mix_documents(spark, str(tmp_path)).collect()}
    assert len(mixed) == len(rows)
    for i, _, source in rows:
        r = mixed[i]
        assert (r["size"], r["source_size"]) == (size[i], sizes[source])
        assert abs(r["target"] - float(targets[source])) < 1e-6 * float(targets[source])
        assert 0 <= r["taken"] <= 3 * size[i] and r["taken"] == r["copies"] * size[i]
        taken[source] += r["taken"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(12, target / 100), source
    assert {i: r["taken"] for i, r in mixed.items()} == {
        r["doc_id"]: r["taken"] for r in jobs.mix_documents(spark, str(tmp_path)).collect()}
