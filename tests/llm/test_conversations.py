"""Conversation repair on made-up turns, compared with trying every edit."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from churnscope.llm import conversations
from churnscope.llm.conversations import NOTHING, ASSISTANT, apply_edits, cheapest_edits
from churnscope.llm.jobs import repair_report

PATTERN = re.compile(r"(s?(ua)+)?")
SPACE = " \t\n\x0b\x0c\r"
TURNS = "conv_id long, turn long, role string, text string, place string"


def every_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits by brute force: every edit of every turn, up to two insertions at every gap."""
    found = []
    gaps = [list(product("ua", repeat=n)) for n in range(3)]
    gaps = [g for n in gaps for g in n]
    choices = []
    for initial, fault in turns:
        own = [("", 3, "D")]
        if fault not in ("blank", "duplicate"):
            late = fault == "truncated"
            own += [(initial, late, "K"), ("u", 2 + late, "R"), ("a", 2 + late, "R")]
        choices.append(own)
    for edits in product(*choices):
        for inserted in product(gaps, repeat=len(turns) + 1):
            roles = "".join(inserted[0]) + "".join(e[0] + "".join(i) for e, i in zip(edits, inserted[1:]))
            if PATTERN.fullmatch(roles):
                audit = "I" * len(inserted[0]) + "".join(e[2] + "I" * len(i) for e, i in zip(edits, inserted[1:]))
                found.append((sum(e[1] for e in edits) + 2 * sum(map(len, inserted)), audit))
    return min(found)


def expected(rows: list[tuple]) -> dict:
    """What the report says of each conversation, worked out turn by turn with the best edits from the end backwards."""
    result = {}
    for conv_id in {r[0] for r in rows}:
        turns = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == conv_id))
        faults, seen = [], set()
        for _, _, role, text in turns:
            said = text.rstrip(SPACE)
            faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
            seen.add((role, text))
        initials = [t[2][:1] for t in turns]
        n = len(turns)
        rest = {(n, s): (0, "") if s in (NOTHING, ASSISTANT) else (99, "") for s in range(4)}
        keep = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
        following = [2, 2, 3, 2]
        for i in reversed(range(n + 1)):
            if i < n:
                for s in range(4):
                    ways = [(3 + rest[i + 1, s][0], "D" + rest[i + 1, s][1])]
                    if faults[i] in ("", "truncated"):
                        late = bool(faults[i])
                        ways += [(c + late + rest[i + 1, t][0], letter + rest[i + 1, t][1])
                                 for c, t, letter in ((0, keep.get((s, initials[i])), "K"), (2, following[s], "R")) if t]
                    rest[i, s] = min(ways)
            for _ in range(3):
                for s in range(4):
                    cost, edits = rest[i, following[s]]
                    rest[i, s] = min(rest[i, s], (cost + 2, "I" + edits))
        cost, audit = rest[0, 0]
        made = apply_edits([{"role": t[2], "text": t[3]} for t in turns], audit)
        assert PATTERN.fullmatch("".join(m["role"][0] for m in made))
        known = [t[1] for t in turns if t[0]]
        result[conv_id] = (
            max(known) - min(known) + 1 - len(set(known)) if known else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost,
            audit, hashlib.sha256("\n".join(f"{m['role']}:{m['text']}" for m in made).encode()).hexdigest())
    return result


def test_edits_match_brute_force():
    random = np.random.default_rng(4)
    for _ in range(120):
        turns = [(str(random.choice(list("suaux"))), str(random.choice(["", "", "", "truncated", "duplicate"])))
                 for _ in range(random.integers(0, 4))]
        ends = cheapest_edits(turns)
        assert min(ends[s] for s in (NOTHING, ASSISTANT) if s in ends) == every_repair(turns), turns


@pytest.mark.parametrize("segment_turns", [3, 2048])
def test_reports_match_a_plain_programme(spark, monkeypatch, segment_turns):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", segment_turns)
    random = np.random.default_rng(6)
    rows = []
    for conv_id in range(60):
        for turn in range(1 if conv_id % 9 else 400):
            for _ in range(random.integers(1, 5)):
                rows.append((conv_id if conv_id != 5 else None, int(turn + random.integers(0, 4)) if random.random() < .95 else None,
                             random.choice(["user", "assistant", "system", "tool", None], p=[.45, .4, .05, .05, .05]),
                             random.choice([f"Made up {random.integers(0, 99)}.", "Yes!", "cut off,", "", " \n", "é? ", None]), "x"))
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == expected(rows)


def test_no_turns_give_no_reports(spark):
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
