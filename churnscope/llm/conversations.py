"""Cheapest repair of conversations, with an audit trail of the edits.

A repaired conversation is empty, or has an optional system turn first and then
pairs of a user and an assistant turn. Turns may be kept, given another role or
deleted, and empty ones inserted. A dynamic programme over the turns holds, for
each state of that pattern, the cheapest edits so far. Edits form linked nodes
that share their beginnings, each with the hash of the whole trail up to it and
with ancestors 1, 2, 4, ... steps back. Of equally cheap trails the first in
ASCII order counts: their longest common beginning is found by jumping back
over the ancestors, and equal hashes are confirmed letter by letter.

Long conversations are cut into segments, so no task holds one whole. Each
segment is solved for every state in which it may begin. The cheapest way
through all segments is then put together from their costs and trails. That is
exact: two equally cheap trails over the same turns never begin one another,
because an extra edit would cost extra.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.joins import broadcast_if_small
from churnscope.llm.common import stored

SEGMENT_TURNS = 2048
SEGMENT_CHARS = 1 << 20
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# States of the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_KEEP = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The state after a turn whose role can be chosen.
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_LEGAL = {"su", "ua", "au"}
_MODULUS = (1 << 61) - 1
_BASE = 0x1F3D5B79A2C4E681 % _MODULUS


class Trails:
    """Edit trails as linked nodes; node 0 is the empty trail."""

    def __init__(self) -> None:
        self.letters, self.depths, self.hashes = [""], [0], [0]
        self.above: list[list[int]] = [[]]  # ancestors 1, 2, 4, ... steps back
        self._same: set[tuple[int, int]] = set()

    def extend(self, node: int, letter: str) -> int:
        above = [node]
        while len(above) <= len(self.above[above[-1]]):
            above.append(self.above[above[-1]][len(above) - 1])
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * _BASE + ord(letter)) % _MODULUS)
        self.above.append(above)
        return len(self.letters) - 1

    def _back(self, node: int, depth: int) -> int:
        while (steps := self.depths[node] - depth) > 0:
            node = self.above[node][steps.bit_length() - 1]
        return node

    def equal(self, a: int, b: int) -> bool:
        """Whether two trails of one length hold the same edits."""
        if self.hashes[a] != self.hashes[b]:
            return False
        seen = []
        while a != b and (a, b) not in self._same:
            if self.letters[a] != self.letters[b]:
                return False
            seen.append((a, b))
            a, b = self.above[a][0], self.above[b][0]
        self._same.update(seen)
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether trail a comes before trail b in ASCII order."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._back(a, depth), self._back(b, depth)
        if self.equal(x, y):
            return self.depths[a] < self.depths[b]
        for k in reversed(range(len(self.above[x]))):
            if k < len(self.above[x]) and not self.equal(self.above[x][k], self.above[y][k]):
                x, y = self.above[x][k], self.above[y][k]
        return self.letters[x] < self.letters[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.above[node][0]
        return "".join(reversed(letters))


def cheapest_edits(turns: list[tuple[str, str]], start: int = NOTHING) -> dict[int, tuple[int, str]]:
    """For each state reachable from ``start`` the cheapest (cost, edits) over turns of (initial, fault).

    Edits are K (keep), R (other role), D (delete) and I (insert), one letter each.
    """
    trails = Trails()

    def offer(best: dict[int, tuple[int, int]], state: int, cost: int, node: int, letter: str) -> None:
        known = best.get(state)
        if known is None or cost < known[0]:
            best[state] = cost, trails.extend(node, letter)
        elif cost == known[0]:
            new = trails.extend(node, letter)
            if trails.less(new, known[1]):
                best[state] = cost, new

    def insert(best: dict[int, tuple[int, int]]) -> None:
        for _ in range(2):  # a third insertion would lead back to a state already reached
            for state, (cost, node) in list(best.items()):
                offer(best, _NEXT[state], cost + INSERT, node, "I")

    best = {start: (0, 0)}
    for initial, fault in turns:
        insert(best)
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(after, state, cost + DELETE, node, "D")
            if fault not in ("blank", "duplicate"):
                cost += TRUNCATED * (fault == "truncated")
                if (state, initial) in _KEEP:
                    offer(after, _KEEP[state, initial], cost, node, "K")
                offer(after, _NEXT[state], cost + REROLE, node, "R")
        best = after
    insert(best)
    return {state: (cost, trails.text(node)) for state, (cost, node) in best.items()}


def apply_edits(turns: list[dict], edits: str, state: int = NOTHING) -> list[dict]:
    """The turns (role, text) after the edits, which begin in the given state."""
    rest, made = iter(turns), []
    for letter in edits:
        turn = {"role": None, "text": ""} if letter == "I" else next(rest)
        if letter == "D":
            continue
        state = _KEEP[state, turn["role"][:1]] if letter == "K" else _NEXT[state]
        made.append({"role": turn["role"] if letter == "K" else _ROLES[state], "text": turn["text"]})
    return made


_COUNTS = ("blank", "duplicate", "truncated", "illegal", "distinct_turns")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_PATHS = pa.list_(pa.struct([("start", pa.int32()), ("state", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))


def _judged(turns: DataFrame) -> DataFrame:
    """The turns in order, with what is wrong with each: blank, truncated, first of its kind."""
    turn = F.col("turn").cast("long")
    rows = turns.select("conv_id", turn.alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumns({
        "order": F.struct(F.isnotnull("turn").alias("known"), "turn"),
        "said": F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)})
    repeated = stored(rows.groupBy("said").agg(F.count("*").alias("n"), F.min("order").alias("earliest"))
                      .where("n > 1").drop("n"), "repeated-turns")
    said = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    return (rows.join(broadcast_if_small(repeated), "said", "left")
            .select("conv_id", "turn", "role", "text", (said == "").alias("blank"),
                    (~F.substring(said, -1, 1).isin(".", "!", "?")).alias("truncated"),
                    F.coalesce(F.col("order") == F.col("earliest"), F.lit(True)).alias("first"))
            .repartitionByRange("conv_id", F.isnotnull("turn"), "turn", "role")
            .sortWithinPartitions("conv_id", F.isnotnull("turn"), "turn", "role", "text"))


def _segments(turns: DataFrame) -> DataFrame:
    """Cut ordered turns into segments, each with its faults and its cheapest edits from every state."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId() << 33, 0
        previous, segment, judged, begins, size = None, None, [], False, 0
        done, held, schema = [], 0, None

        def close() -> None:
            starts = (NOTHING,) if begins else (NOTHING, SYSTEM, USER, ASSISTANT)
            segment["paths"] = [{"start": start, "state": state, "cost": cost, "edits": edits} for start in starts
                                for state, (cost, edits) in cheapest_edits(judged, start).items()]
            done.append(segment)

        for batch in batches:
            schema = schema or pa.schema(
                [("conv_id", batch.schema.field("conv_id").type), ("place", pa.int64()), ("turns", _TURNS),
                 *[(name, pa.int64()) for name in (*_COUNTS, "first_turn", "last_turn")],
                 ("first_role", pa.string()), ("last_role", pa.string()), ("paths", _PATHS)])
            for conv_id, turn, role, text, blank, truncated, first in zip(*(c.to_pylist() for c in batch.columns)):
                new = previous is None or conv_id != previous[0]
                if segment and (new or len(judged) >= SEGMENT_TURNS or size >= SEGMENT_CHARS):
                    close()
                    segment, held = None, held + size + 1000
                    if held >= SEGMENT_CHARS:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done, held = [], 0
                if not segment:
                    # The first conversation of a partition may have begun in the one before.
                    begins = new and previous is not None
                    segment = dict.fromkeys(_COUNTS, 0) | {"conv_id": conv_id, "place": part + number, "turns": [],
                                                           "first_turn": turn, "first_role": role[:1]}
                    number, judged, size = number + 1, [], 0
                again = not new and previous[1:] == (turn, role, text)
                fault = "blank" if blank else "duplicate" if again or not first else "truncated" if truncated else ""
                if fault:
                    segment[fault] += 1
                if judged:
                    segment["illegal"] += judged[-1][0] + role[:1] not in _LEGAL
                if turn is not None and (not judged or turn != previous[1]):
                    segment["distinct_turns"] += 1
                    segment["first_turn"] = turn if segment["first_turn"] is None else segment["first_turn"]
                segment["turns"].append({"role": role, "text": text})
                segment["last_turn"], segment["last_role"] = turn, role[:1]
                judged.append((role[:1], fault))
                size += len(text)
                previous = conv_id, turn, role, text
        if segment:
            close()
            yield pa.RecordBatch.from_pylist(done, schema)

    key = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in (*_COUNTS, "first_turn", "last_turn"))
    return turns.mapInArrow(cut, f"conv_id {key}, place long, turns array<struct<role: string, text: string>>, {counts}, "
                                 "first_role string, last_role string, "
                                 "paths array<struct<start: int, state: int, cost: long, edits: string>>")


def _cheapest_way(segments: list[dict]) -> dict:
    """Faults, cost and edits of a whole conversation from its segments in order."""
    best = {NOTHING: (0, "", None)}
    for segment in segments:
        after: dict[int, tuple] = {}
        for path in segment["paths"]:
            if path["start"] in best:
                cost, edits, way = best[path["start"]]
                found = cost + path["cost"], edits + path["edits"], (way, segment["place"], path["start"], path["edits"])
                if path["state"] not in after or found[:2] < after[path["state"]][:2]:
                    after[path["state"]] = found
        best = after
    cost, audit, way = min((best[s] for s in (NOTHING, ASSISTANT) if s in best), key=lambda found: found[:2])
    chosen = []
    while way:
        way, place, start, edits = way
        chosen.append({"place": place, "start": start, "edits": edits})
    result = {name: sum(s[name] for s in segments) for name in _COUNTS}
    for one, other in zip(segments, segments[1:]):
        result["illegal"] += one["last_role"] + other["first_role"] not in _LEGAL
        result["distinct_turns"] -= one["last_turn"] is not None and one["last_turn"] == other["first_turn"]
    turns = [t for s in segments for t in (s["first_turn"], s["last_turn"]) if t is not None]
    result["gaps"] = max(turns) - min(turns) + 1 - result["distinct_turns"] if turns else 0
    return result | {"cost": cost, "audit": audit, "chosen": chosen}


@dataclass(frozen=True)
class Repair:
    """``report`` has a row per conversation; ``turns`` the repaired turns, in order of ``place`` and within each array."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Make each conversation an optional system turn and pairs of user and assistant turns, as cheaply as possible.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. The
    turns of a conversation are taken by turn, nulls first, equal ones by role
    and text. A turn is blank if it has nothing but white space, a duplicate if
    role and text occurred before, and truncated if it does not end in . ! or ?.
    Blank turns and duplicates must go (3 each); other turns may. A new role or
    an inserted empty turn costs 2, a truncated turn that stays 1. Null roles
    and texts count as empty, a null conv_id is a conversation like any other,
    and an empty table gives empty results.

    ``report`` has conv_id, gaps (missing turn numbers), the turns that are
    blank, duplicate and truncated, illegal (neighbours that may not follow
    each other), cost and audit, one letter an edit: K keep, R new role, D
    delete, I insert. ``turns`` has conv_id, place and turns, an array of role
    and text.
    """
    segments = stored(_segments(_judged(turns)), "conversation-segments")
    light = [c for c in segments.columns if c not in ("conv_id", "turns")]
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = pa.list_(pa.struct([("place", pa.int64()), ("start", pa.int32()), ("edits", pa.string())]))
        for batch in batches:
            found = [_cheapest_way(parts) for parts in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([f[name] for f in found], pa.int64()) for name in names],
                 pa.array([f["audit"] for f in found], pa.string()), pa.array([f["chosen"] for f in found], chosen)],
                ["conv_id", *names, "audit", "chosen"])

    key = segments.schema["conv_id"].dataType.simpleString()
    ways = stored(segments.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*light))).alias("parts")).mapInArrow(
        join, f"conv_id {key}, {', '.join(f'{name} long' for name in names)}, audit string, "
              "chosen array<struct<place: long, start: int, edits: string>>"), "conversation-repairs")

    def edit(turns: pa.Array, edits: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.array([apply_edits(*row) for row in zip(turns.to_pylist(), edits.to_pylist(), starts.to_pylist())], _TURNS)

    edited = F.arrow_udf(edit, "array<struct<role: string, text: string>>")
    chosen = ways.select(F.inline("chosen"))
    repaired = segments.select("conv_id", "place", "turns").join(chosen, "place").select(
        "conv_id", "place", edited("turns", "edits", "start").alias("turns"))
    return Repair(ways.drop("chosen"), repaired)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation's lines ``role:text``, from the ``turns`` of a repair.

    A digest needs its bytes one after the other, so a conversation is read by
    one task, but never held there.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind = None, None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1)):
                if state is None or conv_id != current:
                    if state is not None:
                        yield done()
                    current, state, joint = conv_id, hashlib.sha256(), b""
                for turn in turns.as_py():
                    state.update(joint + f"{turn['role']}:{turn['text']}".encode())
                    joint = b"\n"
        if state is not None:
            yield done()

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "turns").mapInArrow(
        digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
