"""Remove long passages that occur more than once anywhere in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
somewhere else. Every such string is a suffix start to be sorted, and equal
strings must be sorted in the same bucket:

1. The smallest hash among the short grams inside a string is its bucket (its
   *anchor*). Neighbouring strings mostly share it, so a document becomes a
   short list of slices, one per stretch of starts with one anchor.
2. Buckets with a single slice are done. Slices that are equal byte for byte
   repeat as a whole, and one of them stands for all.
3. The remaining slices, those where repeated passages begin and end, are cut
   from the texts and their bucket's suffixes sorted, a block of whole buckets
   at a time. Ties are settled by ranks of a difference cover, so a long
   repeat costs no more than a short one.
4. Documents lose the spans found.

Memory follows one block of slices, not the corpus. A bucket holds each
distinct surrounding of its anchor once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.common import SpanHasher, stored, text_blocks, word_hashes
from churnscope.llm.suffix_array import repeated_starts

REPEAT_BYTES = 200
GRAM_BYTES = 32
SORT_BYTES = 1 << 19
CUT_ROWS = 256


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    n, span, best = len(values) - width + 1, 1, values
    while span * 2 <= width:
        best = pick(best[:-span], best[span:])
        span *= 2
    return pick(best[:n], best[width - span: width - span + n])


def _slices(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Slices of a block: first start, number of starts, anchor, hash of the bytes, whether the anchor recurs inside."""
    width = length - GRAM_BYTES + 1
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    hasher = SpanHasher(data)
    grams = hasher.every(GRAM_BYTES)
    anchors = _sliding(np.minimum, grams, width)
    crossing = np.zeros(len(data) + 1, np.int32)
    np.add.at(crossing, np.maximum(offsets[:-1], offsets[1:] - length + 1), 1)
    np.add.at(crossing, offsets[1:], -1)
    valid = np.cumsum(crossing)[: len(anchors)] == 0
    starts = np.flatnonzero(valid)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    new = np.concatenate(([True], (np.diff(starts) > 1) | (anchors[starts[1:]] != anchors[starts[:-1]])))
    first = starts[new]
    last = np.concatenate((starts[:-1][new[1:]], starts[-1:]))
    anchor = anchors[first]

    # Where the anchor's gram occurs twice in one slice, the slice may repeat itself.
    around = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(grams == _sliding(np.maximum, np.concatenate(
        (around, np.where(valid, anchors, np.uint64(0)), around)), width))
    values, names = np.unique(grams[chosen], return_inverse=True)
    places = np.sort(names * len(data) + chosen)
    name = np.searchsorted(values, anchor) * len(data)
    count = np.searchsorted(places, name + last + width) - np.searchsorted(places, name + first)
    return first, last - first + 1, anchor, word_hashes(data, first, last + length), count > 1


def _sliced(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in text_blocks(batch.column(1)):
                first, starts, anchor, body, loops = _slices(data, offsets, length)
                at = np.searchsorted(offsets, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + at]), pa.array((first - offsets[at]).astype(np.int32)),
                     pa.array(starts.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(body.view(np.int64)),
                     pa.array(loops.astype(bool))], ["text_id", "first", "starts", "anchor", "body", "loops"])

    return docs.select("text_id", "text").mapInArrow(
        cut, "text_id long, first int, starts int, anchor long, body long, loops boolean")


def _fragments(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of the slices asked for in ``wanted``, each with its anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_id, text, wanted in zip(*batch.columns):
                data = text.as_py().encode()
                anchors, firsts, starts = (wanted.values.field(k) for k in ("anchor", "first", "starts"))
                pieces = [data[a: a + n + length - 1] for a, n in zip(firsts.to_pylist(), starts.to_pylist())]
                yield pa.RecordBatch.from_arrays([anchors, pa.repeat(text_id, len(pieces)), firsts, pa.array(pieces)],
                                                 ["anchor", "text_id", "first", "bytes"])

    return texts.select("text_id", "text", "wanted").mapInArrow(
        cut, "anchor long, text_id long, first int, bytes binary")


def _sorted_spans(fragments: DataFrame, length: int) -> DataFrame:
    """Sort the suffixes of each bucket and return the spans of repeated strings, as start * 2^32 + end."""

    def spans(block: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(b for _, _, b in block), np.uint8)
        sizes = np.array([len(b) for _, _, b in block])
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        inside = np.ones(len(data), bool)
        for k in range(1, length):
            inside[offsets[1:] - k] = False
        starts = repeated_starts(data, np.flatnonzero(inside), length)
        at = np.searchsorted(offsets, starts, "right") - 1
        new = np.concatenate(([True], (np.diff(starts) > 1) | (np.diff(at) > 0)))[: len(starts)]
        end = np.concatenate((new[1:], [True]))[: len(starts)]
        ids, firsts = (np.array([b[i] for b in block], np.int64) for i in (0, 1))
        lo = (firsts - offsets[:-1])[at[new]] + starts[new]
        hi = (firsts - offsets[:-1])[at[end]] + starts[end] + length
        return pa.RecordBatch.from_arrays([pa.array(ids[at[new]]), pa.array((lo << 32) + hi)], ["text_id", "span"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        block, size = [], 0
        for _, bucket in groupby(rows, lambda row: row[0]):
            distinct = {row[1:3]: row[3] for row in bucket}  # copies of a text bring the same slice
            block += [(*at, data) for at, data in distinct.items()]
            size += sum(map(len, distinct.values()))
            if size >= SORT_BYTES:
                yield spans(block)
                block, size = [], 0
        if block:
            yield spans(block)

    return (fragments.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "text_id long, span long"))


def repeated_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Spans of repeated strings per distinct text of ``docs`` (text_id, text): text_id, spans.

    A span is start * 2^32 + end in bytes; spans of a text may overlap.
    """
    by_body = "partition by anchor, body"
    slices = _sliced(docs, length).repartition("anchor").selectExpr(
        "*", f"count(*) over ({by_body}) > 1 as whole",
        f"min(struct(text_id, first)) over ({by_body}) = struct(text_id, first) as chosen").selectExpr(
        "*", "loops or min(body) over (partition by anchor) < max(body) over (partition by anchor) as mixed")
    shared = stored(slices.where("whole or (mixed and chosen)").select(
        "text_id", "first", "starts", "anchor", "whole", (F.col("mixed") & F.col("chosen")).alias("sort")),
        "repeated-slices")
    wanted = shared.where("sort").groupBy("text_id").agg(
        F.collect_set(F.struct("first", "starts", "anchor")).alias("wanted"))
    found = _sorted_spans(_fragments(docs.join(wanted, "text_id"), length), length)
    whole = shared.where("whole").select(
        "text_id", F.expr(f"shiftleft(cast(first as bigint), 32) + first + starts + {length - 1}").alias("span"))
    return whole.union(found).groupBy("text_id").agg(F.sort_array(F.collect_set("span")).alias("spans"))


def _runs(data: bytes, spans: pa.ListScalar) -> tuple[bytes, list[tuple[int, int]]]:
    """The bytes outside the spans, and the spans merged into maximal runs."""
    if not spans.is_valid:
        return data, []
    packed = spans.values.to_numpy()
    starts, ends = packed >> 32, np.maximum.accumulate(packed & 0xFFFFFFFF)
    new = np.concatenate(([True], starts[1:] > ends[:-1]))
    runs = list(zip(starts[new].tolist(), ends[np.concatenate((new[1:], [True]))].tolist()))
    edges = [0, *(edge for run in runs for edge in run), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), runs


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed = [], []
    for text, packed in zip(texts, spans):
        data, runs = _runs((text.as_py() or "").encode(), packed)
        kept.append(data)
        removed.append([{"start": a, "end": b} for a, b in runs])
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
        ["kept", "removed"])


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere in the corpus.

    Texts are UTF-8 bytes, null counting as empty; matches never cross
    documents, overlapping matches count, and all occurrences go. Returns the
    rows of ``docs`` with their columns and two more, which replace columns of
    the same names: ``kept`` (the remaining bytes joined; cuts may fall inside
    a character) and ``removed`` (maximal cut runs as byte positions). An
    empty table, empty texts and texts shorter than ``length`` are fine and
    keep everything.
    """
    columns = [c for c in docs.columns if c not in ("kept", "removed")]
    rows = docs.select(*columns).select(
        F.struct(*[F.col(c) for c in columns if c != "text"], F.isnull("text").alias("no text")).alias("doc"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    spans = repeated_spans(rows.select("text_id", "text"), length)
    without = F.arrow_udf(_without, "struct<kept: binary, removed: array<struct<start: long, end: long>>>")
    cut = rows.join(spans, "text_id", "left").select("doc", "text", without("text", "spans").alias("cut"))
    text = F.when(~F.col("doc.no text"), F.col("text"))
    return cut.select(*[(text if c == "text" else F.col("doc").getField(c)).alias(c) for c in columns],
                      "cut.kept", "cut.removed")


def drop_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from ``text``.

    Characters that a cut split are dropped whole. Documents of which nothing
    but white space is left are dropped too; those that had nothing to cut stay
    as they are.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), CUT_ROWS):
                part = batch.slice(at, CUT_ROWS)
                left = [_runs(text.as_py().encode(), spans)[0].decode(errors="ignore") if spans.is_valid else text.as_py()
                        for text, spans in zip(part.column(1), part.column(2))]
                keep = [not spans.is_valid or bool(text.strip()) for text, spans in zip(left, part.column(2))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(left, pa.string())], ["doc", "text"]).filter(
                    pa.array(keep, pa.bool_()))

    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"], F.lit(0).alias("no column")).alias("doc"), "text",
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id"))
    texts = rows.where("text is not null").select("text_id", "text")
    spans = stored(repeated_spans(texts, length), "repeated-spans")
    left = rows.join(spans, "text_id", "left").select("doc", "text", "spans").mapInArrow(
        cut, rows.select("doc", "text").schema)
    return left.select(*["text" if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
