"""Pack documents into training sequences, similar documents next to each other.

Each document's hashed word counts are projected to a few dimensions, and its
place on a Hilbert curve through them is its sort key: documents close on the
curve use similar words. A range sort by the key spreads the curve over the
cluster; each task lays its stretch end to end and cuts it into sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.common import text_blocks, word_hashes, word_spans
from churnscope.llm.tokens import encoder

SEQUENCE_TOKENS = 4096
DIMENSIONS, BITS = 4, 8
BUCKETS = 256


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along a Hilbert curve of integer points (rows), each coordinate below 2^bits."""
    x = points.astype(np.int64).copy()
    dimensions = x.shape[1]
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the rotations and reflections of each level, coarsest first
        low = bit - 1
        for i in range(dimensions):
            high = (x[:, i] & bit) != 0
            swap = np.where(high, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(high, low, swap)
            x[:, i] ^= swap
        bit >>= 1
    for i in range(1, dimensions):
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), np.int64)
    bit = 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[:, -1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn[:, None]
    index = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(dimensions):
            index = (index << 1) | ((x[:, i] >> level) & 1)
    return index


def _curve_keys(texts: pa.Array) -> pa.Array:
    directions = np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS))
    keys = []
    for _, data, offsets in text_blocks(texts):
        starts, ends, first = word_spans(data, offsets)
        buckets = (word_hashes(data, starts, ends, fold_case=True) % np.uint64(BUCKETS)).astype(np.int64)
        rows = len(offsets) - 1
        row = np.repeat(np.arange(rows), np.diff(first))
        counts = np.sqrt(np.bincount(row * BUCKETS + buckets, minlength=rows * BUCKETS).reshape(rows, BUCKETS))
        counts -= counts.mean(axis=1, keepdims=True)
        counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
        points = (1 / (1 + np.exp(-1.7 * (counts @ directions))) * (1 << BITS)).astype(np.int64)
        keys.append(hilbert_index(np.minimum(points, (1 << BITS) - 1)))
    return pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))


class _Stretch:
    """Lays documents end to end and hands out pieces of finished sequences."""

    def __init__(self, size: int, part: int):
        self.size, self.next = size, part << 33
        self._ids, self._docs = np.zeros(0, np.uint32), None

    def add(self, ids: np.ndarray, docs: pa.Table) -> pa.Table:
        self._ids = np.concatenate((self._ids, ids))
        self._docs = pa.concat_tables([self._docs, docs]) if self._docs else docs
        return self._cut(np.arange(0, len(self._ids) + 1, self.size))

    def finish(self) -> pa.Table:
        """The rest, in sequences whose sizes are powers of two and so need no padding."""
        left = len(self._ids)
        return self._cut(np.cumsum([0] + [1 << k for k in range(left.bit_length() - 1, -1, -1) if left >> k & 1]))

    def _cut(self, sequences: np.ndarray) -> pa.Table:
        """Cut off the sequences between the given edges; what follows is kept."""
        held = self._docs.column("held").to_numpy()
        edges = np.concatenate(([0], np.cumsum(held)))
        cuts = np.unique(np.concatenate((edges, sequences)))
        cuts = cuts[cuts <= sequences[-1]]
        at, length = cuts[:-1], np.diff(cuts)
        doc = np.searchsorted(edges, at, "right") - 1
        sequence = np.searchsorted(sequences, at, "right") - 1
        start = self._docs.column("start").to_numpy()
        data = self._ids[: sequences[-1]].astype("<u4").tobytes()
        pieces = pa.table({
            "doc_id": self._docs.column("doc_id").take(pa.array(doc)), "start": start[doc] + at - edges[doc],
            "length": length, "ids": pa.array([data[4 * a: 4 * (a + n)] for a, n in zip(at.tolist(), length.tolist())],
                                              pa.binary()),
            "doc_tokens": self._docs.column("doc_tokens").to_numpy()[doc], "sequence_id": self.next + sequence,
            "offset": at - sequences[sequence]})
        self.next += len(sequences) - 1
        first = int(np.searchsorted(edges, sequences[-1], "right")) - 1
        rest = self._docs.slice(first)
        if len(rest):
            gone = np.zeros(len(rest), np.int64)
            gone[0] = sequences[-1] - edges[first]
            rest = rest.set_column(1, "start", pa.array(start[first:] + gone)).set_column(
                2, "held", pa.array(held[first:] - gone))
        self._ids, self._docs = self._ids[sequences[-1]:], rest.combine_chunks()
        return pieces


def pack_sequences(docs: DataFrame, vocabulary: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and pack them into sequences of at most ``size`` ids.

    Each document ends with ``end_id``; a null text counts as empty. Every id
    lies in exactly one piece. Sequences are full, but for a few at the end of
    each task whose lengths are powers of two, so nothing is padded. Returns
    one row per piece: doc_id, start (ids of the document before it), length,
    ids (unsigned 32-bit little-endian), doc_tokens, sequence_id, offset.
    Repeated documents are packed as often as they occur; many copies of one
    text spread over several tasks only if their doc_ids differ.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, stretch = encoder(vocabulary), _Stretch(size, TaskContext.get().partitionId())
        filled = False
        for batch in batches:
            for row, ids, offsets in words.encode(batch.column(1)):
                tokens = np.diff(offsets) + 1
                block = pa.table({"doc_id": batch.column(0).slice(row, len(tokens)),
                                  "start": np.zeros(len(tokens), np.int64), "held": tokens, "doc_tokens": tokens})
                yield from stretch.add(np.insert(ids, offsets[1:], end_id), block).to_batches()
                filled = True
        if filled:
            yield from stretch.finish().to_batches()

    keyed = docs.select("doc_id", "text", F.arrow_udf(_curve_keys, "long")("text").alias("place"))
    order = ["place", F.xxhash64("text"), F.xxhash64("doc_id")]
    return (keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))
