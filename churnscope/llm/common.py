"""Shared pieces: stored intermediate tables, and numpy views of text columns."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnscope.session import checkpoint_root

# Text is worked on in blocks of about this many bytes, so a task's memory
# does not depend on how many rows an Arrow batch holds. A longer text is a
# block of its own. The arrays made of a block take many times its size.
BLOCK_BYTES = 1 << 19
KEPT_POWERS = BLOCK_BYTES + 1


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the folder that driver and executors share."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, row offsets) for runs of rows; null counts as empty."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end
    release_memory()


def release_memory() -> None:
    """Give memory that is free back to the system: workers live on between tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that equal values stay equal and all bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least n of them."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(n, base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= KEPT_POWERS:
            _powers[base] = table
    return table


class SpanHasher:
    """64-bit hashes of any byte spans of one block, each in constant time.

    A polynomial hash over prefix sums, modulo 2^64. Long regular spans can
    share a hash, so it serves to find candidates, not to prove them equal.
    """

    def __init__(self, data: np.ndarray):
        self._up = _power_table(_BASE, len(data) + 1)
        down = _power_table(pow(_BASE, -1, 1 << 64), len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * down[: len(data)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._up[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of each span of this length, by its start."""
        n = len(self._sums) - length
        return mix64((self._sums[length:] - self._sums[:n]) * self._up[:n]) if n > 0 else np.zeros(0, np.uint64)


_CHUNK_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_FOLDED_BYTES = np.arange(256, dtype=np.uint8)
_FOLDED_BYTES[65:91] += 32


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of byte spans; with ``fold_case`` the letters A-Z hash like a-z.

    Every eight bytes are mixed with their place before they are summed, so
    spans of up to eight bytes never collide with others of their length, and
    long regular ones no more often than any.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate((_FOLDED_BYTES[data] if fold_case else data, np.zeros(8, np.uint8)))
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    sizes = ends - starts
    chunks = np.maximum(1, (sizes + 7) >> 3)
    first = np.cumsum(chunks) - chunks
    place = 8 * (np.arange(chunks.sum()) - np.repeat(first, chunks))
    values = eights[np.repeat(starts, chunks) + place] & _CHUNK_MASKS[np.minimum(np.repeat(sizes, chunks) - place, 8)]
    mixed = mix64(mix64(values + np.uint64(1)) + place.astype(np.uint64) * np.uint64(_BASE))
    return mix64(np.add.reduceat(mixed, first) + sizes.astype(np.uint64))


# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each row) of the words in a block; words never cross rows."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)
