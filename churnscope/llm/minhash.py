"""Near-duplicate documents by b-bit MinHash.

A document's set of word shingles is reduced to its minimum under each of 128
hash functions. Four minima make a band, and documents that agree in a band are
candidates. Of each minimum only the two lowest bits are kept, packed into four
64-bit words, so that one exclusive-or and a bit count tell in how many
functions two documents differ. Different minima agree in two bits by chance a
quarter of the time; corrected for that, the count estimates the similarity.
Candidates whose estimate leaves the wanted similarity possible must also pass a
bound on their overlap, which thins out large groups of loosely similar texts.
What remains is settled on the full shingle sets.

Two sets with a similarity of 0.85 or more miss all 32 bands with a chance
below 1e-10, and fall short of the estimate's bound with about the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.common import mix64
from churnscope.llm.linking import BITMAP_LONGS, group_similar, may_overlap, parity_bitmap, shingle_sets, smallest_ids

SHINGLE_WORDS = 3
BANDS, BAND_MINIMA = 32, 4
MINIMA = BANDS * BAND_MINIMA
BITS = 2
SIGNATURE_LONGS = MINIMA * BITS // 64
# How far below the expected count of agreeing functions a similar pair may fall, in standard deviations.
DEVIATIONS = 6.5
PART_SHINGLES = 8192

_FACTORS = (np.random.default_rng(12).integers(0, 1 << 31, MINIMA, np.uint32) << np.uint32(1)) | np.uint32(1)
_BAND_NUMBERS = mix64(np.arange(1, BANDS + 1, dtype=np.uint64))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set of shingle hashes under each hash function."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    parts = [(short[at: at + PART_SHINGLES] * _FACTORS).min(axis=0) for at in range(0, len(short), PART_SHINGLES)]
    return np.min(parts, axis=0)


def signature(smallest: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima, packed into ``SIGNATURE_LONGS`` 64-bit words."""
    shifts = np.arange(0, 64, BITS, dtype=np.uint64)
    low = (mix64(smallest.astype(np.uint64)) & np.uint64((1 << BITS) - 1)).reshape(SIGNATURE_LONGS, -1)
    return np.bitwise_or.reduce(low << shifts, axis=1)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for shingles in shingle_sets(batch.column(2), width):
                sizes.append(len(shingles))
                if len(shingles):
                    smallest = minima(shingles)
                    bands = _BAND_NUMBERS.copy()
                    for column in smallest.reshape(BANDS, BAND_MINIMA).T:
                        bands = mix64(bands + column)
                    keys.append(bands.view(np.int64))
                    signatures.append(np.append(signature(smallest).view(np.int64), parity_bitmap(shingles)))
                else:
                    keys.append([]), signatures.append([])
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(keys, longs),
                 pa.array(signatures, longs)], ["doc_id", "node", "size", "keys", "signature"])

    return docs.select("doc_id", F.xxhash64("text").alias("node"), "text").mapInArrow(
        sketch, "doc_id long, node long, size long, keys array<long>, signature array<long>")


def most_differing(percent: int) -> int:
    """In how many functions the low bits of two sets of this similarity may differ."""
    chance = 1 / (1 << BITS)
    agree = chance + (1 - chance) * percent / 100
    return int(MINIMA * (1 - agree) + DEVIATIONS * (MINIMA * agree * (1 - agree)) ** 0.5)


def _may_link(percent: int) -> Column:
    """Whether the estimated similarity and the overlap bound of the rows x and y leave room for the wanted similarity."""
    lowest = F.lit(0x5555555555555555)
    differing = []
    for i in range(SIGNATURE_LONGS):
        bits = F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))
        differing.append(F.bit_count(bits.bitwiseOR(F.shiftright(bits, 1)).bitwiseAND(lowest)))
    return (reduce(lambda a, b: a + b, differing) <= most_differing(percent)) & may_overlap(percent, SIGNATURE_LONGS)


def minhash_duplicates(docs: DataFrame, percent: int = 85, width: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` (85 or more) per cent.

    Returns one row per row of ``docs`` (doc_id, text; other columns are
    ignored): doc_id, n_shingles (distinct shingles), component_id (the
    smallest doc_id reachable over links, itself included) and kept, true for
    the one document of each group that names it. Repeated rows are all kept or
    all dropped. Equal texts are one node, so copies cost nothing beyond their
    row. A null, empty or blank text has no shingles, links with nothing and is
    kept. Rows with a null doc_id take part; they are kept only where all ids
    of their group are null. An empty table gives an empty result.
    """
    grouped = group_similar(docs, _sketches(docs, width), SIGNATURE_LONGS + BITMAP_LONGS, _may_link, percent, width)
    return smallest_ids(grouped).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
