"""Near-duplicate documents: an exact Jaccard join over word shingles.

Documents are compared through their sets of five-word shingles, held as
64-bit hashes. Candidates meet in tiles: one size band under one shared key
shingle. Inside a tile a hashed bitmap signature bounds the overlap of two
sets from above, and only pairs that the bound lets through are settled by
intersecting their sorted shingle arrays.

Keys are the smallest hashes of a set. Two sets with a similarity of 0.8 or
more fail to share one of 24 keys with a chance below 1e-11, about that of a
hash collision. Shingles of boilerplate that very many documents repeat are
left out of the keys of documents that mostly say something else, so common
lines do not pull unrelated documents into one tile; documents that consist
largely of boilerplate meet under keys of their own. The frequency table only
steers how candidates are found, never what counts as similar.

Groups of thousands of near copies are first tied to a few centres, see
``linking``. After that only pairs from different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.linking import BITMAP_LONGS, group_similar, may_overlap, parity_bitmap, shingle_sets, smallest_ids

SHINGLE_WORDS = 5
KEYS = 24
# A shingle is frequent when one task's stretch of this many shingles has it
# in this many documents; at most this many of the most frequent are used.
STRETCH_SHINGLES = 4_000_000
STRETCH_REPEATS = 8
MAX_FREQUENT = 100_000
# A set with a share of frequent shingles up to the first bound gets keys from
# its other shingles, one with a share from the second bound on gets keys from
# all. Any two similar sets fall together under at least one of the rules.
MOSTLY_OWN, PARTLY_COMMON = 0.41, 0.2

_COMMON_KEYS = np.uint64(0x5555555555555555)


def frequent_shingles(docs: DataFrame, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of shingles that a large share of the documents contain, sorted; at most ``MAX_FREQUENT``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def repeated() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= STRETCH_REPEATS
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])],
                                              ["shingle", "docs"])

        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                held.append(shingles)
                size += len(shingles)
                if size >= STRETCH_SHINGLES:
                    yield repeated()
                    held, size = [], 0
        if held:
            yield repeated()

    counted = docs.select("text").mapInArrow(count, "shingle long, docs long").groupBy("shingle").agg(
        F.sum("docs").alias("docs"))
    top = counted.orderBy(F.desc("docs"), "shingle").limit(MAX_FREQUENT).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def _sketches(docs: DataFrame, frequent: np.ndarray, width: int) -> DataFrame:
    """One row per document: its text's id, set size, keys and bitmap signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for shingles in shingle_sets(batch.column(2), width):
                own = shingles
                if len(frequent) and len(shingles):
                    spot = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                    own = shingles[frequent[spot] != shingles]
                common = 1 - len(own) / max(1, len(shingles))
                found = [own[:KEYS]] if common <= MOSTLY_OWN else []
                if common >= PARTLY_COMMON:
                    found.append(shingles[:KEYS] ^ _COMMON_KEYS)
                keys.append(np.concatenate(found).view(np.int64))
                signatures.append(parity_bitmap(shingles))
                sizes.append(len(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(signatures, pa.list_(pa.int64()))],
                ["doc_id", "node", "size", "keys", "signature"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("node"), "text")
    return rows.mapInArrow(sketch, "doc_id long, node long, size long, keys array<long>, signature array<long>")


def _grouped(docs: DataFrame, percent: int, width: int) -> DataFrame:
    sketches = _sketches(docs, frequent_shingles(docs, width), width)
    return group_similar(docs, sketches, BITMAP_LONGS, may_overlap, percent, width)


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` per cent or more.

    Returns one row per row of ``docs`` (doc_id, text; other columns are
    ignored): doc_id, n_shingles (distinct shingles) and component_id, the
    smallest doc_id reachable over links, itself included. Equal texts are one
    node, so copies cost nothing beyond their row. A null, empty or blank text
    has no shingles and links with nothing; its component_id is its doc_id.
    Rows with a null doc_id take part, and name a component only if all its
    ids are null. An empty table gives an empty result.
    """
    return smallest_ids(_grouped(docs, percent, width))


def keep_one_of_each(docs: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and more) without near duplicates.

    Of each group the row with the smallest doc_id stays, of equal rows one;
    rows with a null doc_id stay only where a group has no other. Texts
    without words are groups of their own and all stay.
    """
    groups = _grouped(docs, percent, width)
    kept = groups.where("size > 0").groupBy("root").agg(F.min(F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "node")).alias("kept")).select("kept.doc_id", "kept.node", "root")
    rows = docs.select(F.struct("*").alias("doc")).withColumn("node", F.xxhash64("doc.text"))
    wordless = ~F.coalesce(F.col("doc.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    same = (F.col("r.node") == F.col("k.node")) & F.col("r.doc.doc_id").eqNullSafe(F.col("k.doc_id"))
    return (rows.alias("r").join(kept.alias("k"), same).dropDuplicates(["root"]).select("r.doc.*")
            .union(rows.where(wordless).select("doc.*")))
