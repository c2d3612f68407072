"""Groups of similar texts, from keys under which candidates meet.

An operator gives each text some keys and a short signature that bounds or
estimates the similarity of two texts. Here the candidates under each key are
compared and every link is confirmed on the full shingle sets:

1. Under each key all texts are compared with one centre, first with the text
   that has most company over all its keys. It is mostly the original of the
   others, so a large group of near copies falls together at once, at the cost
   of one comparison a text. Further turns take other centres.
2. Texts under one key that still belong to different groups are compared in
   tiles, one band of set sizes at a time. A pair is put out once, under the
   smallest key it shares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.joins import broadcast_if_small
from churnscope.llm.common import mix64, stored, text_blocks, word_hashes, word_spans
from churnscope.llm.components import connected_components

STAR_TURNS = 4
BITMAP_LONGS = 16
# Sizes of sets with a similarity of 0.8 or more differ by a factor of 1.25 at
# most, so with slightly wider bands a partner lies in the same band or the next.
BAND_RATIO = 1.3

_ORDER = np.uint64(0xD1342543DE82EF95)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z folded to lower case.

    A text with fewer words than ``width`` has one shingle, its whole word
    sequence; one without words has none.
    """
    for _, data, offsets in text_blocks(texts):
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(data, starts, ends, fold_case=True)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs = runs * _ORDER + words[k: len(runs) + k]
        runs = mix64(runs)
        for lo, hi in zip(first[:-1], first[1:]):
            if hi - lo >= width:
                yield np.unique(runs[lo: hi - width + 1])
            elif hi > lo:
                whole = np.uint64(hi - lo)
                for word in words[lo:hi]:
                    whole = mix64(np.array([whole]) * _ORDER + word)[0]
                yield np.array([whole], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """A signature of ``BITMAP_LONGS`` longs: whether each of its bits was hit by an odd number of shingles."""
    bits = np.bincount((mix64(shingles + _ORDER) >> np.uint64(54)).astype(np.int64), minlength=64 * BITMAP_LONGS)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def may_overlap(percent: int, first: int = 0) -> Column:
    """Whether sizes and parity bitmaps (from column s<first>) of the rows x and y leave room for the wanted similarity.

    Bits that differ between two parity bitmaps are elements in one set only,
    so they bound the overlap from above.
    """
    differing = reduce(lambda a, b: a + b, [
        F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(first, first + BITMAP_LONGS)])
    total = F.col("x.size") + F.col("y.size")
    return ((100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
            & (differing * (100 + percent) <= total * (100 - percent)))


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs (a, b) of text ids whose sets really are similar enough."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    texts = (docs.select(F.xxhash64("text").alias("node"), "text")
             .join(broadcast_if_small(wanted), "node", "left_semi").dropDuplicates(["node"]))

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width)):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(intersect, "a long, b long"))


def group_similar(docs: DataFrame, sketches: DataFrame, longs: int, may_link: Callable[[int], Column], percent: int,
                  width: int) -> DataFrame:
    """One row per document: doc_id, node (its text's id), size of its set, root (shared by a group).

    ``sketches`` has doc_id, node, size, keys (array of long) and signature
    (array of ``longs`` longs) for every row of ``docs``. ``may_link(percent)``
    is a condition on the rows x and y of two texts (columns size, s0, s1, ...)
    that must hold for all pairs to be linked. ``percent`` is 80 or more.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(sketches, "text-sketches")
    nodes = sketches.where("size > 0").dropDuplicates(["node"])
    postings = nodes.select("node", F.explode(F.array_distinct("keys")).alias("key"))
    tiles = postings.groupBy("key").agg(F.count("*").alias("docs")).where("docs > 1")
    company = F.sum("docs").over(Window.partitionBy("node"))
    shared = stored(postings.join(tiles, "key").select("key", "node", company.alias("company")), "shared-keys")
    signed = stored(
        nodes.join(shared.select("node").distinct(), "node", "left_semi")
        .select("node", "size", "keys", F.floor(F.log("size") / F.log(F.lit(BAND_RATIO))).cast("int").alias("band"),
                *[F.col("signature")[i].alias(f"s{i}") for i in range(longs)]), "signatures")

    # Tie each text to the centre it shares most keys with, in turns with other centres.
    placed, links = shared.withColumn("root", F.col("node")), None
    for turn in range(STAR_TURNS):
        draw = F.struct("company", "node") if turn == 0 else F.struct(F.xxhash64("node", F.lit(turn)), "node")
        centres = placed.groupBy("key").agg(
            F.min("root").alias("low"), F.max("root").alias("high"), F.max_by("node", draw).alias("centre"),
            F.max_by("root", draw).alias("centre_root")).where("low < high")
        stars = placed.join(centres, "key").where("root <> centre_root").groupBy("node", "centre").agg(
            F.count("*").alias("shared"))
        hopeful = (stars.join(signed.alias("x"), "node").select("centre", "shared", "x.*").alias("x")
                   .join(signed.alias("y"), F.col("x.centre") == F.col("y.node")).where(may_link(percent))
                   .groupBy(F.col("x.node").alias("a")).agg(F.max_by("centre", F.struct("shared", "centre")).alias("b")))
        found = stored(_confirmed(stored(hopeful, "star-pairs"), docs, percent, width), "star-links")
        links = found if links is None else links.union(found)
        placed = stored(shared.join(connected_components(links), "node", "left")
                        .select("key", "node", "company", F.coalesce("root", "node").alias("root")), "placed-keys")
        if found.isEmpty():
            break

    # Compare what is still apart, tile by tile.
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    members = stored(placed.join(mixed, "key", "left_semi").join(signed, "node"), "mixed-tiles")
    smaller = members.withColumn("tile", F.explode(F.array(F.col("band"), F.col("band") + 1)))
    larger = members.withColumn("tile", F.col("band"))
    apart = (smaller.alias("x").join(
        larger.alias("y"),
        (F.col("x.key") == F.col("y.key")) & (F.col("x.tile") == F.col("y.tile"))
        & (F.struct("x.size", "x.node") < F.struct("y.size", "y.node"))
        & (F.col("x.root") != F.col("y.root")) & may_link(percent)
        & (F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    more = stored(_confirmed(stored(apart, "tile-pairs"), docs, percent, width), "tile-links")

    return (sketches.select("doc_id", "node", "size")
            .join(connected_components(links.union(more)), "node", "left")
            .withColumn("root", F.coalesce("root", "node")))


def smallest_ids(grouped: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id of the group) from ``group_similar``.

    A text without words has no shingles and links with nothing; its
    component_id is its doc_id. Rows with a null doc_id take part, and name a
    component only if all its ids are null.
    """
    smallest = grouped.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
