"""Mining of phrases that recur as a unit, by dynamic itemset counting.

The texts are dealt into shards that are scanned one after the other, round and
round. Single words are counted from the first scan on. As soon as both shorter
phrases inside a longer one have been seen often enough so far, the longer one
is counted too, from the next shard on. Phrases of all lengths are thus counted
side by side, and none whose parts are rare.

A phrase's count is dropped as soon as it falls behind the pace that leads to the
wanted number after one scan of each shard, and starts again with the next shard.
No frequent phrase is lost: going round the shards, there is always one from which
its count never falls behind. So the many rare phrases are held for one scan each,
not until all texts have been read.

Which scan first found a phrase often enough is kept in a table of fixed size that goes to
all tasks, one byte for each range of phrase hashes. Phrases that share a byte
with an earlier one are started earlier than needed, which changes no count:
a finished count covers each shard exactly once. The counts themselves stay
distributed.

Phrases are told apart by 64-bit hashes of their words and language. The
frequent ones get their text at the end from a part of the documents, and only
those that do not occur there from all the others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.joins import broadcast_if_small
from churnscope.llm.common import mix64, scratch_path, stored, text_blocks, word_hashes
from churnscope.sources.storage import delete, release_shuffles

MAX_WORDS = 4
MIN_COUNT = 30
SHARDS = 4
SLOT_BITS = 22
NEVER = 255
# In place of a first scan, for counts that may only be added to one that is still going.
GOING = 1 << 30
# A task adds up its counts whenever it holds this many phrases.
HELD_PHRASES = 8_000_000
# One document in so many is searched first for the text of frequent phrases.
NAMING_SHARE = 8
NAME_BITS = 26
COVER_PERCENT = 80
TOP = 2000

_ORDER = np.uint64(0xD1342543DE82EF95)
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
# Space and tab part words; . , ; : ! ? and line ends part the pieces that a phrase lies in.
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_PART = _BREAK.copy()
_PART[[9, 32]] = True


@dataclass(frozen=True)
class _Block:
    """The words of a run of texts."""

    data: np.ndarray  # bytes, A-Z in lower case
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # of each word
    codes: np.ndarray  # 64-bit codes of word and language, with a 0 wherever a piece ends
    spots: np.ndarray  # where each word's code stands


def _blocks(langs: pa.Array, texts: pa.Array) -> Iterator[_Block]:
    seeds = langs.dictionary_encode()
    names = [name.encode() for name in seeds.dictionary.to_pylist()]
    ends = np.cumsum([len(name) for name in names], dtype=np.int64)
    seeds = word_hashes(np.frombuffer(b"".join(names) + b" ", np.uint8), np.append(0, ends)[:-1], ends)[
        seeds.indices.to_numpy()]
    for row, data, offsets in text_blocks(texts):
        data, inside = _FOLDED[data], ~_PART[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside & ~(np.append(False, inside[:-1])[: len(data)] & ~edge[:-1]))
        if not len(starts):
            continue
        ends = np.flatnonzero(inside & ~(np.append(inside[1:], False) & ~edge[1:])) + 1
        at = np.searchsorted(offsets, starts, "right") - 1
        breaks = np.append(0, np.cumsum(_BREAK[data]))
        broken = (breaks[starts[1:]] != breaks[ends[:-1]]) | (at[1:] != at[:-1])
        spots = np.arange(len(starts)) + np.append(0, np.cumsum(broken))
        codes = np.zeros(spots[-1] + 1, np.uint64)
        # Word and language count differently: "de" in a text marked "und" is not "und" in a German one.
        codes[spots] = np.maximum(1, mix64(word_hashes(data, starts, ends) * _ORDER + seeds[row + at]))
        yield _Block(data, starts, ends, row + at, codes, spots)


def _phrases(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, whether a phrase starts there) at each code, for phrases of 1, 2, ... words."""
    hashes, whole = mix64(codes), codes != 0
    yield hashes, whole
    for k in range(1, min(MAX_WORDS, len(codes))):
        hashes = mix64(hashes[:-1] * _ORDER + codes[k:])
        whole = whole[:-1] & (codes[k:] != 0)
        yield hashes, whole


def _coded(docs: DataFrame, shards: int) -> DataFrame:
    """The word codes of all texts, a block a row, dealt in turn to the shards, and the words of each language in it."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch.column(0), batch.column(1)):
                langs = pc.value_counts(batch.column(0).take(pa.array(block.rows)))
                sizes = list(zip(langs.field("values").to_pylist(), langs.field("counts").to_pylist()))
                yield pa.RecordBatch.from_arrays([
                    pa.array([block.codes.tobytes()], pa.binary()), pa.array([sizes], pa.map_(pa.string(), pa.int64()))],
                    ["codes", "sizes"])

    path = scratch_path(docs.sparkSession, "phrase-shards")
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int")
    columns = "codes binary, sizes map<string,long>"
    (docs.mapInArrow(code, columns).withColumn("shard", shard)
     .write.option("compression", "zstd").partitionBy("shard").parquet(path))
    return docs.sparkSession.read.schema(f"{columns}, shard int").parquet(path)


def _since(shorter: np.ndarray, slots: np.ndarray, shift: np.uint64) -> np.ndarray:
    """Since which scan both parts of the next longer phrases, those without the last and the first word, are often enough."""
    since = slots[(shorter >> shift).astype(np.int64)]
    return np.maximum(since[:-1], since[1:])


def _scan(shard: DataFrame, step: int, shards: int, slots: np.ndarray, shift: np.uint64, held: np.ndarray | None) -> DataFrame:
    """Counts of the phrases due in this scan: phrase (a hash), words, begun (this scan, or ``GOING``), n.

    A phrase can start in each shard once. From then on it is due only if ``held`` marks that its count is still going.
    """
    scans = step - np.arange(NEVER + 1)
    starts, goes = (scans > 0) & (scans <= shards), (scans > shards) & (scans < 2 * shards)
    starts[NEVER] = goes[NEVER] = False

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = defaultdict(list), 0

        def added_up() -> Iterator[pa.RecordBatch]:
            for (words, begun), parts in found.items():
                values, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.repeat(pa.scalar(words, pa.int32()), len(values)),
                     pa.repeat(pa.scalar(begun, pa.int32()), len(values)), pa.array(counts)], ["phrase", "words", "begun", "n"])

        for codes in (value for batch in batches for value in batch.column(0)):
            shorter = None
            for k, (hashes, whole) in enumerate(_phrases(np.frombuffer(codes.as_buffer(), np.uint64))):
                if shorter is None:
                    fresh, old = whole if step < shards else None, whole if shards <= step < 2 * shards - 1 else None
                else:
                    since = _since(shorter, slots, shift)
                    fresh, old = whole & starts[since], whole & goes[since] if held is not None else None
                for begun, at in ((step, fresh), (GOING, old)):
                    due = hashes[at] if at is not None else hashes[:0]
                    if begun == GOING and len(due):
                        due = due[_marked(due, held)]
                    if len(due):
                        found[k + 1, begun].append(due)
                        size += len(due)
                shorter = hashes
            if size >= HELD_PHRASES:
                yield from added_up()
                found, size = defaultdict(list), 0
        yield from added_up()

    return shard.select("codes").mapInArrow(count, "phrase long, words int, begun int, n long")


def _counted(before: DataFrame | None, seen: DataFrame, step: int, shards: int, min_count: int) -> DataFrame:
    """The counts after a scan that keep the pace; one that covers all shards stays as it is."""
    new = F.col("begun") >= step
    sums = (seen if before is None else before.unionByName(seen)).groupBy("phrase", "words").agg(
        F.min("begun").alias("begun"), F.sum(F.when(new, 0).otherwise(F.col("n"))).alias("earlier"),
        F.sum(F.when(new, F.col("n")).otherwise(0)).alias("now"))
    scans = F.lit(step + 1) - F.col("begun")
    n = F.col("earlier") + F.when(scans <= shards, F.col("now")).otherwise(0)
    return sums.where(F.col("begun") <= step).select("phrase", "words", "begun", n.alias("n")).where(
        F.col("n") * shards >= F.least(scans, F.lit(shards)) * min_count)


def _marks(hashes: DataFrame) -> np.ndarray:
    """A bit for each range of phrase hashes, set where there is one; ``hashes`` has the column hash."""
    at = F.shiftrightunsigned("hash", 64 - NAME_BITS)
    found = hashes.groupBy(F.shiftright(at, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(63).cast("int"))).alias("bits")).toArrow()
    marks = np.zeros(1 << NAME_BITS - 6, np.uint64)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marks


def _marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which hashes lie in a range that ``_marks`` has set."""
    at = hashes >> np.uint64(64 - NAME_BITS)
    return marks[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1) > 0


def _named(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """lang, hash, phrase and words of those phrases in ``docs`` whose hash is in ``hashes``."""
    marks = _marks(hashes)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            for block in _blocks(langs, batch.column(1)):
                text = block.data.tobytes()
                word = np.zeros(len(block.codes), np.int64)
                word[block.spots] = np.arange(len(block.spots))
                for k, (found, whole) in enumerate(_phrases(block.codes)):
                    due = np.flatnonzero(whole & _marked(found, marks))
                    values, first = np.unique(found[due], return_index=True)
                    first = word[due[first]]
                    spans = zip(block.starts[first].tolist(), block.ends[first + k].tolist())
                    names = [b" ".join(text[a:b].split()) if k else text[a:b] for a, b in spans]
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(block.rows[first])), pa.array(values.view(np.int64)), pa.array(names, pa.string()),
                         pa.repeat(pa.scalar(k + 1, pa.int32()), len(values))], ["lang", "hash", "phrase", "words"])

    return (docs.mapInArrow(name, "lang string, hash long, phrase string, words int")
            .join(broadcast_if_small(hashes), "hash", "left_semi").dropDuplicates(["hash"]))


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, shards: int = SHARDS,
                  slot_bits: int = SLOT_BITS) -> tuple[DataFrame, DataFrame]:
    """(phrases, languages): all phrases of 1 to ``MAX_WORDS`` words with ``min_count`` occurrences or more, and totals.

    ``phrases`` has lang, phrase (words joined by one space), words and n,
    ``languages`` has lang and the number n of all its words.
    """
    spark, shift = docs.sparkSession, np.uint64(64 - slot_bits)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    codes = _coded(texts, shards)
    slot = F.shiftrightunsigned("phrase", 64 - slot_bits).alias("slot")
    slots = np.full(1 << slot_bits, NEVER, np.uint8)
    counted, folder, step, changed = None, None, 0, -1
    while step < changed + 2 * shards:
        held = _marks(counted.where(F.col("begun") > step - shards).select(F.col("phrase").alias("hash"))) if step >= shards else None
        seen = _scan(codes.where(F.col("shard") == step % shards), step, shards, slots, shift, held)
        before, folder = folder, scratch_path(spark, "phrase-counts")
        _counted(counted, seen, step, shards, min_count).write.parquet(folder)
        counted = spark.read.schema(seen.schema).parquet(folder)
        if before:
            delete(spark, before)
        release_shuffles(spark)
        fresh = counted.where(F.col("words") < MAX_WORDS).select(slot).distinct().toArrow()["slot"].to_numpy()
        fresh = fresh[slots[fresh] == NEVER]
        if len(fresh):
            slots[fresh], changed = step, step
        step += 1

    frequent = counted.where(F.col("n") >= min_count).select(F.col("phrase").alias("hash"), "n")
    first = F.pmod(F.xxhash64("text"), F.lit(NAMING_SHARE)) == 0
    common = stored(_named(texts.where(first), frequent.select("hash")), "phrase-names")
    rest = stored(frequent.select("hash").join(common, "hash", "left_anti"), "unnamed-phrases")
    names = common.unionByName(stored(_named(texts.where(~first), rest), "phrase-names"))
    languages = codes.select(F.explode("sizes").alias("lang", "n")).groupBy("lang").agg(F.sum("n").alias("n"))
    return stored(names.join(frequent, "hash").drop("hash"), "named-phrases"), languages


def _inner_phrases(phrase: Column, words: Column) -> Column:
    """All runs of two words or more inside a phrase, itself left out."""
    parts = F.split(phrase, " ")
    return F.array_distinct(F.array_compact(F.array(*[
        F.when((words > size) & (words >= first + size - 1), F.concat_ws(" ", F.slice(parts, first, size)))
        for size in range(2, MAX_WORDS) for first in range(1, MAX_WORDS + 2 - size)])))


def mine_phrases(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, cover_percent: int = COVER_PERCENT,
                 shards: int = SHARDS, slot_bits: int = SLOT_BITS) -> DataFrame:
    """The ``top`` phrases of two words or more per language that hold together best.

    ``docs`` has text and lang; other columns are ignored. A phrase cut in two
    scores 2000000 * a / (l + r), rounded down, with the counts of the phrase
    and of both parts; its worst cut counts. Phrases that lie inside a longer
    one ``cover_percent`` per cent as frequent or more are left out. Returns
    lang, rank (from 1), phrase, a, l, r, n (all words of the language) and
    score. Null languages count as "und", null and empty texts have no words;
    repeated rows count again. An empty table gives an empty result.
    """
    phrases, languages = count_phrases(docs, min_count, shards, slot_bits)
    longer = phrases.where("words > 1").withColumnRenamed("n", "a")
    cuts = longer.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).selectExpr(
        "*", "substring_index(phrase, ' ', cut) as head", "substring_index(phrase, ' ', cut - words) as tail")
    parts = phrases.select("lang", F.col("phrase").alias("part"), "n")
    heads, tails = parts.toDF("lang", "head", "l"), parts.toDF("lang", "tail", "r")
    exact = "cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)"
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("worst"))
    cover = longer.where("words > 2").select(
        "lang", F.explode(_inner_phrases(F.col("phrase"), F.col("words"))).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("cover"))
    covered = F.coalesce(F.col("cover").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * cover_percent,
                         F.lit(False))
    best = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    return (scored.join(cover, ["lang", "phrase"], "left").where(~covered)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(languages, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score"))
