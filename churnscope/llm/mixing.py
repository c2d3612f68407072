"""Mix sources to target weights by entropy balancing.

Each document gets a rate, the expected number of times the mix takes it. Among
all rates that give every source its target number of words, entropy balancing
picks those closest to 1 in relative entropy. They are tilted exponentially,
``exp(tilt * size / scale)`` up to a cap, with one tilt per source, which
Newton iterations find on the convex dual. Rates are then rounded to whole
copies.

Everything is DataFrame aggregation: an iteration reduces the documents to one
row per source, map-side first, so one source may hold most documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.common import stored

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 20
# A last step from this close leaves less than rounding does.
TOLERANCE = 1e-2
FILL_STEPS = 3
MAX_TILT = 40.0
# Documents of one source and size are dealt out in this many parts by hash.
PARTS = 1024


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table with one row per source (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the words of all sources. No target exceeds ``cap`` times its source's
    size; the excess goes to the others by weight.
    """
    named = (F.isnull("source"), F.col("source"))
    place = (F.row_number().over(Window.orderBy(*named)) - 1) % len(weights) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place).cast("double"))
    # Sources fill up in the order of size / weight. With the ones before a
    # source full, the rest is shared at this level:
    rising = Window.orderBy(F.col("source_size") / F.col("weight"), *named).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    full_before, weight_before = (F.coalesce(F.sum(c).over(rising), F.lit(0)) for c in ("source_size", "weight"))
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - cap * full_before)
                                / (F.sum("weight").over(everything) - weight_before))
    fits = F.col("level") * F.col("weight") <= cap * F.col("source_size")
    first = F.min(F.when(fits, F.struct(F.col("source_size") / F.col("weight"), *named, F.col("level").alias("level"))))
    return levels.withColumn("level", first.over(everything)["level"]).withColumn(
        "target", F.least(F.lit(float(cap)) * F.col("source_size"), F.coalesce(
            F.col("level") * F.col("weight"), F.lit(float("inf"))))).drop("weight", "level")


def _tilted(histogram: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """The histogram (key, size, docs, z) with the balancing ``rate`` of each size.

    The total words of a source grow with its tilt, so Newton steps on the dual
    stay inside a bracket that every step narrows.
    """
    rate = F.least(F.lit(float(cap)), F.exp(F.col("tilt") * F.col("z")))
    words = F.col("size") * F.col("docs") * rate
    tilts = targets.select("key", "target", F.log(F.col("target") / F.col("source_size")).alias("tilt"),
                           F.lit(-MAX_TILT).alias("low"), F.lit(MAX_TILT).alias("high"))
    for _ in range(NEWTON_STEPS):
        sums = histogram.join(tilts, "key").groupBy("key", "target", "tilt", "low", "high").agg(
            F.sum(words).alias("total"), F.sum(F.when(rate < cap, words * F.col("z")).otherwise(0)).alias("slope"))
        short = F.col("total") < F.col("target")
        bracket = sums.withColumn("low", F.when(short, F.col("tilt")).otherwise(F.col("low"))).withColumn(
            "high", F.when(short, F.col("high")).otherwise(F.col("tilt")))
        step = F.col("tilt") + (F.col("target") - F.col("total")) / F.greatest("slope", F.lit(1e-9))
        tilts = stored(bracket.select("key", "target", F.when(
            (step > F.col("low")) & (step < F.col("high")), step).otherwise(
            (F.col("low") + F.col("high")) / 2).alias("tilt"), "low", "high",
            (F.abs(F.col("total") - F.col("target")) > TOLERANCE * F.col("target")).alias("far")), "source-tilts")
        if tilts.where("far").isEmpty():
            break
    return histogram.join(tilts, "key").withColumn("rate", rate).drop("tilt", "low", "high", "far")


def _rounded(rates: DataFrame, cap: int) -> DataFrame:
    """Whole copies per size: running totals are rounded from the largest size on, then what is left is filled in."""
    falling = Window.partitionBy("key").orderBy(F.desc("size"))
    expected = F.round(F.sum(F.col("docs") * F.col("rate")).over(falling.rowsBetween(Window.unboundedPreceding, 0)))
    plan = stored(rates.withColumn("upto", expected.cast("long")).withColumn(
        "copies", F.col("upto") - F.coalesce(F.lag("upto").over(falling), F.lit(0))).drop("upto"), "size-copies")
    for _ in range(FILL_STEPS):
        gap = plan.groupBy("key").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
        room = F.when(F.col("gap") > 0, cap * F.col("docs") - F.col("copies")).otherwise(F.col("copies"))
        fits = plan.join(gap, "key").withColumn("change", F.least(
            room, F.floor(F.abs("gap") / F.col("size")))).where("change > 0")
        best = fits.groupBy("key").agg(F.max(F.struct("size", (F.signum("gap") * F.col("change")).cast("long").alias(
            "change"))).alias("best")).select("key", "best.*")
        plan = stored(plan.join(best, ["key", "size"], "left").withColumn(
            "copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("change"), "size-copies")
    return plan


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = MAX_REPEATS) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns the rows of ``docs`` (doc_id, text, source and more) with these
    columns, which replace columns of the same names: size (words), source_size
    and target of its source, copies (0 to ``cap``) and taken (copies * size).
    A source's taken words miss its target by little more than its smallest
    documents. Null sources form a source of their own. A document without
    words gets one copy; a source without words has the target 0. The result
    depends on the rows, not on their order or partitions. An empty table
    gives an empty result.
    """
    made = ("size", "source_size", "target", "copies", "taken")
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in made]).alias("doc")).select(
        "doc", F.coalesce(F.concat(F.lit("="), "doc.source"), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count("doc.text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc.doc_id").alias("draw")).withColumn("part", F.pmod("draw", F.lit(PARTS)))

    # A rate depends on source and size alone, so the search runs over counts of sizes.
    parts = stored(rows.groupBy("key", "size", "part").agg(
        F.count("*").alias("docs"), F.first("doc.source").alias("source")), "size-counts")
    sizes = parts.groupBy("key", "size").agg(F.sum("docs").alias("docs"))
    sources = parts.groupBy("key").agg(F.first("source").alias("source"),
                                       F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = stored(source_targets(sources, weights, cap), "source-targets")
    # Documents count in the entropy by the root of their size, so a tilt favours neither end too much.
    scaled = stored(sizes.where("size > 0").withColumn("z", F.sqrt(F.col("size") / (
        F.sum(F.col("size") * F.col("docs")).over(Window.partitionBy("key"))
        / F.sum("docs").over(Window.partitionBy("key"))))), "size-scales")
    plan = _rounded(_tilted(scaled, targets.where("source_size > 0"), cap), cap)

    # Documents of one size share its copies evenly; those left over go to the first in hash order.
    before = F.coalesce(F.sum("docs").over(Window.partitionBy("key", "size").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    shares = (parts.select("key", "size", "part", before.alias("before"))
              .join(plan.select("key", "size", F.col("docs").alias("alike"), "copies"), ["key", "size"], "left")
              .join(targets.select("key", "source_size", "target"), "key"))
    rank = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("draw", "doc.doc_id"))
    even = F.floor(F.col("copies") / F.col("alike"))
    copies = F.when(F.col("size") == 0, 1).otherwise(
        even + F.when(F.col("before") + F.col("rank") <= F.col("copies") - even * F.col("alike"), 1).otherwise(0))
    return (rows.withColumn("rank", rank).join(shares, ["key", "size", "part"])
            .withColumn("copies", copies.cast("long"))
            .select("doc.*", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
