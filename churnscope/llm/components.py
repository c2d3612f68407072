"""Connected components of a link table, by alternating large-star and small-star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (long columns a, b); root is the component's smallest node.

    Each pass hangs neighbours on the smallest node in sight, so the number of
    passes grows with the logarithm of the longest chain. Minima are combined
    map-side, and each pass is written out, so no component is ever gathered
    in one place. No links: an empty table. Repeated links and self-links do
    no harm.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct(), "component-edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = both.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("root"))
        large = (both.join(nearest, "hi").where("lo > hi")
                 .select(F.col("lo").alias("hi"), F.col("root").alias("lo")).distinct())
        lowest = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = (large.join(lowest, "hi").where("lo <> root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
                 .union(lowest).distinct())
        edges = stored(small, "component-edges")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if tuple(seen) == state:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
        state = tuple(seen)
