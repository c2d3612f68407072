"""Frequent ordered sequences of events, mined level by level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_sequences(histories: DataFrame, least_share: float) -> DataFrame:
    """Sequences that occur in at least ``least_share`` of the target histories, of any length.

    ``histories`` holds events (array<string>, in order), targets and others:
    how many histories of each kind read like this. A sequence occurs in a
    history that holds its events in this order, whatever lies between.

    Each round lengthens the frequent sequences by one event. For every
    sequence only what follows its earliest occurrence matters, so histories
    with the same rest are merged and counted together, map-side first.
    Leaving an event out never makes a sequence rarer, so the rounds end with
    the first that finds nothing frequent. Rounds are checkpointed in the
    session's shared folder. Returns sequence, targets and others, the number
    of histories of each kind in which it occurs.
    """
    counts = [F.sum("targets").alias("targets"), F.sum("others").alias("others")]
    total = histories.agg(F.sum("targets")).first()[0] or 0
    rests = histories.select(F.array().cast("array<string>").alias("sequence"), F.col("events").alias("rest"),
                             "targets", "others")
    found = []
    while True:
        grown = rests.select("sequence", "rest", "targets", "others", F.explode(F.array_distinct("rest")).alias("event"))
        after = F.expr("slice(rest, int(array_position(rest, event)) + 1, size(rest))")
        grown = grown.select(F.concat("sequence", F.array("event")).alias("sequence"), after.alias("rest"),
                             "targets", "others").groupBy("sequence", "rest").agg(*counts).checkpoint()
        frequent = grown.groupBy("sequence").agg(*counts).where(
            (F.col("targets") > 0) & (F.col("targets") / F.lit(total) >= F.lit(least_share))).checkpoint()
        found.append(frequent)
        if frequent.isEmpty():
            break
        rests = grown.where(F.size("rest") > 0).join(frequent.select("sequence"), "sequence", "left_semi")
    result = found[0]
    for level in found[1:]:
        result = result.union(level)
    return result
