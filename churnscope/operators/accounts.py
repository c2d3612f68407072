"""Customer accounts that belong to the same person, found through shared contact details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reachable_minimum(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the smallest node reachable from it.

    Every round hangs each node's larger neighbours on the smallest node in
    sight, then each node's smaller neighbours on its smallest one. Chains
    shrink by half or more a round, so rounds grow with the logarithm of the
    longest chain. Minima combine map-side: no group is gathered in one task.
    Rounds are checkpointed in the session's shared folder.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct().checkpoint()
    while True:
        around = links.union(links.select("low", "node"))
        least = around.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
        upward = around.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        upward = upward.where("node <> low").distinct()
        least = upward.groupBy("node").agg(F.min("low").alias("least"))
        down = upward.join(least, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        after = down.union(least.select("node", F.col("least").alias("low"))).distinct().checkpoint()
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            roots = after.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            return after.select("node", F.col("low").alias("root")).union(roots)
        links = after


def plain_number(number: Column) -> Column:
    """A telephone number without white space and with a leading +44 read as 0."""
    return F.regexp_replace(F.regexp_replace(number, r"(?U)\s+", ""), r"^\+44", "0")


def linked_accounts(customers: DataFrame, phones: DataFrame) -> DataFrame:
    """Each customer with the group of accounts it is linked to over shared e-mail addresses and phone numbers.

    All owners of one address or number are linked to the first of them, so a
    number shared by thousands costs one link an account. Returns customer_id,
    account_group_id (the group's least customer_id) and group_size.
    """
    address = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    known = phones.join(customers.select("customer_id"), "customer_id", "left_semi")
    shared = (customers.select("customer_id", F.lit("email").alias("kind"), address.alias("value"))
              .union(known.select("customer_id", F.lit("number"), plain_number(F.col("phone_number"))))
              .where("value <> ''").distinct())
    first = shared.groupBy("kind", "value").agg(F.min("customer_id").alias("a"), F.count("*").alias("owners")).where("owners > 1")
    groups = reachable_minimum(shared.join(first, ["kind", "value"]).select("a", F.col("customer_id").alias("b")))
    named = customers.select("customer_id").join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("account_group_id"))
    sizes = named.groupBy("account_group_id").agg(F.count("*").alias("group_size"))
    return named.join(sizes, "account_group_id").select("customer_id", "account_group_id", "group_size")
