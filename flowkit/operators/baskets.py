"""Items that occur together, and steps taken in turn, per owner of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowkit.operators.joins import checked_broadcast
from flowkit.operators.layout import durable_checkpoint


def items_together(rows: DataFrame, owner: str, item: str) -> DataFrame:
    """``(item_a, item_b, owners, owners_a, owners_b, lift)`` for each pair of items that an owner has both of.

    Each pair occurs once, the smaller item first.  ``lift`` compares the number of
    owners of both with what chance would give.  Repeated rows change nothing, and
    rows without an owner or item are ignored, but an owner without items counts
    among all owners.

    Owners with equal sets of items are counted as one set before any pair is
    formed, and pairs are added up before they are shuffled.  No list is longer
    than the number of different items.
    """
    held = rows.where(F.col(owner).isNotNull()).select(F.col(owner).alias("_o"), F.col(item).alias("_item")).distinct()
    sets = durable_checkpoint(held.groupBy("_o").agg(F.array_sort(F.collect_list("_item")).alias("_items"))
                              .groupBy("_items").agg(F.count(F.lit(1)).alias("_n")))
    total = sets.agg(F.sum("_n")).first()[0] or 0
    each = sets.select("_n", "_items", F.posexplode("_items").alias("_i", "item_a"))
    pairs = each.select("_n", "item_a", F.explode(F.slice("_items", F.col("_i") + 2, F.size("_items"))).alias("item_b")) \
        .groupBy("item_a", "item_b").agg(F.sum("_n").alias("owners"))
    single, _ = checked_broadcast(durable_checkpoint(each.groupBy("item_a").agg(F.sum("_n").alias("owners_a"))))
    by_chance = F.col("owners_a").cast("double") * F.col("owners_b")
    return pairs.join(single, "item_a").join(single.withColumnsRenamed({"item_a": "item_b", "owners_a": "owners_b"}), "item_b") \
        .select("item_a", "item_b", "owners", "owners_a", "owners_b",
                (F.col("owners").cast("double") * F.lit(total) / by_chance).alias("lift"))


def first_in_turn(events: DataFrame, key: str, step: str, at: str, steps: dict[str, str]) -> DataFrame:
    """When each key first took each of ``steps``, counting only what came later than the step before.

    ``steps`` gives the result's time columns in order, with the value of ``step``
    that each stands for.  A key that never took the first step has no row; once
    a step is missing, so are all after it.  Equal times are not later.  Repeated
    rows change nothing.

    Each step takes the minimum of a key's times in every task before the shuffle,
    so the events of a busy key are never gathered or sorted.
    """
    taken = durable_checkpoint(events.where(F.col(step).isin(*steps.values())).select(
        F.col(key).alias("_k"), F.col(step).alias("_step"), F.col(at).alias("_at")).where("_k is not null and _at is not null"))
    path, before = None, None
    for name, value in steps.items():
        rows = taken.where(F.col("_step") == value)
        if path is None:
            path = rows.groupBy("_k").agg(F.min("_at").alias(name))
        else:
            reached, _ = checked_broadcast(path.select("_k", F.col(before).alias("_before")).where("_before is not null"))
            later = rows.join(reached, "_k").where("_at > _before").groupBy("_k").agg(F.min("_at").alias(name))
            path = path.join(later, "_k", "left")
        path, before = durable_checkpoint(path), name
    return path.withColumnRenamed("_k", key)
