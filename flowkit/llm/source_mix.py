"""Mix sources of documents to target weights, measured in words.

Each source gets a word budget from its weight.  Its documents are put in a
random but repeatable order (a hash of the id), a distributed running total of
their sizes is formed, and the order is cut exactly where the budget ends.  A
budget above the source's size repeats the source in whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowkit.llm.prefix import running_totals
from flowkit.operators.joins import checked_broadcast
from flowkit.operators.layout import durable_checkpoint

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word budget per source from ``(source, source_size)``, one row per source.

    Sources by code point, null last, take the ``weights`` in turn and share the
    total size.  No target exceeds ``max_epochs`` times its source's size; what
    it would exceed goes to the other sources by weight.  In closed form, every
    target is the smaller of its cap and ``level * weight``: with the sources
    ordered by cap per weight, ``level`` follows from the caps below it.

    Adds ``source_no`` (never null) and ``target``.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    sizes = (sizes.withColumn("source_no", F.row_number().over(order).cast("long")).withColumn("_weight", turn)
             .withColumn("_cap", F.lit(float(max_epochs)) * F.col("source_size")))
    everything = Window.partitionBy(F.lit(0))
    rising = Window.partitionBy(F.lit(0)).orderBy(F.col("_cap") / F.col("_weight"), "source_no")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onward = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    level = left / F.sum("_weight").over(onward)
    fits = F.when(level * F.col("_weight") <= F.col("_cap"), level)
    return (sizes.withColumn("_fits", fits).withColumn("_level", F.max("_fits").over(everything))
            .withColumn("target", F.coalesce(F.least("_cap", F.col("_level") * F.col("_weight")), F.col("_cap")))
            .select("source", "source_no", "source_size", "target"))


def _add_taken(rows: DataFrame, weights: tuple[float, ...], max_epochs: int, seed: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to ``(id, source, size, ...)``; ``rows`` is read more than once."""
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets, _ = checked_broadcast(durable_checkpoint(source_targets(totals, weights, max_epochs))
                                   .withColumnRenamed("source", "_source"))
    numbered = (rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                .withColumn("_order", F.xxhash64(F.lit(seed), "id")))
    placed = running_totals(numbered, "source_no", "_order", "size", "_before", ("id", "size"))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    last = F.greatest(F.lit(0), F.least(F.col("size"), budget - epochs * F.col("source_size") - F.col("_before")))
    return placed.withColumn("taken", (epochs * F.col("size") + last).cast("long"))


def mix_plan(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``key, size, source_size, target, taken``, one row per row of
    ``docs``.  The taken words of a source add up to its target, rounded.  Null
    texts have size 0; null sources form a source of their own.  Rows that share
    an id are taken in the order of their sizes.  The same rows and seed always
    give the same plan.
    """
    sized = durable_checkpoint(docs.select(F.col(key).alias("id"), F.col(source).alias("source"),
                                           word_count(F.col(text)).alias("size")))
    return _add_taken(sized, weights, max_epochs, seed).select(
        F.col("id").alias(key), "size", "source_size", "target", "taken")


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its ``words``-th word, white space unchanged."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated once per epoch, with all their columns.

    At most one document of each source is cut short, where the budget ends.
    Documents without words add nothing to the mix and are left out.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                       F.struct(*docs.columns).alias("row"))
    taken = _add_taken(rows, weights, max_epochs, seed).where("taken > 0").select(
        "row", "size", "taken", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))).alias("epoch"))
    words = F.least(F.col("size"), F.col("taken") - (F.col("epoch") - 1) * F.col("size"))
    whole = F.col("row")[text]
    shown = F.when(words < F.col("size"), first_words(whole, words)).otherwise(whole)
    return taken.select(*[shown.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
