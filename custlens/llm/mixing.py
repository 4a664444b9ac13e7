"""Mix sources to target weights: how much of each document a training mix takes.

Documents are put in a random but repeatable order within their source.  Running
sums of their sizes tell which ones lie before the source's budget; a budget
beyond the source's size takes whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from custlens.llm.common import read, running_sums, uniform, word_count, written


def source_targets(sources: DataFrame, weights: list[int], max_epochs: int) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order (null last) weigh ``weights``, repeating, and share
    the total size.  No target exceeds ``max_epochs`` times its source; what a
    source cannot take goes to the others by weight.  In order of the room that a
    source has per unit of weight, the full ones come first; the rest share what
    these leave.
    """
    every, name = W.partitionBy(F.lit(0)), F.col("source").asc_nulls_last()
    ordered = every.orderBy("_room", name)
    turn = (F.row_number().over(every.orderBy(name)) - 1) % len(weights)
    left = F.sum("source_size").over(every) - (F.sum("_cap").over(ordered) - F.col("_cap"))
    weight_left = F.sum("_weight").over(every) - (F.sum("_weight").over(ordered) - F.col("_weight"))
    free_weight = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(every)
    free_size = (F.sum("source_size").over(every)
                 - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_cap"))).over(every), F.lit(0)))
    return (sources.withColumn("_weight", F.get(F.array(*map(F.lit, weights)), turn))
            .withColumn("_cap", max_epochs * F.col("source_size"))
            .withColumn("_room", F.col("_cap") / F.col("_weight"))
            .withColumn("_full", F.col("_cap") * weight_left <= left * F.col("_weight"))
            .withColumn("target", F.when(F.col("_full"), F.col("_cap").cast("double"))
                        .otherwise(free_size * F.col("_weight") / free_weight))
            .drop("_weight", "_cap", "_room", "_full"))


def mix(docs: DataFrame, weights: list[int], max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (not null) and should be a
    written table; other columns stay.  Adds ``source_size``, ``target`` and
    ``taken``: whole epochs, and in the last one the documents before the budget,
    the one at the budget up to it.  A source without words has target 0.
    """
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(totals, weights, max_epochs)
                      .withColumnRenamed("source", "_source"), "mix-targets")
    ordered = running_sums(docs.withColumn("_draw", uniform(F.lit(seed), "doc_id")),
                           "source", "_draw", "size", "_before", ["doc_id", "size"])
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size") - F.col("_before")
    return (ordered.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("taken", (whole * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long"))
            .drop("_draw", "_before", "_source"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3, repeating, takes of each document."""
    sizes = read(spark, tables_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(written(sizes, "document-sizes"), [1, 2, 3]).select(
        "doc_id", "size", "source_size", "target", "taken")
