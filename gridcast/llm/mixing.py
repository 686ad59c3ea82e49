"""Mixing sources to target weights by repeating documents at source-wide rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: A table of sources is sent to every task only up to this many rows.
MOST_BROADCAST = 50_000
RESULTS = ("size", "source_size", "target", "copies")


def word_count(text: Column) -> Column:
    """The number of words of a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, source: str, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """One row per source with its ``source_size`` and ``target``.

    Sources in the order of their names' code points, null last, have the
    ``weights``, repeated. They share ``total`` times the sum of ``size``, but
    none gets more than ``most`` times its own; what is over goes to the others
    by weight. The sources reach their ceilings in the order of size over
    weight, so running sums in that order tell which ones do.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    by_name = Window.orderBy(F.col(source).asc_nulls_last())
    filling = Window.orderBy("ratio", "place")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.groupBy(source).agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("ratio", F.col("source_size") / F.col("weight"))
        .withColumn("left", total * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
        # The first source below its ceiling sets the level for itself and all that follow; later rows take too much off.
        .withColumn("level", F.max(F.when(F.col("level") < most * F.col("ratio"), F.col("level"))).over(everything))
        .withColumn("target", F.least(most * F.col("source_size"), F.coalesce(F.col("level") * F.col("weight"), most * F.col("source_size"))))
        .select(source, "source_size", F.col("target").cast("double"))
    )


def mix(
    documents: DataFrame, key: str, text: str, source: str, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5,
    most: float = 2.0, seed: int = 17,
) -> DataFrame:
    """Tells for each document how often the mix takes it, in ``copies``, beside ``size``, ``source_size`` and ``target``.

    A source's rate is its target over its size. Each of its documents is taken
    floor(rate) times, and once more if a hash of its key and the seed falls
    below the remaining fraction, so reruns agree and rows with equal keys
    share their fate. Sources without words have a rate of 0. These four columns
    take the place of any of the same names in ``documents``.
    """
    others = [c for c in documents.columns if c.lower() not in RESULTS or c in (key, text, source)]
    sized = documents.select(others).withColumn("size", word_count(F.col(text)))
    targets = source_targets(sized.select(source, "size"), source, weights, total, most).withColumnRenamed(source, "source of target")
    if targets.count() <= MOST_BROADCAST:
        targets = F.broadcast(targets)
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)) / float(1 << 53)
    return (
        sized.join(targets, F.col(source).eqNullSafe(F.col("`source of target`")))
        .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))
        .drop("source of target")
    )


def repeated(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: every row of ``mixed`` as often as its ``copies`` say."""
    return mixed.filter("copies > 0").select(F.inline(F.array_repeat(F.struct(*columns), F.col("copies"))))
