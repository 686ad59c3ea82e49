"""Bounded samples of labelled texts for fitting classifiers, and a fixed split by document id."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DRAWS = 64


def split_of(key: str, parts: int) -> Column:
    """Which of ``parts`` fixed splits a row belongs to: crc32 of the key's text (null: the empty text)."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def labelled_sample(rows: DataFrame, text: str, label: str, per_label: int, max_chars: int) -> pa.Table:
    """At most about ``per_label`` rows of every label, and ``max_chars`` characters in all, as columns text and label.

    Rows come in the order of a hash of their text, so reruns agree and no
    source or id range is preferred; rows without a label are left out. The
    texts are whole. The labels share the characters evenly, and what one of them
    doesn't need goes to the others. Texts longer than a 64th of ``max_chars``
    come last within their label, so they don't displace its other texts; only
    texts longer than ``max_chars`` are never drawn. Each label is drawn from in 64 equal parts, and every task
    keeps only the first rows of a part before it moves them, so a frequent
    label does not meet in one task.
    """
    by_draw = Window.partitionBy("label", "draw").orderBy("long", "place", "text")
    by_label = Window.partitionBy("label").orderBy("long", "place", "text").rowsBetween(Window.unboundedPreceding, 0)
    in_turn = Window.orderBy("own_chars", "place", "text", "label").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).alias("label"))
        .filter(F.col("label").isNotNull() & (F.length("text") <= max_chars))
        .withColumn("long", F.length("text") > max_chars // 64)
        .withColumn("place", F.xxhash64("text"))
        .withColumn("draw", F.pmod("place", F.lit(DRAWS)))
        .withColumn("rank", F.row_number().over(by_draw))
        .filter(F.col("rank") <= -(-per_label // DRAWS))
        .withColumn("own_chars", F.sum(F.length("text")).over(by_label))
        .withColumn("chars", F.sum(F.length("text")).over(in_turn))
        .filter(F.col("chars") <= max_chars)
        .orderBy("place", "text", "label")
        .select("text", "label")
        .toArrow()
    )


def joined_sample(rows: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_label: int, max_chars: int) -> pa.Table:
    """A sample as ``labelled_sample`` draws it, of rows whose labels lie in a table of their own.

    Rows are joined and drawn by key, hash and length, so only the texts that
    are drawn ever leave the task that reads them.
    """
    texts = rows.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).withColumn("place", F.xxhash64("text"))
    by_draw = Window.partitionBy("label", "draw").orderBy("long", "place", "key")
    by_label = Window.partitionBy("label").orderBy("long", "place", "key").rowsBetween(Window.unboundedPreceding, 0)
    in_turn = Window.orderBy("own_chars", "place", "key").rowsBetween(Window.unboundedPreceding, 0)
    drawn = (
        texts.select("key", "place", F.length("text").alias("size"))
        .join(labels.select(F.col(key).alias("key"), F.col(label).alias("label")), "key")
        .filter(F.col("label").isNotNull() & (F.col("size") <= max_chars))
        .withColumn("long", F.col("size") > max_chars // 64)
        .withColumn("draw", F.pmod("place", F.lit(DRAWS)))
        .withColumn("rank", F.row_number().over(by_draw))
        .filter(F.col("rank") <= -(-per_label // DRAWS))
        .withColumn("own_chars", F.sum("size").over(by_label))
        .withColumn("chars", F.sum("size").over(in_turn))
        .filter(F.col("chars") <= max_chars)
        .select("key", "place", "label")
    )
    # At most per_label rows of each label, and a 64th more.
    return texts.join(F.broadcast(drawn), ["key", "place"]).orderBy("place", "key", "label").select("text", "label").toArrow()
