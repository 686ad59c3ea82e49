"""Exact k-nearest-neighbour search of vectors without comparing every pair.

Every vector is projected on one fixed unit direction ``u``.  For any two
vectors, |u.x - u.q| <= |x - q|, so once a query knows an upper bound ``r``
on its k-th neighbour distance, only index rows whose projection lies within
``r`` of its own can be among its neighbours.  The search therefore runs in
two passes over projection buckets:

1. each query meets the index rows of its own and the two adjacent buckets;
   the k-th smallest of those distances is the bound ``r`` (infinite when
   fewer than k rows were met);
2. each query meets the buckets covering [u.q - r, u.q + r]; exact distances
   are ranked by (distance, zone, ts) and the first k kept.

A task compares one bucket with its queries as matrices and passes on k rows a
query, so the pairs themselves are never stored or moved.  Equal queries are
searched once, and of index rows with equal vectors only the first k can count.

Buckets hold equal numbers of index rows (projection quantiles), so a dense
region of the index does not make one bucket hot.  The result equals a
brute-force search, ties included.  Among n vectors of three dimensions the
neighbours lie within about n^(-1/3) of the spread, so a query meets about
n^(2/3) rows, and as many buckets as the cube root of n keep step with that;
only their boundaries are brought to the driver.

``nearest_in_zone`` compares texts within each zone.  Text vectors are wide and
lie at much the same distance from each other, which leaves no bound to use, so
it compares a zone's queries with its index rows block by block, as matrices.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, functions as F

SEED = 7
BUCKETS_PER_ROOT = 4
EPS = 1e-9  # slack for rounding in the projections


def _direction(width: int) -> list[float]:
    v = np.random.default_rng(SEED).standard_normal(width)
    return (v / np.linalg.norm(v)).tolist()


def _dot(vec: Column, u: list[float]) -> Column:
    return F.aggregate(F.zip_with(vec.cast("array<double>"), F.array(*[F.lit(x) for x in u]),
                                  lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def nearest(queries: DataFrame, index: DataFrame, k: int = 3) -> DataFrame:
    """For each query (query_zone, query_ts, vector): its k nearest index rows (zone, ts, text_context, vector).

    Output: query_zone, query_ts, rank, zone, ts, text_context, distance.
    """
    w = Window.partitionBy("vector").orderBy("distance", "zone", "ts")
    found = compared(queries, index, k).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return queries.join(found, "vector").select(
        "query_zone", "query_ts", F.col("rank").cast("int"), "zone", "ts", "text_context", "distance")


def compared(queries: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """Each distinct query vector with the k nearest rows of every bucket that may hold its neighbours, and their distance."""
    of_vector = Window.partitionBy("vector").orderBy("zone", "ts")
    index = index.withColumn("_n", F.row_number().over(of_vector)).where(F.col("_n") <= k).drop("_n")
    stats = index.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("w")).collect()[0]
    n, width = stats["n"], stats["w"]
    if not n:
        return queries.sparkSession.createDataFrame(
            [], "vector array<float>, zone string, ts timestamp_ntz, text_context string, distance double")
    u = _direction(width)
    idx = index.withColumn("_s", _dot(F.col("vector"), u))
    buckets = math.ceil(BUCKETS_PER_ROOT * n ** (1 / 3))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = idx.approxQuantile("_s", probs, 1.0 / (4 * buckets)) if probs else []
    inner = sorted(set(c for c in cuts if math.isfinite(c))) or [0.0]
    splits = [-math.inf] + inner + [math.inf]
    last = len(splits) - 2

    def bucketed(df: DataFrame, cols: dict[str, str]) -> DataFrame:
        for src, dst in cols.items():
            df = Bucketizer(splits=splits, inputCol=src, outputCol=dst, handleInvalid="keep").transform(df)
        return df.withColumns({c: F.col(c).cast("int") for c in cols.values()})

    def bucket(c: Column) -> Column:
        return F.least(F.greatest(c, F.lit(0)), F.lit(last))

    ix = bucketed(idx, {"_s": "_b"}).select("_b", "zone", "ts", "text_context", "vector")
    q = queries.select("vector").distinct().withColumn("q_s", _dot(F.col("vector"), u))

    def best(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({c: [] for c in ("vector", "zone", "ts", "text_context", "distance")}, dtype=object)
        rows = rows.sort_values(["zone", "ts"])
        a, b = (np.stack(vectors.to_numpy()).astype(float) for vectors in (asked["asked"], rows["vector"]))
        parts = [(start, block_nearest(a[start : start + QUERY_ROWS], b, np.arange(len(b)), k)) for start in range(0, len(a), QUERY_ROWS)]
        which, near, distance = (np.concatenate(c) for c in zip(*[(start + w, n, d) for start, (w, n, d) in parts]))
        return rows[["zone", "ts", "text_context"]].iloc[near].assign(vector=asked["asked"].to_numpy()[which], distance=distance)

    def met(asked: DataFrame) -> DataFrame:
        return asked.select("_b", F.col("vector").alias("asked")).groupBy("_b").cogroup(ix.groupBy("_b")).applyInPandas(
            best, "vector array<float>, zone string, ts timestamp_ntz, text_context string, distance double")

    # 1. a bound on each query's k-th neighbour distance from its own and adjacent buckets
    q = bucketed(q, {"q_s": "_qb"})
    near = q.withColumn("_b", F.explode(F.sequence(bucket(F.col("_qb") - 1), bucket(F.col("_qb") + 1))))
    bound = met(near).groupBy("vector").agg(F.get(F.sort_array(F.collect_list("distance")), F.lit(k - 1)).alias("_bound"))
    q = q.join(bound, "vector", "left").withColumn("_bound", F.coalesce(F.col("_bound") + F.lit(EPS), F.lit(math.inf)))

    # 2. every bucket within the bound
    q = bucketed(q.withColumns({"_lo": F.col("q_s") - F.col("_bound"), "_hi": F.col("q_s") + F.col("_bound")}),
                 {"_lo": "_lob", "_hi": "_hib"})
    return met(q.withColumn("_b", F.explode(F.sequence(bucket(F.col("_lob")), bucket(F.col("_hib"))))))


#: Queries that a task compares with its bucket at a time.
QUERY_ROWS = 1024
BLOCK_ROWS = 4096
#: Slack for what a product of matrices loses against adding up squares one by one.
LOOSE = 1e-9


def _blocked(rows: DataFrame, key: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows with a block number (``name``) of about ``BLOCK_ROWS`` rows each within their zone, and the blocks per zone."""
    blocks = rows.groupBy("zone").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(f"{name}s"))
    return rows.join(blocks, "zone").withColumn(name, F.pmod(F.xxhash64(key), f"{name}s").cast("int")).drop(f"{name}s"), blocks


def block_nearest(queries: np.ndarray, index: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``k`` nearest rows of ``index``, ties by ``order``: query number, row number and distance."""
    squares = (index**2).sum(axis=1)
    rough = squares - 2 * queries @ index.T
    bound = np.partition(rough, min(k, len(index)) - 1, axis=1)[:, min(k, len(index)) - 1]
    slack = LOOSE * (1 + squares.max() + (queries**2).sum(axis=1))
    found = []
    for q, vector in enumerate(queries):
        near = np.flatnonzero(rough[q] <= bound[q] + slack[q])
        # Sums in extended precision make distances equal that are equal on paper.
        exact = np.sqrt(((index[near] - vector) ** 2).sum(axis=1, dtype=np.longdouble)).astype(float)
        best = np.lexsort((order[near], exact))[:k]
        found.append((np.full(len(best), q), near[best], exact[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def nearest_in_zone(queries: DataFrame, index: DataFrame, k: int = 3) -> DataFrame:
    """For each query (zone, query, vector) its ``matches``: the ``k`` nearest index rows of its zone, nearest first.

    ``query`` must be unique within its zone.  The index has zone, ts,
    text_context and vector; ties go to the earlier ts.  Queries of a zone
    without index rows are absent.  Every task compares one block of queries
    with one block of the index, so a large zone spreads over many tasks.
    """
    q, q_blocks = _blocked(queries.select("zone", "query", "vector"), "query", "q_block")
    ix, ix_blocks = _blocked(index.select("zone", "ts", "text_context", "vector"), "ts", "i_block")

    def repeated(rows: DataFrame, others: DataFrame, name: str) -> DataFrame:
        return rows.join(others, "zone").withColumn(name, F.explode(F.sequence(F.lit(0), F.col(f"{name}s") - 1))).drop(f"{name}s")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({c: [] for c in ("zone", "query", "ts", "text_context", "distance")})
        a, b = (np.stack(side["vector"].to_numpy()).astype(float) for side in (left, right))
        which, near, distance = block_nearest(a, b, right["ts"].to_numpy(), k)
        return pd.DataFrame({
            "zone": left["zone"].to_numpy()[which], "query": left["query"].to_numpy()[which], "ts": right["ts"].to_numpy()[near],
            "text_context": right["text_context"].to_numpy()[near], "distance": distance})

    keys = ["zone", "q_block", "i_block"]
    found = (repeated(q, ix_blocks, "i_block").groupBy(*keys).cogroup(repeated(ix, q_blocks, "q_block").groupBy(*keys))
             .applyInPandas(compare, "zone string, query string, ts timestamp_ntz, text_context string, distance double"))
    best = F.slice(F.array_sort(F.collect_list(F.struct("distance", "ts", "text_context"))), 1, k)
    return found.groupBy("zone", "query").agg(F.transform(
        best, lambda m: F.struct(m["ts"].alias("ts"), m["text_context"].alias("text_context"), m["distance"].alias("distance")))
        .alias("matches"))
