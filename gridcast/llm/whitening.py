"""Whitening of embeddings by spectrum slicing.

Spark sums up the covariance of all vectors; what reaches the driver has the
size of one vector times its width, however many there are. There, LDLᵀ
factorisations of the covariance less a shift tell how many eigenvalues lie
below the shift. Bisection by these counts isolates each of the leading
eigenvalues, and Rayleigh quotient iteration then finds it to full precision.
A result counts only inside its isolated interval, so the numbering is certain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are whole steps of 1/1024, counted from -100000 / 1024.
STEPS, OFFSET = 1024, 100_000
#: Entries so large that their steps would not fit a long are treated as not finite.
LARGEST = float(1 << 50)
#: Least size of a diagonal pivot against the largest other entry, for bounded growth.
PIVOT = (1 + 17**0.5) / 8
ROWS = 4096


def _steps(batch: pa.RecordBatch, width: int | None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-step vectors of a batch of (id, vector), by width; those with a missing or non-finite entry are left out."""
    ids, vectors = batch.column(0), batch.column(1)
    widths = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    for w in np.unique(widths) if width is None else [width]:
        if w <= 0:
            continue
        own = np.flatnonzero(widths == w)
        for rows in np.array_split(own, -(-len(own) // ROWS)) if len(own) else []:
            entries = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, w)
            fit = np.isfinite(entries).all(axis=1) & (np.abs(np.nan_to_num(entries)) < LARGEST / STEPS).all(axis=1)
            yield ids.take(pa.array(rows[fit])), np.floor(STEPS * entries[fit]).astype(np.int64) + OFFSET


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all vectors of what ``part`` gives for some of them: ``size`` numbers, whatever the number of vectors."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for _, steps in _steps(batch, width):
                total += part(steps).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["entry", "total"])

    rows = vectors.mapInArrow(sums, "entry bigint, total double").groupBy("entry").agg(F.sum("total").alias("total")).collect()
    out = np.zeros(size)
    for row in rows:
        out[row["entry"]] = row["total"]
    return out


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are smaller than ``shift``: the negative pivots of its LDLᵀ form less the shift."""
    left, negative = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        diagonal = np.abs(np.diagonal(left))
        at = int(diagonal.argmax())
        others = np.abs(left)
        np.fill_diagonal(others, 0)
        row, column = divmod(int(others.argmax()), len(left))
        if diagonal[at] >= PIVOT * others[row, column]:
            if diagonal[at] == 0:
                break
            pivot = [at]
            negative += int(left[at, at] < 0)
        else:  # such a pair of rows has one negative and one positive eigenvalue
            pivot = [row, column]
            negative += 1
        rest = np.delete(np.arange(len(left)), pivot)
        beside = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - beside @ np.linalg.solve(left[np.ix_(pivot, pivot)], beside.T)
    return negative


def _converged(matrix: np.ndarray, guess: float, found: list[np.ndarray], scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the eigenvalue ``guess``, at right angles to the vectors found before."""

    def unit(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            for other in found:
                v = v - other * (other @ v)
        return v / np.linalg.norm(v)

    vector = unit(np.random.default_rng(len(found)).standard_normal(len(matrix)))
    value, tiny = guess, scale * np.finfo(float).eps
    for step in range(40):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            vector = unit(np.linalg.solve(shifted, vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = unit(np.linalg.solve(shifted + tiny * np.eye(len(matrix)), vector))
        quotient = float(vector @ matrix @ vector)
        if step > 2 and np.linalg.norm(matrix @ vector - quotient * vector) <= 8 * len(matrix) * tiny:
            return quotient, vector
        if step >= 2:  # the first steps keep the shift, to settle on the eigenvalue next to it
            value = quotient
    return quotient, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Eigenvalues that are zero but for rounding are left out, so there may be fewer.
    """
    size, scale = len(matrix), float(np.abs(matrix).sum(axis=1).max(initial=0))
    values: list[float] = []
    vectors: list[np.ndarray] = []
    least = 4 * size * scale * np.finfo(float).eps
    for number in range(1, min(count, size) + 1):
        low, high = least, scale * (1 + 1e-9)
        if scale == 0 or size - eigenvalues_below(matrix, low) < number:
            break
        # Exactly ``number`` eigenvalues lie above low, and one fewer above high.
        above_low, above_high = size - eigenvalues_below(matrix, low), size - eigenvalues_below(matrix, high)
        while True:
            if above_low == number and above_high == number - 1 or high - low <= least:
                value, vector = _converged(matrix, (low + high) / 2, vectors, scale)
                if low - least <= value <= high + least or high - low <= least:
                    break
            middle = (low + high) / 2
            above = size - eigenvalues_below(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).T.reshape(size, len(values))


@dataclass
class Whitening:
    """What whitens vectors: their number and sums, the directions divided by their deviation, and the share of each."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    #: Largest entry by which the covariance of all whitened vectors differs from the identity.
    identity_error: float

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.sums / self.n) @ self.directions

    def deviations(self, steps: np.ndarray) -> pa.Array:
        """Per vector the exact sum of squares of n times its distance from the mean; null if it doesn't fit a long."""
        apart = self.n * steps - self.sums
        large = (apart.astype(float) ** 2).sum(axis=1) >= 2.0**63 * (1 - 1e-9)
        return pa.array((apart * apart).sum(axis=1), pa.int64(), mask=large)


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and exact sums of the vectors of the most frequent width (the greater one on a tie)."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, steps in _steps(batch, None):
                part = np.append(steps.sum(axis=0), len(steps))
                totals[len(part)] = totals.get(len(part), 0) + part
        for size, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, size - 1)), pa.array(np.arange(size)), pa.array(total, pa.int64())], ["width", "entry", "total"]
            )

    by_entry = vectors.mapInArrow(sums, "width bigint, entry bigint, total bigint").groupBy("width", "entry").agg(F.sum("total").alias("total"))
    by_entry = by_entry.persist()
    try:
        # The entry behind the last one counts the vectors.
        most = by_entry.filter("entry = width").orderBy(F.desc("total"), F.desc("width")).first()
        if most is None or not most["total"]:
            return 0, np.zeros(0, np.int64)
        sums_ = by_entry.filter((F.col("width") == most["width"]) & (F.col("entry") < F.col("width"))).orderBy("entry").collect()
        return most["total"], np.array([row["total"] for row in sums_], np.int64)
    finally:
        by_entry.unpersist()


def fit_whitening(vectors: DataFrame, key: str, vector: str, components: int = 8) -> Whitening:
    """Learns from all usable vectors how to turn them into at most ``components`` numbers of variance 1 that don't correlate."""
    table = vectors.select(key, vector)
    n, sums = _totals(table)
    width = len(sums)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)

    def products(steps: np.ndarray) -> np.ndarray:
        centred = steps - sums / n
        return centred.T @ centred

    covariance = _summed(table, width, products, width * width).reshape(width, width) / n
    covariance = (covariance + covariance.T) / 2
    values, directions = leading_eigenpairs(covariance, components)
    model = Whitening(n, sums, directions / np.sqrt(values), values / np.trace(covariance) if len(values) else values, 0.0)
    if len(values):

        def whitened_products(steps: np.ndarray) -> np.ndarray:
            whitened = model.apply(steps)
            return whitened.T @ whitened

        whitened = _summed(table, width, whitened_products, len(values) ** 2).reshape(len(values), -1) / n
        model.identity_error = float(np.abs(whitened - np.eye(len(values))).max())
    return model


def whitened(vectors: DataFrame, key: str, vector: str, components: int = 8) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    Vectors that are null or empty, hold a null or non-finite entry, or have
    another width than most are left out; repeated rows all count. There are
    fewer components than asked for if the vectors span fewer dimensions, and
    none, so no rows, if all of them are equal or there are none.
    """
    model = fit_whitening(vectors, key, vector, components)
    count = len(model.explained)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if count else ():
            for ids, steps in _steps(batch, len(model.sums)):
                each = pa.array(np.repeat(np.arange(len(steps)), count))
                columns = [
                    ids.take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(steps))),
                    pa.array(np.full(len(each), model.n)),
                    model.deviations(steps).take(each),
                    pa.array(model.apply(steps).ravel()),
                    pa.array(np.tile(model.explained, len(steps))),
                    pa.array(np.full(len(each), model.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema[key].dataType.simpleString()
    schema = f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    return vectors.select(key, vector).mapInArrow(rows, schema).withColumnRenamed("id", key)
