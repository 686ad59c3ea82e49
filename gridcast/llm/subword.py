"""Supervised subword embeddings: hashed n-gram vectors, averaged per text, under a softmax.

The vectors and the softmax layer are trained together by stochastic gradient
descent in numpy on a bounded sample of labelled texts. As the average and the
layer are both linear, a trained model is folded into one number per hashed
n-gram and class, so scoring a text is a sum of table look-ups over all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.samples import joined_sample, labelled_sample
from gridcast.llm.textbytes import BLOCK, TextBytes, mix, text_slices


@dataclass(frozen=True)
class Features:
    """Which strings of a text get a vector: n-grams of ``sizes`` bytes within words, and runs of ``words`` words."""

    sizes: tuple[int, ...] = (3, 4, 5)
    words: tuple[int, ...] = ()
    bits: int = 18
    lower: bool = True

    def over(self, texts: TextBytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places (position in the bytes, ascending) and buckets, block by block."""
        for begin in range(0, texts.size, BLOCK):
            for n in self.sizes:
                yield texts.ngrams(n, self.bits, begin, begin + BLOCK)
        if self.words:
            hashes, first = texts.words()
            text_of = np.repeat(np.arange(len(texts.starts)), np.diff(first))
            run = np.zeros(len(hashes), np.uint64)
            for n in range(1, max(self.words) + 1):
                run = mix(run[: len(hashes) - n + 1] ^ hashes[n - 1 :]) + np.uint64(n)
                if n in self.words and len(run):
                    inside = text_of[: len(run)] == text_of[n - 1 :]
                    yield texts.starts[text_of[: len(run)][inside]], (run[inside] >> np.uint64(64 - self.bits)).astype(np.int64)


@dataclass
class SubwordModel:
    """``table``: for each bucket the logit it adds to each class; ``bias``: the logits of an empty text."""

    features: Features
    classes: list
    table: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row per text (null: empty), one column per class."""
        out = np.empty((len(texts), len(self.classes)))
        for rows, run in text_slices(texts):
            data = TextBytes(run, self.features.lower)
            logits, count = np.zeros((len(run), len(self.classes))), np.zeros(len(run))
            for at, bucket in self.features.over(data):
                logits += data.sums(at, self.table[bucket])
                count += data.sums(at, np.ones(len(at)))
            out[rows] = softmax(logits / np.maximum(count, 1)[:, None] + self.bias)
        return out


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def bags(features: Features, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct buckets and the share of its features in each."""
    out = []
    for _, run in text_slices(texts, 1):
        found = np.concatenate([b for _, b in features.over(TextBytes(run, features.lower))])
        bucket, count = np.unique(found, return_counts=True)
        out.append((bucket.astype(np.int32), (count / max(1, len(found))).astype(np.float32)))
    return out


def train(
    features: Features, texts: pa.Array, labels: list, size: int = 8, epochs: int = 12, rate: float = 0.5,
    gain: float = 30.0, batch: int = 32, seed: int = 7,
) -> SubwordModel:
    """Fits vectors of ``size`` numbers and the softmax over the labels found.

    Each step follows the gradient of a batch with Adagrad step sizes; ``gain``
    scales the averages, which are small in texts where few words matter. With
    one label, or none, every text gets that label (or an empty row).
    """
    classes = sorted(set(labels))
    k = len(classes)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1 / size, (1 << features.bits, size)).astype(np.float32)
    layer, bias = rng.normal(0, 1, (size, k)).astype(np.float32), np.zeros(k, np.float32)
    seen_v, seen_l, seen_b = np.full(len(vectors), 1e-6, np.float32), np.full_like(layer, 1e-6), np.full_like(bias, 1e-6)
    found = bags(features, texts)
    truth = np.eye(k, dtype=np.float32)[[classes.index(x) for x in labels]] if k else np.zeros((0, 0))
    for epoch in range(epochs if k > 1 else 0):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(found))
        for part in np.split(order, range(batch, len(order), batch)):
            bucket = np.concatenate([found[i][0] for i in part])
            share = np.concatenate([found[i][1] for i in part]) * gain
            row = np.repeat(np.arange(len(part)), [len(found[i][0]) for i in part])
            edge = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(part)))])
            total = np.concatenate([np.zeros((1, size)), np.cumsum(vectors[bucket] * share[:, None], axis=0, dtype=np.float64)])
            mean = (total[edge[1:]] - total[edge[:-1]]).astype(np.float32)
            error = (softmax(mean @ layer + bias) - truth[part]) / len(part)
            back = error @ layer.T
            used, where = np.unique(bucket, return_inverse=True)
            slope = np.stack([np.bincount(where, share * back[row, j], len(used)) for j in range(size)], axis=1)
            seen_v[used] += (slope**2).mean(axis=1)
            vectors[used] -= step * slope / np.sqrt(seen_v[used])[:, None]
            slope = mean.T @ error
            seen_l += slope**2
            layer -= step * slope / np.sqrt(seen_l)
            slope = error.sum(axis=0)
            seen_b += slope**2
            bias -= step * slope / np.sqrt(seen_b)
    return SubwordModel(features, classes, (gain * vectors @ layer).astype(np.float32), bias)


def fit(
    features: Features, rows: DataFrame, text: str, label: str, labels: DataFrame | None = None, key: str | None = None,
    per_label: int = 2000, max_chars: int = 16_000_000,
) -> SubwordModel:
    """Trains on a sample with as many texts of every label, then restores the labels' shares in ``rows``.

    See ``labelled_sample``. If ``labels`` (``key``, ``label``) is given, the rows' labels are looked up there.
    """
    if labels is None:
        labelled, sample = rows, labelled_sample(rows, text, label, per_label, max_chars)
    else:
        labelled, sample = rows.select(key).join(labels, key), joined_sample(rows, labels, key, text, label, per_label, max_chars)
    names = sample["label"].to_pylist()
    model = train(features, sample["text"].combine_chunks(), names, epochs=6)
    if len(model.classes) > 1:
        counts = dict(labelled.filter(F.col(label).isin(model.classes)).groupBy(label).count().collect())
        model.bias = model.bias + np.log([counts[x] / names.count(x) for x in model.classes])
    return model
