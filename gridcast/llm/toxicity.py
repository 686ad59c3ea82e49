"""Toxicity scores from character n-gram embeddings.

A text is the bag of the n-grams within its words, so an unseen misspelling
still shares most vectors with the word that it hides. See ``subword`` for how
the vectors and the softmax are trained.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm import subword

FEATURES = subword.Features(sizes=(3, 4, 5))


def fit_toxicity(
    rows: DataFrame, text: str, label: str, labels: DataFrame | None = None, key: str | None = None
) -> subword.SubwordModel:
    """Learns from a bounded sample of ``rows``; ``label`` is 1 for toxic texts, 0 for others, null if unknown.

    ``label`` may lie in a table of its own, ``labels``, which is joined by ``key``.
    """
    return subword.fit(FEATURES, rows, text, label, labels, key)


def class_share(model: subword.SubwordModel, text: Column, label: object = 1) -> Column:
    """The model's probability of ``label`` for each whole text; null counts as empty.

    0 if the training rows never had the label, and 1 if they had no other.
    """

    @F.arrow_udf("double")
    def share(texts: pa.Array) -> pa.Array:
        if label not in model.classes:
            return pa.array([0.0] * len(texts), pa.float64())
        return pa.array(model.probabilities(texts)[:, model.classes.index(label)])

    return share(text)
