"""Document quality from learned embeddings of words, word pairs and character n-grams.

Letter case and punctuation count, as shouting and symbol runs mark junk. See
``subword`` for how the vectors and the softmax are trained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridcast.llm import subword

FEATURES = subword.Features(sizes=(3, 4), words=(1, 2), lower=False)


def fit_quality(
    rows: DataFrame, text: str, label: str, labels: DataFrame | None = None, key: str | None = None
) -> subword.SubwordModel:
    """Learns from a bounded sample of ``rows``; ``label`` is 1 for good texts, 0 for others, null if unknown.

    ``label`` may lie in a table of its own, ``labels``, which is joined by ``key``.
    """
    return subword.fit(FEATURES, rows, text, label, labels, key)
