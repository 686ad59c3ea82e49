"""Headlines matched to price events against a comparison of all pairs, and the store of analyst replies."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from gridcast.jobs import news
from gridcast.operators import retrieval


def letters(df):
    """A caller's encoder: how often a few letters occur."""
    counts = [F.length(F.regexp_replace("text_context", f"[^{c}]", "")).cast("float") for c in "aeinst079"]
    return df.withColumn("vector", F.array(*counts))


@pytest.mark.parametrize("encode", [news.embed_words, letters])
def test_matches_equal_brute_force(spark, monkeypatch, encode):
    monkeypatch.setattr(retrieval, "BLOCK_ROWS", 40)  # several blocks on both sides
    d = data_dir("sf0.001")
    found = news.match_news_to_events(spark, d, encode=encode).collect()
    assert len(found) == news.land_news_headlines(spark, d).count() > 0
    index = sorted(news.event_narratives_index(spark, d, encode).collect(), key=lambda e: e.ts)
    for row in found:
        own = [e for e in index if e.zone == row.zone]
        distances = [float(np.sqrt(((np.array(e.vector, float) - np.array(row.vector, float)) ** 2).sum())) for e in own]
        best = sorted((round(x, 9), e.ts) for x, e in zip(distances, own))[:3]
        assert [(round(m.distance, 9), m.ts) for m in row.matches] == best
        assert len(row.matches) == min(3, len(own))


def test_other_zones_and_repeats(spark):
    index = spark.sql("""SELECT zone, ts, text_context, CAST(vector AS ARRAY<FLOAT>) AS vector FROM VALUES
        ('A', TIMESTAMP_NTZ'2025-01-02', 'late', array(1.0, 0.0)), ('A', TIMESTAMP_NTZ'2025-01-01', 'early', array(1.0, 0.0)),
        ('B', TIMESTAMP_NTZ'2025-01-01', 'other', array(0.0, 0.0)) AS t(zone, ts, text_context, vector)""")
    queries = spark.createDataFrame([("A", "q", [0.0, 0.0]), ("C", "q", [0.0, 0.0])], "zone string, query string, vector array<float>")
    [row] = retrieval.nearest_in_zone(queries, index).collect()
    assert row.zone == "A" and [m.text_context for m in row.matches] == ["early", "late"]


def test_word_vectors(spark):
    texts = spark.createDataFrame([("Gas price, up!",), ("up: GAS price",), ("wind",), ("",), (None,)], "text_context string")
    one, same, other, empty, none = [np.array(r.vector) for r in news.embed_words(texts).collect()]
    assert (one == same).all() and abs(np.linalg.norm(one) - 1) < 1e-6 and one @ other < 0.5
    assert len(one) == news.WORD_BUCKETS and not empty.any() and not none.any()


def test_only_new_prompts_are_sent(spark):
    folder = tempfile.mkdtemp(prefix="replies-")
    prompts = spark.createDataFrame([("A", "one"), ("B", "one"), ("C", "fails")], "zone string, prompt string")

    def first(prompt):
        if prompt == "fails":
            raise TimeoutError
        return f"first {prompt}"

    def second(prompt):
        return f"second {prompt}"

    def replies(analyst):
        return {r.zone: (r.analysis, r.answered) for r in news.answered(prompts, f"{folder}/replies", analyst).collect()}

    assert replies(first) == {"A": ("first one", True), "B": ("first one", True), "C": (news.FALLBACK_REPLY, False)}
    assert replies(second) == {"A": ("first one", True), "B": ("first one", True), "C": ("second fails", True)}
