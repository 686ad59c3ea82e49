"""Packing against the bound on the number of sequences, tokens by round trip, mixing against its targets."""

import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import source_weights
from gridcast.llm.mixing import mix, repeated
from gridcast.llm.packing import pack, plan, tokenised_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_plan_places_every_piece_once_without_overlap():
    rng = np.random.default_rng(4)
    for size in (10, 64, 500):
        counts = Counter(rng.integers(1, size + 1, 400).tolist())
        used, placed = Counter(), Counter()
        for length, first, many, sequence, _ in plan(counts, size).tolist():
            assert first == placed[length]
            placed[length] += many
            for k in range(many):
                used[sequence + k] += length
        assert placed == counts and max(used.values()) <= size
        assert len(used) <= 1.1 * sum(k * n for k, n in counts.items()) / size + 1


def test_pieces_are_the_tokenizers_ids_and_fill_sequences(spark):
    # Made-up texts; the last holds control characters that are no white space to the tokenizer.
    texts = ["The naïve, ΑΣ fox's 42 tests!! " * 9, "", None, "a b\x0bc", "x" * 300, "<|endoftext|> it's", "a\x1cb \x1d c\x1e\x1f\u2003d"]
    documents = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    pieces = tokenised_pieces(documents, "doc_id", "text", VOCABULARY, 32).cache()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    want = Counter()
    for key, text in documents.collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.update((key, n, at, len(ids[at : at + 32]), zlib.crc32(ids[at : at + 32].tobytes())) for n, at in enumerate(range(0, len(ids), 32)))
    assert Counter(map(tuple, pieces.collect())) == want
    packed = pack(pieces, 32).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"), F.countDistinct("offset").alias("k"), F.count("*").alias("all"))
    assert all(r.n == r.end <= 32 and r.k == r.all for r in packed.collect())
    assert pack(pieces.limit(0), 32).count() == 0


def test_sources_meet_their_targets(spark):
    # Sizes 400, 4000, 2000 and 600 with weights 3, 1, 2, 3: two reach twice their size, the others share what is left.
    rows = [(n, "w " * 4, "abcd"[k]) for k, many in enumerate((100, 1000, 500, 150)) for n in range(k * 10000, k * 10000 + many)]
    rows += [(99999, None, None)]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "id long, text string, source string, copies int").drop("copies")
    mixed = mix(documents, "id", "text", "source")
    by = {r.source: r for r in mixed.groupBy("source").agg(F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()}
    left = 1.5 * 7000 - 2 * 1000
    assert [round(by[s].target) for s in "abcd"] == [800, round(max(left / 3, left - 4000)), 4000, 1200]
    assert all(abs(by[s].taken - by[s].target) <= 0.1 * by[s].target and by[s].most <= 2 for s in "abcd") and by[None].taken == 0
    assert repeated(mixed, ["id", "source"]).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix(documents.limit(0), "id", "text", "source").count() == 0


def test_mixing_keeps_columns_with_the_names_of_its_own(spark):
    rows = [(n, "a b", "s", "mine", "kept", 7, n) for n in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, target string, source_size string, copies int, copy long")
    mixed = source_weights(spark, documents, "")
    assert mixed.columns == documents.columns and mixed.count() > 40
    assert {(r.target, r.source_size, r.copies, r.copy == r.doc_id) for r in mixed.collect()} == {("mine", "kept", 7, True)}
    assert mix(documents, "doc_id", "text", "source").agg(F.sum("copies")).first()[0] == mixed.count()
