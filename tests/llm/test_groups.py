"""Exact and near duplicates, and the components that join them."""

import hashlib
import random
from collections import Counter

import numpy as np

from corpus_pipeline import exact_copies, near_copies
from gridcast.llm import near_dedup
from gridcast.llm.components import components
from gridcast.llm.exact_dedup import CuckooIndex, exact_groups
from gridcast.llm.near_dedup import alignment_distance, most_in_common, near_groups
from gridcast.llm.jobs import document_fingerprints, near_duplicates


def test_index_matches_a_dict_through_growth_and_removal():
    index, plain, rng = CuckooIndex(buckets=2), {}, np.random.default_rng(1)
    for n in rng.integers(0, 900, 6000).tolist():
        digest = hashlib.sha256(str(n).encode()).digest()
        if n % 3 and digest in plain:
            assert index.remove(digest)
            del plain[digest]
        else:
            index.put(digest, n)
            plain[digest] = n
    assert dict(index.items()) == plain and index.live == len(plain)
    assert not index.remove(hashlib.sha256(b"never added").digest())


def test_longest_text_then_smallest_key_stays(spark):
    rows = [(5, "a b"), (3, "ab"), (4, "a\tb"), (7, None), (6, " \n"), (1, "c"), (None, "c")]
    found = {r.id: (r.keep_id, r.group_size) for r in exact_groups(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()}
    assert found == {5: (4, 3), 3: (4, 3), 4: (4, 3), 7: (6, 2), 6: (6, 2), 1: (1, 2), None: (1, 2)}
    assert exact_groups(spark.createDataFrame([], "id long, text string"), "id", "text").count() == 0


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_banded_alignment_matches_the_full_table():
    rng = np.random.default_rng(2)
    for _ in range(500):
        a, b = (rng.integers(0, 4, rng.integers(0, 12)).astype(np.uint64) for _ in "ab")
        most = int(rng.integers(0, 8))
        assert alignment_distance(a, b, most) == min(plain_distance(a, b), most + 1)


def test_near_copies_share_a_group_and_shared_passages_do_not(spark):
    # Invented words: a text, copies with a few words changed, and texts that only share a long passage.
    rng = np.random.default_rng(3)
    words = [f"w{n}" for n in range(5000)]
    text = rng.choice(words, 300).tolist()
    passage = rng.choice(words, 100).tolist()
    rows = [(10, " ".join(text))]
    for key in range(11, 31):
        copy = text.copy()
        for at in rng.integers(0, 300, 5):
            copy[at] = "changed"
        rows.append((key, " ".join(copy[2:])))
    rows += [(key, " ".join([*passage, *rng.choice(words, 120)])) for key in range(40, 60)]
    rows += [(1, None), (2, ""), (3, "one two"), (4, "One  two"), (None, "one two")]
    frame = spark.createDataFrame([(k, t, "x") for k, t in rows], "id long, text string, bucket string")
    found = {r.id: r.group_id for r in near_groups(frame, "id", "text").collect()}
    assert {found[k] for k in range(10, 31)} == {10}
    assert all(found[k] == k for k in range(40, 60))
    assert (found[1], found[2], found[3], found[4]) == (1, 1, 3, 3) and None not in found
    assert near_groups(frame.limit(0), "id", "text").count() == 0


def test_components_of_a_long_chain(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, 101), (7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: 0 for n in range(41)} | {100: 100, 101: 100}


def test_documents_without_an_id_are_kept(spark, tmp_path):
    rows = [(1, "a b c d"), (2, "a b c d"), (3, "e f g h"), (None, "i j k l"), (None, "m n o p")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    for stage in (exact_copies, near_copies):
        assert sorted(r.text for r in stage(spark, documents, str(tmp_path)).collect()) == ["a b c d", "e f g h", "i j k l", "m n o p"]
    assert sum(r.doc_id is None and r.kept for r in near_duplicates(spark, str(tmp_path)).collect()) == 2
    prints = document_fingerprints(spark, str(tmp_path)).collect()
    assert len(prints) == 5 and [r.near_next for r in prints if r.doc_id is None] == [None, None]


def test_texts_with_many_changed_words_are_found(spark):
    """Made-up texts of 200 words and a copy of each in which a share of the words, just within the threshold, is replaced."""
    rng = random.Random(8)

    def word():
        return "".join(rng.choices("abcdefgh", k=6))

    for share in (0.1, 0.19):
        rows = []
        for pair in range(60):
            words = [word() for _ in range(200)]
            rows.append((2 * pair, " ".join(words)))
            for at in rng.sample(range(200), int(200 * share)):
                words[at] = word()
            rows.append((2 * pair + 1, " ".join(words)))
        groups = {r.id: r.group_id for r in near_groups(spark.createDataFrame(rows, "id bigint, text string"), "id", "text").collect()}
        assert sum(groups[i] == groups[i + 1] for i in range(0, 120, 2)) >= 54
        assert all(groups[i] in (i, i - i % 2) for i in groups)


def test_no_pair_of_a_crowded_bucket_is_left_out(spark, monkeypatch):
    """Made-up texts that all share a passage; a quarter of them are also copies of another one with 38 of 200 words changed."""
    rng = np.random.default_rng(5)
    words = [f"w{n}" for n in range(5000)]
    passage = rng.choice(words, 100).tolist()
    own = {key: rng.choice(words, 100).tolist() for key in range(400)}
    for key in range(300, 400):
        for at in rng.permutation(100)[:62]:
            own[key][at] = own[key - 100][at]
    frame = spark.createDataFrame([(key, " ".join([*passage, *rest])) for key, rest in own.items()], "id long, text string")
    for together in (near_dedup.WORDS_TOGETHER, 20_000):
        monkeypatch.setattr(near_dedup, "WORDS_TOGETHER", together)
        found = {r.id: r.group_id for r in near_groups(frame, "id", "text").collect()}
        assert found == {key: key - 100 if key >= 300 else key for key in own}


def test_words_in_common_are_never_underrated():
    rng = np.random.default_rng(6)
    texts = [rng.integers(0, 30, n).astype(np.uint64) for n in (0, 1, 5, 40, 200, 90)]
    most = most_in_common(texts)
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            assert most[i, j] >= (Counter(a.tolist()) & Counter(b.tolist())).total()
