"""Fingerprints against a plain count of bits, and their groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from gridcast.llm.components import components
from gridcast.llm.simhash import BLOCK, CODE, THRESHOLD, anchors, near_links, simhash, simhash_groups


def _groups(prints: dict[int, int]) -> dict[int, int]:
    """Brute force: each id's smallest reachable id, by fingerprints at most two bits apart."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            low = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= THRESHOLD)
            changed |= low < group[i]
            group[i] = min(group[i], low)
    return group


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def test_codes_are_perfect():
    for code in CODE:
        assert (code.counts[0] == 1).all()


def test_near_fingerprints_meet_at_a_home():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 63, 50).astype(np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 2, replace=False)) for _ in one], np.uint64)
    which, anchor, home = anchors(one)
    other, near, _ = anchors(one ^ flips)
    assert np.bincount(which[home]).tolist() == [1] * len(one)
    for i in range(len(one)):
        assert anchor[home & (which == i)][0] in near[other == i]


@pytest.mark.parametrize("crowd", [0, 120])
def test_links_join_what_all_pairs_join(spark, crowd):
    """``crowd``: fingerprints made up within a few low bits, so that many meet at one anchor."""
    rng = random.Random(crowd)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in prints for _ in range(2)]
    prints += [prints[0] ^ rng.getrandbits(7) << 57 for _ in range(crowd)]
    by_id = dict(enumerate(dict.fromkeys(prints)))
    rows = spark.createDataFrame([(_signed(p), i) for i, p in by_id.items()], "print bigint, id bigint")
    found = {row.node: row.component for row in components(near_links(rows)).collect()}
    assert {i: found.get(i, i) for i in by_id} == _groups(by_id)


def test_documents_with_odd_rows(spark):
    # Made-up texts: equal but for case and white space, empty, null, one word, and a document without an id.
    rows = [(7, "Storm over THE sea tonight"), (3, "storm  over the\tsea\ntonight"), (9, ""), (4, None), (5, " \n"), (6, "one"), (None, "one")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {row.doc_id: (row["print"], row.group_id) for row in simhash_groups(documents, "doc_id", "text").collect()}
    assert len(found) == len(rows)
    assert found[7] == found[3] == (_signed(simhash(b"storm over the sea tonight")), 3)
    assert found[9] == found[4] == found[5] == (0, 4)
    assert found[None] == (found[6][0], None)
    assert simhash_groups(documents.limit(0), "doc_id", "text").count() == 0


def test_hash_is_that_of_the_shingle(spark):
    text = "ä one TWO"
    [row] = spark.sql(f"SELECT xxhash64('{text.replace('TWO', 'two')}') AS h").collect()
    assert _signed(simhash(text.encode())) == row.h


def test_long_text_in_blocks_equals_whole():
    words = [b"w%d" % (i * i % 977) for i in range(BLOCK + 5)]
    counts = np.zeros(64, int)
    for i in range(len(words) - 2):
        h = xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        counts += [h >> b & 1 for b in range(64)]
    assert simhash(b" ".join(words)) == sum(1 << b for b in range(64) if 2 * counts[b] > len(words) - 2)
