"""Phrases against a plain count of all runs of up to four words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from gridcast.llm.phrases import collocations

SCHEMA = "doc_id bigint, text string, lang string"


def brute_force(rows: list[tuple], least: int, top: int) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * phrases[p[i : i + k]]}
        ranked = []
        for phrase in phrases.keys() - inside:
            a = phrases[phrase]
            score, cut = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _found(spark, rows, **options) -> list[tuple]:
    return sorted(tuple(r) for r in collocations(spark.createDataFrame(rows, SCHEMA), "text", "lang", **options).collect())


def test_equals_brute_force(spark):
    rng = random.Random(4)
    vocabulary = ["the", "Grid", "price", "fell", "é", "wind\x1c", "a.b", "rise", "zone"]
    rows = [
        (i, "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", " ", ", ", "\n", "!"]) for _ in range(rng.randrange(40))), rng.choice(["en", "de", None]))
        for i in range(150)
    ]
    rows += [(900 + i, "day ahead market price zone", "en") for i in range(40)]  # copies of one passage
    rows += [(1000, None, "en"), (1001, "", None), (1001, " \t\n", "fr"), (1002, "word " * 5000, "fr")]
    for top in (2000, 5):
        assert _found(spark, rows, least=12, top=top) == brute_force(rows, 12, top)


def test_no_phrases(spark):
    assert _found(spark, [(1, "one two three", "en")]) == []
    assert collocations(spark.createDataFrame([], SCHEMA), "text", "lang").count() == 0
