"""Classifiers by held-out accuracy, the language model by its probabilities, fingerprints and chat views by plain Python."""

import math
import random

from pyspark.sql import functions as F

from gridcast.llm import perplexity
from gridcast.llm.chat import perspectives
from gridcast.llm.fingerprints import containment, fingerprint, likeness, merge, word_hashes
from gridcast.llm.language import codewords, fit_languages, identify
from gridcast.llm.samples import joined_sample, labelled_sample
from gridcast.llm.toxicity import class_share, fit_toxicity


def sentences(rng, syllables, many, extra=()):
    """Invented words of the given syllables, with an extra word in about one of ten."""
    def word():
        return rng.choice(extra) if extra and rng.random() < 0.1 else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    return [" ".join(word() for _ in range(60)) for _ in range(many)]


def test_toxicity_finds_unseen_misspellings(spark):
    # The marked words are made up for the test.
    rng = random.Random(5)
    rows = [(t, 0) for t in sentences(rng, ["ta", "re", "mi", "so"], 400)] + [(t, 1) for t in sentences(rng, ["ta", "re", "mi", "so"], 400, ["grumblefrotz"])]
    model = fit_toxicity(spark.createDataFrame([*rows, (None, 0), ("x", None)], "text string, label int"), "text", "label")
    new = [(t, 0) for t in sentences(rng, ["ta", "re", "mi", "so"], 50)] + [(t, 1) for t in sentences(rng, ["ta", "re", "mi", "so"], 50, ["grumblefr0tz"])]
    found = spark.createDataFrame([*new, (None, 0), ("", 0)], "text string, label int").select("label", class_share(model, F.col("text")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert sum((r.score >= 0.5) == r.label for r in found) >= 0.95 * len(found)
    empty = fit_toxicity(spark.createDataFrame([], "text string, label int"), "text", "label")
    assert spark.createDataFrame([("a",)], "text string").select(class_share(empty, F.col("text"))).first()[0] == 0


def test_long_texts_and_frequent_labels_leave_room_in_a_sample(spark):
    rows = [("x" * n, "long") for n in (6401, 6500, 7000)] + [(f"{n:0100}", "often") for n in range(200)] + [(f"r{n:099}", "rare") for n in range(5)]
    rows += [("y" * 5000, "often")]
    sample = labelled_sample(spark.createDataFrame(rows, "text string, label string"), "text", "label", 6400, 6400).to_pylist()
    drawn = [r["label"] for r in sample]
    assert drawn.count("rare") == 5 and drawn.count("often") == 59 and len(drawn) == 64
    # A label that has only long texts is still learnt from them.
    only = spark.createDataFrame([("x" * 3000, "a"), ("y" * 3000, "b")], "text string, label string")
    assert labelled_sample(only, "text", "label", 64, 6400).num_rows == 2


def test_language_codewords_and_held_out_accuracy(spark):
    for classes in (2, 4, 9):
        code = codewords(classes)
        assert min((code[a] != code[b]).sum() for a in range(classes) for b in range(a)) >= 1
    rng = random.Random(6)
    own = {"aa": ["ka", "ti"], "bb": ["lo", "mu"], "cc": ["ñe", "ßö"]}
    rows = [(t, k) for k, s in own.items() for t in sentences(rng, s, 40)]
    model = fit_languages(spark.createDataFrame([*rows, ("x", None)], "text string, lang string"), "text", "lang")
    new = [(t, k) for k, s in own.items() for t in sentences(rng, s, 20)] + [(None, "und"), ("", "und"), ("12 %", "und")]
    found = spark.createDataFrame(new, "text string, lang string").select("lang", identify(model, F.col("text")).alias("f")).collect()
    assert all(r.f.lang == r.lang and 0 <= r.f.score <= 1 for r in found)


def test_bigram_model_counts_and_scores(spark):
    texts = ["a b a b c", "a b", "b c a", None, "d a b a b"] * 3
    model = perplexity.train(spark.createDataFrame([(t,) for t in texts], "text string"), "text")
    assert model.train_tokens == 3 * (5 + 2 + 3 + 0 + 5 + 5) and model.train_words == 5

    def log(run):
        return model.scores([run])[0]

    # The first token is one of the four words, the end, or an unseen word: the second token's share doesn't matter.
    after_unseen = log(b"q q")[3] - log(b"q")[3]
    ends = log(b"")[3]
    starts = {w: log(w + b" q q")[3] - log(w + b" q")[3] for w in (b"a", b"b")}
    assert math.isclose(starts[b"a"], after_unseen) and math.isclose(starts[b"b"], after_unseen) and ends < 0
    seen = log(b"a b a b")
    assert seen[3] > seen[2] and tuple(seen[:2]) == (5, 5) and tuple(log(b"A zz")[:2]) == (3, 2)


def test_pairs_seen_once_are_part_of_the_model(spark):
    model = perplexity.train(spark.createDataFrame([("a b c d",), ("c a d b",)], "text string"), "text")
    # All words are equally frequent and follow equally many others, so only the pair a b, seen once, tells the texts apart.
    seen, unseen = (model.scores([text])[0][3] for text in (b"q a b q", b"q b a q"))
    assert seen > unseen + 0.05


def test_fingerprints_estimate_overlap(spark):
    rng = random.Random(7)
    words = [f"w{rng.randrange(10**6)}" for _ in range(8000)]
    rows = [(" ".join(words), " ".join(words[:2000])), ("a b", "a  b"), (None, "")]
    frame = spark.createDataFrame(rows, "a string, b string").withColumns({"wa": word_hashes(F.col("a")), "wb": word_hashes(F.col("b"))})
    both = frame.select(fingerprint(F.col("wa")).alias("a"), fingerprint(F.col("wb")).alias("b"))
    found = both.select(likeness(F.col("a"), F.col("b")), containment(F.col("b"), F.col("a"))).collect()
    assert abs(found[0][0] - 0.25) < 0.05 and found[0][1] == 1
    assert tuple(found[1]) == (1, 1) and tuple(found[2]) == (1, 1)


def test_short_texts_inside_longer_ones(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(200):
        words = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        rows.append((" ".join(words[20:29]), " ".join(words)))
    prints = spark.createDataFrame(rows, "a string, b string").select(F.monotonically_increasing_id().alias("n"), word_hashes(F.col("a")).alias("a"), word_hashes(F.col("b")).alias("b"))
    prints = prints.select("n", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    found = [r[0] for r in prints.select(containment(F.col("a"), F.col("b"))).collect()]
    assert set(found) == {1.0, None} and 50 < found.count(1.0) < 150
    # A text and a part of it have the fingerprint of the text.
    both = prints.select("n", "b", F.explode(F.array("a", "b")).alias("each")).groupBy("n").agg(F.first("b").alias("b"), merge(F.col("each")).alias("both"))
    assert both.filter("b != both").count() == 0


def test_every_speaker_is_the_assistant_once(spark):
    # A made-up conversation of three people.
    rows = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 3, None, "hey"), (1, 2, "bob", None), (2, None, "system", "x")]
    found = {r.participant: r for r in perspectives(spark.createDataFrame(rows, "c long, t long, who string, text string"), "c", "t", "who", "text").collect()}
    assert set(found) == {"ann", "bob", "unknown"}
    ann = found["ann"]
    assert ann.dialogue.startswith("<|system|system|>be kind<|end|>\n<|assistant|ann|>hi<|end|>\n<|user|bob|><|end|>\n")
    assert [ann.dialogue[m.start : m.start + m.length] for m in ann.masks if m.learn] == ["hi<|end|>"]
    assert len(found["bob"].masks) == 5


def test_silent_speakers_have_a_view_of_every_part(spark):
    # Made-up conversations; in the first, cat speaks only in the last part, and only the system in the one before.
    long = [(0, "ann", "hi"), (1, "bob", "hey"), (2, "system", "wait"), (4, "cat", "me too")]
    rows = [(key, *said) for key in (1, None) for said in long] + [(2, 0, "system", "x"), (2, 2, "system", "y")]
    found = perspectives(spark.createDataFrame(rows, "c long, t long, who string, text string"), "c", "t", "who", "text", together=2).collect()
    assert sorted((r.c or 0, r.part, r.participant) for r in found) == [(c, part, who) for c in (0, 1) for part in range(3) for who in ("ann", "bob", "cat")]
    first = next(r for r in found if (r.c, r.part, r.participant) == (1, 0, "cat"))
    for who in ("ann", "bob", "cat"):
        parts = sorted((r for r in found if (r.c, r.participant) == (1, who)), key=lambda r: r.part)
        assert [r.start for r in parts] == [len("".join(p.dialogue for p in parts[:k])) for k in range(3)]
    assert first.dialogue == "<|user|ann|>hi<|end|>\n<|user|bob|>hey<|end|>\n" and not any(m.learn for m in first.masks)


def test_labels_in_a_table_of_their_own(spark):
    rows = [(i, f"{i:0100}", "x") for i in range(200)] + [(500, "y" * 7000, "x"), (501, None, "x"), (502, "no label", "x"), (None, "no id", "x")]
    texts = spark.createDataFrame(rows, "id bigint, text string, label string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(500, 1), (501, 0), (502, None), (999, 1)], "id bigint, label int")
    sample = joined_sample(texts, labels, "id", "text", "label", 6400, 100_000).to_pylist()
    assert sorted((r["text"], r["label"]) for r in sample) == sorted([(f"{i:0100}", i % 2) for i in range(200)] + [("y" * 7000, 1), ("", 0)])
    few = joined_sample(texts, labels, "id", "text", "label", 6400, 6400).to_pylist()
    assert sum(len(r["text"]) for r in few) <= 6400 and {r["label"] for r in few} == {0, 1}
    assert joined_sample(texts, labels.limit(0), "id", "text", "label", 64, 6400).num_rows == 0
