"""Phrases of words that stand together more often than their parts would, from a weighted de Bruijn graph.

Texts are cut into pieces at punctuation and line ends. The edges of the graph
are runs of four words: each leads from its first three words to its last three,
and weighs as much as it occurs. Where a piece ends, a shorter run stands in for
the edges that would have followed. So every word begins exactly one run, and
shorter phrases needn't be counted in the texts: a phrase occurs as often as all
runs that begin with it together, which is the flow through its node.

Most runs of four words occur once and can't matter. A table of fixed size,
filled in a first pass, tells which runs may be frequent enough for a phrase;
those that are not are cut to the longest beginning that may be. That changes no
reported count. In a corpus of many billions of words the table fills up and
cuts less, so more runs are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import stored
from gridcast.llm.textbytes import IS_SPACE, TextBytes, mix, text_slices

LONGEST = 4
#: Lower case, tabs as spaces, and every end of a piece as a line feed.
PIECES = bytes.maketrans(b".,;:!?\v\f\r\t" + bytes(range(65, 91)), b"\n" * 9 + b" " + bytes(range(97, 123)))
#: The table of runs has 2^26 places in 1024 parts.
PLACE_BITS, PART_BITS = 26, 16
#: A text is looked at in pieces of about this many bytes.
SLICE = 4 << 20


class Words:
    """The words of some texts end to end: where they begin and end, a hash of each, and whether a piece goes on behind it."""

    def __init__(self, texts: list[bytes]) -> None:
        laid = TextBytes([t.translate(PIECES) for t in texts], lower=False)
        self.hashes, _ = laid.words()
        self.data = laid.data[: laid.size].tobytes()
        space = IS_SPACE[laid.data[: laid.size]]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], space])))
        self.starts, self.ends = edges[::2], edges[1::2]
        breaks = np.concatenate([[0], np.cumsum(laid.data[: laid.size] == 10)])
        self.goes_on = np.zeros(len(self.starts), bool)
        self.goes_on[:-1] = breaks[self.starts[1:]] == breaks[self.ends[:-1]]

    def places(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of one word, of two and so on: their places in the table, and which words begin such a run."""
        run, whole = self.hashes, np.ones(len(self.hashes), bool)
        for ahead in range(LONGEST):
            if ahead:
                run = mix(run * np.uint64(3) + np.append(self.hashes[ahead:], np.zeros(ahead, np.uint64))[: len(run)])
                whole = whole & np.append(self.goes_on[ahead - 1 :], np.zeros(ahead - 1, bool))[: len(run)]
            yield (run >> np.uint64(64 - PLACE_BITS)).astype(np.int64), whole


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """The words of a batch of (language, text), by language."""
    languages, texts = pc.fill_null(batch.column(0), "und"), batch.column(1)
    for language in pc.unique(languages):
        for _, run in text_slices(texts.filter(pc.equal(languages, language)), SLICE):
            yield language.as_py(), Words(run)


def frequent_places(texts: DataFrame, least: int) -> np.ndarray:
    """Bits of the places at which runs may occur ``least`` times; no run that does is missing.

    Each task counts up to ``least`` (255 at most) in a table of fixed size; the
    tables are summed up part by part.
    """
    least = min(least, 255)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << PLACE_BITS, np.uint8)
        for batch in batches:
            for _, words in _slices(batch):
                for place, whole in words.places():
                    places, counts = np.unique(place[whole], return_counts=True)
                    table[places] = np.minimum(table[places] + counts, least)
        for part, places in enumerate(table.reshape(-1, 1 << PART_BITS)):
            if places.any():
                packed = pa.compress(places.tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([packed], pa.binary())], ["part", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, np.zeros(1 << PART_BITS, np.int64)

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.packbits(total >= least).tobytes()])], ["part", "bits"])

        for batch in batches:
            for key, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if key != part:
                    if part is not None:
                        yield row()
                    part, total[:] = key, 0
                total += np.frombuffer(pa.decompress(packed.as_buffer(), 1 << PART_BITS, "zstd"), np.uint8)
        if part is not None:
            yield row()

    tables = texts.mapInArrow(counted, "part bigint, counts binary").repartition("part").sortWithinPartitions("part")
    bits = np.zeros((1 << PLACE_BITS - PART_BITS, 1 << PART_BITS - 3), np.uint8)
    for row in tables.mapInArrow(summed, "part bigint, bits binary").collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def runs(texts: DataFrame, least: int) -> DataFrame:
    """The edges of the graph and the shorter runs at ends, as (lang, phrase, words, total).

    Words that are rarer than ``least`` begin the empty run: they can't be in a phrase, but count as words.
    """
    places = texts.sparkSession.sparkContext.broadcast(frequent_places(texts, least).tobytes())  # always 8 MB

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(places.value, np.uint8)
        for batch in batches:
            for language, words in _slices(batch):
                length, frequent = np.zeros(len(words.starts), np.int64), np.ones(len(words.starts), bool)
                for place, whole in words.places():
                    frequent &= whole & (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
                    length += frequent
                own = np.flatnonzero(length)
                ends = words.ends[own + length[own] - 1]
                data = words.data
                found = Counter(zip([data[a:b] for a, b in zip(words.starts[own].tolist(), ends.tolist(), strict=True)], length[own].tolist(), strict=True))
                if len(length) > len(own):
                    found[b"", 0] = len(length) - len(own)
                phrases = [b" ".join(p.split()) for p, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([language] * len(found)), pa.array(phrases, pa.binary()).cast(pa.string()),
                        pa.array([n for _, n in found], pa.int32()), pa.array(list(found.values()), pa.int64()),
                    ],
                    ["lang", "phrase", "words", "total"],
                )

    return texts.mapInArrow(counted, "lang string, phrase string, words int, total bigint").groupBy("lang", "phrase", "words").agg(F.sum("total").alias("total"))


def _words(phrase: str, count: Column) -> Column:
    """The first words of a phrase, or the last ones if ``count`` is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), count)


def flows(edges: DataFrame, least: int) -> DataFrame:
    """How often every phrase of up to four words occurs, of those that occur ``least`` times.

    Level by level, what flows through a node is what its outgoing edges carry and what ends there.
    """
    longer, levels = edges.filter(F.col("words") == LONGEST).select("lang", "phrase", "total"), []
    for words in range(LONGEST, 0, -1):
        if words < LONGEST:
            begun = longer.select("lang", F.substring_index("phrase", " ", words).alias("phrase"), "total")
            ended = edges.filter(F.col("words") == words).select("lang", "phrase", "total")
            longer = stored(begun.unionByName(ended).groupBy("lang", "phrase").agg(F.sum("total").alias("total")), f"flow-{words}")
        levels.append(longer.filter(F.col("total") >= least).select("lang", "phrase", F.lit(words).alias("words"), "total"))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def absorbed(nodes: DataFrame, percent: int) -> DataFrame:
    """The phrases (lang, phrase) that the graph's compaction takes up: ``percent`` of their flow takes one edge, before or after them.

    A longer phrase can't occur more often than the one-word extensions inside
    it, so looking at those settles whether any longer phrase takes one up.
    """
    inner = F.array(_words("phrase", F.col("words") - 1), _words("phrase", 1 - F.col("words")))
    inside = nodes.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("total").alias("edge"))
    widest = inside.groupBy("lang", "phrase").agg(F.max("edge").alias("edge"))
    wide = F.col("edge").cast("decimal(20,0)") * 100 >= F.col("total").cast("decimal(20,0)") * percent
    return nodes.join(widest, ["lang", "phrase"]).filter(wide).select("lang", "phrase")


def collocations(documents: DataFrame, text: str, lang: str, least: int = 30, percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language that stand together most firmly, ranked from 1.

    A phrase occurs ``a`` times, at least ``least``; cut in two at its weakest
    place, its parts occur ``l`` and ``r`` times, and its score is
    2000000 a / (l + r). Phrases that a longer one contains in ``percent`` of
    their occurrences are left out. ``n`` counts all words of the language. A
    null language is ``und``; null and empty texts have no words; repeated rows
    count each time. Ties in score go to the more frequent phrase, then to the
    first in byte order.
    """
    texts = documents.select(F.col(lang).cast("string").alias("lang"), text)
    edges = stored(runs(texts, least), "word-runs")
    nodes = stored(flows(edges, least), "phrases")
    words = edges.groupBy("lang").agg(F.sum("total").alias("n"))
    kept = nodes.filter("words > 1").join(absorbed(nodes, percent), ["lang", "phrase"], "left_anti")
    cuts = kept.select("lang", "phrase", "words", F.col("total").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _words("phrase", F.col("cut")).alias("head"), _words("phrase", F.col("cut") - F.col("words")).alias("tail")
    )
    parts = nodes.select("lang", "phrase", "total")
    both = cuts.join(parts.toDF("lang", "head", "l"), ["lang", "head"]).join(parts.toDF("lang", "tail", "r"), ["lang", "tail"])
    exact = {c: F.col(c).cast("decimal(20,0)") for c in "alr"}
    scored = both.withColumn("score", F.call_function("div", exact["a"] * 2_000_000, exact["l"] + exact["r"]))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("w")).select("lang", "phrase", "w.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
