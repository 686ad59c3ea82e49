"""Near-duplicate groups by order min-hashing, verified by banded alignment.

A text's k-mers are its runs of three words, labelled by occurrence so that
repeats count: short enough that texts with a fifth of their words changed still
share some. Each of several sketches keeps the few k-mers that are smallest
under its own permutation, in the order in which they stand in the text. Texts
that share a sketch are candidates: they have common k-mers in a common order,
as texts a few edits apart do. A candidate counts once the word-by-word
alignment of both whole texts, within a band that the threshold allows, shows
that they are similar enough. All candidates are compared unless links have
joined them already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import components
from gridcast.llm.storage import stored
from gridcast.llm.textbytes import BLOCK, TextBytes, mix, text_slices

KMER, SKETCHES, KEPT = 3, 24, 2
#: Words of the texts that are compared with one another in one go; larger buckets are dealt out in parts of this size.
WORDS_TOGETHER = 200_000
#: Bins for each word of a text, and the most for all, in which the words of two texts are matched before they are aligned.
BINS_PER_WORD, MOST_BINS = 8, 1 << 16
#: Pairs of texts that are worth a task of their own.
ALIGNED_TOGETHER = 100
UNREACHED, WINDOW = -(1 << 40), 16
SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def order_sketches(words: np.ndarray) -> np.ndarray:
    """The sketches of a text, given its word hashes. A text of fewer than three words is one k-mer."""
    n = max(1, len(words) - KMER + 1)
    kmers = np.zeros(n, np.uint64)
    for k in range(min(KMER, len(words))):
        kmers = mix(kmers ^ words[k : k + n]) + np.uint64(1)
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    occurrence = np.empty(n, np.uint64)
    occurrence[order] = np.arange(n) - np.maximum.accumulate(np.where(first, np.arange(n), 0))
    kmers = mix(kmers + occurrence)
    if n <= KEPT:
        kept = np.tile(kmers, (SKETCHES, 1))
    else:
        together = max(1, BLOCK // n)
        kept = np.concatenate([_smallest(kmers, SEEDS[j : j + together, None]) for j in range(0, SKETCHES, together)])
    sketches = np.arange(SKETCHES, dtype=np.uint64)
    for column in kept.T:
        sketches = mix(sketches ^ column)
    return sketches


def _smallest(kmers: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each seed the k-mers that are smallest under its permutation, in text order."""
    values = (kmers ^ seeds) * seeds
    return kmers[np.sort(np.argpartition(values, KEPT, axis=1)[:, :KEPT], axis=1)]


def alignment_distance(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """The least number of words to insert, delete or replace between two texts, or ``most`` + 1 if it is more.

    Only the band of alignments that shift by at most ``most`` words is filled.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    start = differ[0] if len(differ) else short
    a, b = a[start:], b[start:]
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - short :][::-1] != b[len(b) - short :][::-1])
    end = differ[0] if len(differ) else short
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not len(a) or not len(b):
        return max(len(a), len(b))
    # reach[most + d]: how far in a the best alignment with so many edits gets on the diagonal where b is d words ahead.
    shift = np.arange(-most, most + 1)
    limit = np.minimum(len(a), len(b) - shift)
    reach = np.full(2 * most + 1, UNREACHED)
    ahead = np.arange(WINDOW)
    long_a, long_b = np.append(a, np.zeros(WINDOW, np.uint64)), np.append(b, np.zeros(WINDOW, np.uint64))
    for edits in range(most + 1):
        if edits:
            wide = np.concatenate([[UNREACHED], reach, [UNREACHED]])
            # Replace a word, leave one of a out, or leave one of b out.
            reach = np.minimum(np.maximum(np.maximum(wide[1:-1] + 1, wide[2:] + 1), wide[:-2]), limit)
        else:
            reach[most] = 0
        going = np.flatnonzero((reach >= 0) & (reach + shift >= 0) & (reach < limit))
        while len(going):
            at = reach[going][:, None] + ahead
            differ = long_a[at] != long_b[at + shift[going][:, None]]
            run = np.where(differ.any(axis=1), differ.argmax(axis=1), WINDOW)
            reach[going] = np.minimum(reach[going] + run, limit[going])
            going = going[(run == WINDOW) & (reach[going] < limit[going])]
        if reach[most + len(b) - len(a)] >= len(a):
            return edits
    return most + 1


def similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether the alignment leaves at least ``threshold`` of the longer text's words in place."""
    longer = max(len(a), len(b))
    most = int((1 - threshold) * longer + 1e-9)
    values, both = np.unique(np.concatenate([a, b]), return_inverse=True)
    common = np.minimum(np.bincount(both[: len(a)], minlength=len(values)), np.bincount(both[len(a) :], minlength=len(values)))
    # Every word of the longer text without a partner costs an edit, wherever it stands.
    if longer - common.sum() > most:
        return False
    if len(a) == len(b) and np.count_nonzero(a != b) <= most:
        return True
    return alignment_distance(a, b, most) <= most


def _words(texts: pa.Array) -> list[np.ndarray]:
    out = []
    for _, run in text_slices(texts):
        hashes, first = TextBytes(run).words()
        out += [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
    return out


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _words(batch.column(1))
        whole = [mix(np.array([len(w), *(w * (2 * np.arange(len(w), dtype=np.uint64) + np.uint64(1)))], np.uint64)).sum() for w in words]
        sketches = [order_sketches(w).view(np.int64) for w in words]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.array(whole, np.uint64).view(np.int64)), pa.array([len(w) for w in words], pa.int64()), pa.array(sketches, pa.list_(pa.int64()))],
            ["id", "whole", "words", "sketches"],
        )


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs (a, b) whose whole texts (id, text) are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [similar(x, y, threshold) for x, y in zip(_words(batch.column(2)), _words(batch.column(3)), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    pairs = stored(pairs, "pairs")
    first = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    # The texts are small beside the work of aligning them, so they are spread by number, not by size.
    tasks = min(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + pairs.count() // ALIGNED_TOGETHER)
    return both.select("a", "b", "text_a", "text_b").repartition(tasks).mapInArrow(check, "a bigint, b bigint")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows whose ``a`` and ``b`` aren't in one group yet."""
    a, b = (groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}")) for x in "ab")
    known = pairs.join(a, "a", "left").join(b, "b", "left")
    return known.filter(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select(pairs.columns)


def most_in_common(words: list[np.ndarray], some: np.ndarray | slice = slice(None)) -> np.ndarray:
    """For ``some`` of the texts and each of all a number of words that they have at most in common, repeats counted."""
    lengths = np.array([len(w) for w in words])
    bins = min(MOST_BINS, 1 << int(BINS_PER_WORD * lengths.max(initial=1)).bit_length())
    text, word = np.repeat(np.arange(len(words)), lengths), np.concatenate(words)
    order = np.lexsort((word, text))
    text, word = text[order], word[order]
    at = np.arange(len(word))
    first = np.concatenate([[True], (word[1:] != word[:-1]) | (text[1:] != text[:-1])])[: len(word)]
    occurrence = (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64)
    binned = (mix(word + occurrence) & np.uint64(bins - 1)).astype(np.int64)
    counts = np.bincount(text * bins + binned, minlength=len(words) * bins).reshape(-1, bins).astype(np.float32)
    return counts[some] @ counts.T


def joining_links(
    words: list[np.ndarray], ids: np.ndarray, groups: np.ndarray, sides: np.ndarray, buckets: list[np.ndarray], bucket: int, threshold: float
) -> Iterator[tuple[int, int]]:
    """Pairs of similar texts that join their groups, until no two similar texts are in different ones.

    If the texts come from two sides, only those of different sides are compared. Two texts with several
    ``buckets`` in common are compared in one of these alone, which their ids pick, so that the work is spread.
    """
    lengths, groups = np.array([len(w) for w in words]), groups.copy()
    # Of two texts in different groups one at least is outside the largest group.
    names, sizes = np.unique(groups, return_counts=True)
    outside = np.flatnonzero(groups != names[sizes.argmax()])
    longer = np.maximum.outer(lengths[outside], lengths)
    worthwhile = most_in_common(words, outside) >= longer - ((1 - threshold) * longer + 1e-9).astype(np.int64)
    worthwhile[:, outside] &= outside > outside[:, None]
    if sides.min() != sides.max():
        worthwhile &= sides[outside, None] != sides
    for i, may in zip(outside, worthwhile, strict=True):
        others = np.flatnonzero(may)
        while len(others := others[groups[others] != groups[i]]):
            j, others = others[0], others[1:]
            common = np.intersect1d(buckets[i], buckets[j], assume_unique=True)
            if common[(ids[i] ^ ids[j]) % len(common)] == bucket and similar(words[i], words[j], threshold):
                groups[groups == groups[j]] = groups[i]
                yield i, j


def _whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, in tables that don't cut the rows of one value."""
    begun = []
    for batch in batches:
        if batch.num_rows:
            meeting = batch.column(0).to_numpy()
            last = int(np.searchsorted(meeting, meeting[-1]))
            if last:
                yield pa.Table.from_batches([*begun, batch.slice(0, last)])
                begun = []
            begun.append(batch.slice(last))
    if begun:
        yield pa.Table.from_batches(begun)


def _starts(meeting: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1]])[: len(meeting)])


def _several_groups(rows: pa.Table) -> pa.Table:
    """The rows of those meetings whose texts aren't all in one group."""
    root, starts = rows["root"].to_numpy(), _starts(rows["meeting"].to_numpy())
    several = np.minimum.reduceat(root, starts) != np.maximum.reduceat(root, starts)
    return rows.filter(pa.array(np.repeat(several, np.diff([*starts, len(root)]))))


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts (id) of the buckets that hold several groups, each with its ``buckets``: in how many parts to compare them, and which they are.

    Of buckets with the same texts only one is kept.
    """
    several = members.join(_apart(members, groups).select("bucket").distinct(), "bucket", "left_semi")
    firsts = several.groupBy("bucket").agg(F.min("a").alias("id"), F.lit(0).cast("bigint").alias("words"))
    texts = stored(several.select("bucket", F.col("b").alias("id"), "words").unionByName(firsts), "unsettled-buckets")
    prints = [F.bit_xor(F.xxhash64("id", F.lit(n))).alias(f"print{n}") for n in range(2)]
    sizes = texts.groupBy("bucket").agg(F.greatest(F.ceil(F.sum("words") / WORDS_TOGETHER), F.lit(1)).alias("parts"), *prints)
    kept = sizes.groupBy("print0", "print1").agg(F.min("bucket").alias("bucket"), F.max("parts").alias("parts"))
    return texts.join(kept, "bucket").groupBy("id").agg(F.collect_list(F.struct("bucket", "parts")).alias("buckets"))


def _links_in_buckets(unsettled: DataFrame, groups: DataFrame, texts: DataFrame, threshold: float, largest: bool = False) -> DataFrame:
    """Links (a, b) that join the groups of similar texts wherever a bucket holds several groups.

    Every two texts of a bucket meet in one task, unless they are in one group
    already. The parts of a large bucket meet two by two, each time in another
    task. With ``largest``, each text only meets its own part of its largest bucket.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in filter(len, map(_several_groups, _whole_meetings(batches))):
            meeting, bucket, side, ids, root = (rows.column(n).to_numpy() for n in range(5))
            buckets = [np.array(b, np.int64) for b in rows.column(5).to_pylist()]
            words = [w for chunk in rows.column(6).chunks for w in _words(chunk)]
            starts = _starts(meeting)
            links = [
                (ids[start + i], ids[start + j])
                for start, end in zip(starts, [*starts[1:], len(ids)], strict=True)
                for i, j in joining_links(words[start:end], ids[start:end], root[start:end], side[start:end], buckets[start:end], bucket[start], threshold)
            ]
            yield pa.RecordBatch.from_arrays([pa.array([link[n] for link in links], pa.int64()) for n in range(2)], ["a", "b"])

    if largest:
        most = F.array_max(F.transform("buckets", lambda b: F.struct(b["parts"], b["bucket"])))
        unsettled = unsettled.select("id", F.array(F.struct(most["bucket"].alias("bucket"), most["parts"].alias("parts"))).alias("buckets"))
    roots = groups.select(F.col("node").alias("id"), F.col("component").alias("root"))
    known = unsettled.join(roots, "id", "left").join(texts, "id").withColumn("root", F.coalesce("root", "id"))
    dealt = known.select("*", F.explode("buckets").alias("in")).withColumn("side", F.pmod(F.xxhash64("id"), "in.parts"))
    others = F.array("side") if largest else F.sequence(F.lit(0).cast("bigint"), F.col("in.parts") - 1)
    rows = dealt.withColumn("other", F.explode(others)).select(
        F.xxhash64("in.bucket", F.least("side", "other"), F.greatest("side", "other")).alias("meeting"),
        "in.bucket", "side", "id", "root", F.col("buckets.bucket").alias("buckets"), "text",
    )
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a bigint, b bigint")


def near_groups(documents: DataFrame, key: str, text: str, threshold: float = 0.8) -> DataFrame:
    """One row per document: its key and ``group_id``, the smallest key of its near-duplicate group.

    Texts are compared as words, letter case of A-Z and white space aside; a
    null text is empty. Texts with equal words are one text from the start.
    Each text is first compared with the earliest of those that share a sketch
    with it. Then all texts of a bucket, those that share one sketch, are compared
    with one another unless links have joined them already. ``key``
    must be an integer; rows with a null key are left out.
    """
    texts = documents.filter(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    sketched = stored(texts.mapInArrow(_sketched, "id bigint, whole bigint, words bigint, sketches array<bigint>"), "sketches")
    distinct = stored(sketched.groupBy("whole").agg(F.min("id").alias("id"), F.min("words").alias("words"), F.min("sketches").alias("sketches")), "distinct-texts")
    # Texts are similar only if their lengths are; any two such lengths have one of their two classes in common.
    length = F.floor(F.log(F.greatest("words", F.lit(1))) / -math.log(threshold - 1e-6)) if threshold < 1 else F.col("words")
    buckets = distinct.select("id", "words", length.alias("class"), F.explode("sketches").alias("sketch")).select(
        "id", "words", F.explode(F.array(F.xxhash64("sketch", "class"), F.xxhash64("sketch", F.col("class") + 1))).alias("bucket")
    )
    firsts = buckets.groupBy("bucket").agg(F.min("id").alias("a"))
    members = stored(buckets.join(firsts, "bucket").filter("id > a").select("bucket", "a", F.col("id").alias("b"), "words"), "bucket-members")
    ids = members.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    candidates = stored(texts.join(ids, "id", "left_semi"), "candidate-texts")
    # First each text with the earliest of its candidates; that settles most of the others.
    earliest = members.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    found = stored(verified(earliest, candidates, threshold), "links")
    groups = components(found)
    # Then within one bucket for each text, so that large groups are whole before all buckets are searched.
    unsettled = stored(_unsettled(members, groups), "unsettled-texts")
    groups = components(groups.toDF("a", "b").unionByName(_links_in_buckets(unsettled, groups, candidates, threshold, largest=True)))
    unsettled = stored(_unsettled(members, groups), "unsettled-texts")
    groups = components(groups.toDF("a", "b").unionByName(_links_in_buckets(unsettled, groups, candidates, threshold)))
    named = distinct.select("whole", F.col("id").alias("first"))
    named = named.join(groups, F.col("first") == F.col("node"), "left").select("whole", F.coalesce("component", "first").alias("first"))
    return sketched.join(named, "whole").select(F.col("id").alias(key), F.col("first").alias("group_id"))
