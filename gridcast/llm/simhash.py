"""SimHash fingerprints, and groups of those that differ in few bits, by anchor points.

The anchors are the words of a covering code: two binary Golay codes and a
Hamming code side by side cover 61 of the 64 bits. Every fingerprint has one
anchor within the covering radius of each part, its home. A fingerprint at most
``threshold`` bits from another one is within radius plus threshold of the
other's home, so each is copied to all anchors that near, and those that meet
at the home of one of them are compared there. No link between two fingerprints
is lost, and a common bit pattern doesn't fill a bucket, as there are 2^35 anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import components
from gridcast.llm.storage import stored

SHINGLE, SEED, THRESHOLD = 3, 42, 2
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Words of a text that are hashed at a time.
BLOCK = 1 << 16
#: Buckets of up to so many fingerprints are compared side by side, larger ones one by one.
SMALL = 16
FINGERPRINTS = 1024


def simhash(text: bytes) -> int:
    """The fingerprint of a text: each bit is set if it is set in more than half of the hashes of its 3-word shingles."""
    rest, words, ones, n = text.translate(LOWER), [], np.zeros(64, np.int64), 0
    while rest:
        parts = rest.split(None, BLOCK)
        rest = parts.pop() if len(parts) > BLOCK else b""
        words += parts
        last = max(1, len(words) - SHINGLE + 1) if words else 0
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i : i + SHINGLE]), SEED) for i in range(last)), "<u8", last)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += last
        words = words[last:]
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


class PerfectCode:
    """A cyclic code in which every word has exactly one code word within ``radius`` bits."""

    def __init__(self, length: int, radius: int, generator: int) -> None:
        self.length = length
        remainders = []
        for bit in range(length):
            value = 1 << bit
            while value.bit_length() >= generator.bit_length():
                value ^= generator << value.bit_length() - generator.bit_length()
            remainders.append(value)
        flips = [c for weight in range(radius + THRESHOLD + 1) for c in combinations(range(length), weight)]
        remainder = np.array([reduce(xor, (remainders[b] for b in c), 0) for c in flips])
        order = np.argsort(remainder, kind="stable")
        #: Flips that lead to a code word, by the word's remainder and then by how far they go beyond the radius.
        self.flips = np.array([sum(1 << b for b in c) for c in flips], np.uint64)[order]
        self.beyond = np.array([max(0, len(c) - radius) for c in flips])[order]
        self.first = np.searchsorted(remainder[order], np.arange(1 << generator.bit_length() - 1))
        #: How many flips go at most so far beyond the radius, by remainder.
        self.counts = np.stack([np.bincount(remainder[order][self.beyond <= b], minlength=len(self.first)) for b in range(THRESHOLD + 1)])
        self.remainders = np.array(remainders)

    def remainder(self, words: np.ndarray) -> np.ndarray:
        out = np.zeros(len(words), np.int64)
        for bit, value in enumerate(self.remainders):
            out ^= np.where(words >> np.uint64(bit) & np.uint64(1), value, 0)
        return out


#: The parts of the code, from the lowest bit on.
CODE = [PerfectCode(23, 3, 0b101011100011), PerfectCode(23, 3, 0b101011100011), PerfectCode(15, 1, 0b10011)]


def anchors(prints: np.ndarray, threshold: int = THRESHOLD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors near the fingerprints: which fingerprint, the anchor, and whether it is its home."""
    which, anchor, left = np.arange(len(prints)), prints & np.uint64((1 << sum(c.length for c in CODE)) - 1), np.full(len(prints), threshold)
    start = 0
    for code in CODE:
        part = prints >> np.uint64(start) & np.uint64((1 << code.length) - 1)
        remainder = code.remainder(part)[which]
        counts = code.counts[left, remainder]
        rows = np.repeat(np.arange(len(which)), counts)
        flip = code.first[remainder][rows] + np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        which, anchor, left = which[rows], anchor[rows] ^ code.flips[flip] << np.uint64(start), left[rows] - code.beyond[flip]
        start += code.length
    return which, anchor, left == threshold


def _copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), FINGERPRINTS):
            part = batch.slice(start, FINGERPRINTS)
            prints = part.column(0).to_numpy().view(np.uint64)
            which, anchor, home = anchors(prints)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), part.column(0).take(pa.array(which)), part.column(1).take(pa.array(which)), pa.array(home)],
                ["anchor", "print", "id", "home"],
            )


def _bucket_links(prints: np.ndarray, ids: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is near in one large bucket; each fingerprint is linked to a group only once."""
    group = np.full(len(prints), -1)
    for one in np.flatnonzero(home):
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[one]) <= THRESHOLD)
        known = np.unique(group[near][group[near] >= 0], return_index=True)
        joined = near[group[near] >= 0][known[1]]
        ends = np.concatenate([near[group[near] < 0], joined])
        group[np.isin(group, known[0])] = one
        group[near] = one
        ends = ends[ends != one]
        yield np.full(len(ends), ids[one]), ids[ends]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints that met at an anchor. Rows come sorted by anchor; a bucket may span batches."""

    def found(rows: list[np.ndarray]) -> pa.RecordBatch:
        anchor, prints, ids, home = rows
        bounds = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1], [True]]))
        sizes = np.diff(bounds)
        size = np.repeat(sizes, sizes)
        some = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for apart in range(1, SMALL):
            at = np.flatnonzero((size[apart:] <= SMALL) & (anchor[apart:] == anchor[:-apart]))
            if not len(at):
                break
            a, b = at, at + apart
            # Of two fingerprints, the pair counts where the one with the smaller id is at home.
            first = np.where(ids[a] < ids[b], a, b)
            near = home[first] & (np.bitwise_count(prints[a] ^ prints[b]) <= THRESHOLD)
            some.append((ids[a[near]], ids[b[near]]))
        for start, end in zip(bounds[:-1][sizes > SMALL], bounds[1:][sizes > SMALL], strict=True):
            some += _bucket_links(prints[start:end], ids[start:end], home[start:end])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*some, strict=True)], ["a", "b"])

    waiting: list[list[np.ndarray]] = []
    for batch in batches:
        rows = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy(), batch.column(3).to_numpy(zero_copy_only=False)]
        if not len(rows[0]):
            continue
        cut = int(np.searchsorted(rows[0], rows[0][-1]))
        if cut or waiting and waiting[-1][0][-1] != rows[0][0]:
            waiting.append([column[:cut] for column in rows])
            yield found([np.concatenate(column) for column in zip(*waiting, strict=True)])
            waiting = []
        waiting.append([column[cut:] for column in rows])
    if waiting:
        yield found([np.concatenate(column) for column in zip(*waiting, strict=True)])


def _printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((simhash(t.as_buffer().to_pybytes()) if t.is_valid else 0 for t in batch.column(1)), np.uint64, len(batch))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])


def near_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (print, id) that join all those within ``THRESHOLD`` bits."""
    copied = distinct.select("print", "id").mapInArrow(_copied, "anchor bigint, print bigint, id bigint, home boolean")
    return copied.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_links, "a bigint, b bigint")


def simhash_groups(documents: DataFrame, key: str, text: str) -> DataFrame:
    """One row per document: its key, ``print`` (a long) and ``group_id``, the smallest key that links lead to.

    Fingerprints are linked if they differ in at most two bits. Letter case of
    A-Z and white space don't matter. Texts of fewer than three words are one
    shingle; null texts and those without a word have fingerprint 0, and are
    linked like all others. ``key`` must be an integer. Documents without a key
    get a fingerprint, but no links and a null group.
    """
    printed = stored(documents.select(F.col(key).cast("bigint").alias("id"), text).mapInArrow(_printed, "id bigint, print bigint"), "fingerprints")
    distinct = stored(printed.filter("id IS NOT NULL").groupBy("print").agg(F.min("id").alias("id")), "distinct-fingerprints")
    groups = components(near_links(distinct))
    named = distinct.join(groups, F.col("id") == F.col("node"), "left").select("print", F.coalesce("component", "id").alias("group_id"))
    grouped = printed.join(named, "print", "left")
    return grouped.select(F.col("id").alias(key), "print", F.when(F.col("id").isNotNull(), F.col("group_id")).alias("group_id"))
