"""Exact deduplication with cuckoo filters over document digests.

Two texts are equal if they agree in all but white space. Every task keeps an
index of the digests it has seen: a cuckoo filter, whose hits are verified
against the digests stored in the same buckets. A first pass folds the copies
within each part of the input, so that a text copied a million times leaves
every task once; a second folds what is left, dealt out by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored
from gridcast.llm.textbytes import SPACES

SLOTS, MOST_MOVES = 4, 200


class CuckooIndex:
    """A set of live digests with a value each, which digests can join and leave.

    A digest lives in one of two buckets of four slots. A slot holds a 16-bit
    fingerprint, in the filter, and the full digest with its value, in the
    content. Look-ups read the filter, and the content only on a hit. If no
    slot can be freed, the filter doubles and is refilled from the content.
    """

    def __init__(self, buckets: int = 256) -> None:
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.filter = [0] * (buckets * SLOTS)
        self.content: list[tuple | None] = [None] * (buckets * SLOTS)
        self.live = 0

    @staticmethod
    def _mark(digest: bytes) -> int:
        return int.from_bytes(digest[:2], "little") or 1

    def _home(self, digest: bytes) -> int:
        return int.from_bytes(digest[8:16], "little") & self.mask

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def _find(self, digest: bytes) -> int:
        mark, bucket = self._mark(digest), self._home(digest)
        for at in (bucket * SLOTS, self._other(bucket, mark) * SLOTS):
            for slot in range(at, at + SLOTS):
                if self.filter[slot] == mark and self.content[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes) -> object | None:
        slot = self._find(digest)
        return None if slot < 0 else self.content[slot][1]

    def put(self, digest: bytes, value: object) -> None:
        """Adds a digest, or replaces the value of a live one."""
        slot = self._find(digest)
        if slot >= 0:
            self.content[slot] = (digest, value)
            return
        homeless = self._place((digest, value))
        if homeless:
            entries, buckets = [*self.items(), homeless], self.mask + 1
            while homeless:
                buckets *= 2
                self._clear(buckets)
                homeless = next((entry for entry in entries if self._place(entry)), None)

    def _place(self, entry: tuple) -> tuple | None:
        """Puts an entry into a free slot, moving others on; returns an entry that found none."""
        mark, bucket = self._mark(entry[0]), self._home(entry[0])
        for at in (bucket, self._other(bucket, mark)):
            for slot in range(at * SLOTS, at * SLOTS + SLOTS):
                if not self.filter[slot]:
                    self.filter[slot], self.content[slot] = mark, entry
                    self.live += 1
                    return None
        for move in range(MOST_MOVES):
            slot = bucket * SLOTS + move % SLOTS
            moved = self.content[slot]
            self.filter[slot], self.content[slot] = mark, entry
            entry, mark = moved, self._mark(moved[0])
            bucket = self._other(bucket, mark)
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.filter[slot]:
                    self.filter[slot], self.content[slot] = mark, entry
                    self.live += 1
                    return None
        return entry

    def remove(self, digest: bytes) -> bool:
        """Takes a digest out; False if it isn't live."""
        slot = self._find(digest)
        if slot >= 0:
            self.filter[slot], self.content[slot] = 0, None
            self.live -= 1
        return slot >= 0

    def items(self) -> Iterable[tuple]:
        return (entry for entry in self.content if entry)


def text_digests(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Per document its key, the code points of its text and the SHA-256 of the text without white space (null: empty)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [hashlib.sha256(x.as_buffer().to_pybytes().translate(None, SPACES) if x.is_valid else b"").digest() for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(hashes, pa.binary())], ["key", "chars", "digest"])

    kind = documents.schema[key].dataType.simpleString()
    chars = F.coalesce(F.char_length(text), F.lit(0)).cast("bigint")
    return documents.select(F.col(key).alias("key"), chars.alias("chars"), F.col(text).alias("text")).mapInArrow(
        digest, f"key {kind}, chars bigint, digest binary"
    )


def fold_copies(groups: DataFrame) -> DataFrame:
    """Folds rows (digest, chars, key, copies) with equal digests, as far as they meet in one partition.

    The longest original text stands for its group, then the smallest key; a
    null key comes last.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            for digest, chars, key, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen = index.get(digest)
                if seen:
                    copies += seen[2]
                    if (seen[0], seen[1] is not None) > (chars, key is not None) or seen[0] == chars and None not in (key, seen[1]) and seen[1] < key:
                        chars, key = seen[:2]
                index.put(digest, (chars, key, copies))
        entries = list(index.items())
        for k in range(0, len(entries), 50_000):
            part = [(digest, *value) for digest, value in entries[k : k + 50_000]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), batch.schema, strict=True)], schema=batch.schema)

    return groups.mapInArrow(fold, groups.schema)


def exact_groups(documents: DataFrame, key: str, text: str) -> DataFrame:
    """One row per document: its key, ``keep_id`` (the key that stays of its group), ``group_size``, ``kept`` and ``digest``.

    Of equal texts the one with the most code points stays, then the one with
    the smallest key. Keys should be unique: rows that share the key that stays
    are all marked as kept.
    """
    digests = stored(text_digests(documents, key, text), "digests")
    local = fold_copies(digests.select("digest", "chars", "key", F.lit(1).cast("bigint").alias("copies")))
    groups = fold_copies(local.repartition("digest")).select("digest", F.col("key").alias("keep_id"), F.col("copies").alias("group_size"))
    kept = F.col("key").eqNullSafe(F.col("keep_id"))
    return digests.join(groups, "digest").select(F.col("key").alias(key), "keep_id", "group_size", kept.alias("kept"), "digest")
