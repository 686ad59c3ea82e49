"""Best-fit packing of tokenised documents into sequences of a fixed length.

Where a document goes depends only on its length, so the packing is planned on
the histogram of lengths, which has at most as many entries as a sequence has
tokens, however many documents there are. Spark then numbers the pieces of each
length and looks up every piece's place in that plan.

The plan first applies Martello and Toth's reduction: a sequence is fixed for
good when no other choice of companions for its longest piece could be better.
What remains is packed best-fit, longest pieces first.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"
#: Pieces of one length that are numbered in one task.
NUMBERED_TOGETHER = 10_000
#: Characters at which str.split() cuts although they are no white space to the tokenizer, which has ids for them.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD = re.compile(rf"[\S{SEPARATORS}]+")


class WordTokens:
    """Token ids of texts, as little-endian unsigned 32-bit bytes, with the ids of recent words kept.

    White space always ends a token in this vocabulary, so a text's ids are
    those of its words end to end.
    """

    def __init__(self, path: str, most_words: int = 600_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.most_words = most_words

    def learn(self, words: list[str]) -> None:
        """Encodes the words together and cuts the ids at the places where words start."""
        for k in range(0, len(words), 2000):
            part = words[k : k + 2000]
            starts = np.cumsum([0, *(len(w) + 1 for w in part)])
            encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4").tobytes()
            cut = np.searchsorted(np.array([a for a, _ in encoded.offsets], np.int64), starts) * 4
            self.known.update((w, ids[a:b]) for w, a, b in zip(part, cut[:-1], cut[1:], strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            words = WORD.findall(text) if any(x in text for x in SEPARATORS) else text.split()
            if new := set(words).difference(self.known):
                if len(self.known) + len(new) > self.most_words:
                    self.known.clear()
                    new = set(words)
                self.learn(sorted(new))
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The words that earlier tasks of this Python worker have learnt stay known to later ones."""
    return WordTokens(path)


def tokenised_pieces(documents: DataFrame, key: str, text: str, tokenizer: str, length: int, end: int = 0) -> DataFrame:
    """Cuts each document's token ids, closed by the id ``end``, into pieces of at most ``length``.

    A null text is empty and still has its end. Only documents longer than
    ``length`` are cut, and all but their last piece are full.
    """
    closing = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        for batch in batches:
            rows, out = [], []
            for i, ids in enumerate(tokens.encode([x or "" for x in batch.column(1).to_pylist()])):
                ids += closing
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[at : at + 4 * length]
                    rows.append(i)
                    out.append((piece, at // 4, len(own) // 4, zlib.crc32(own)))
            columns = np.array(out, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[:, 0], pa.int32()), *map(pa.array, columns[:, 1:].T)],
                ["key", "piece", "start", "length", "ids_crc32"],
            )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(cut, f"key {kind}, {PIECES}").withColumnRenamed("key", key)


def reduce_dominated(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Fixes the sequences that some best packing must contain, and takes their pieces from ``counts``.

    For the longest piece: alone, if not even the shortest fits beside it; with
    the longest companion that fits, if that fills the sequence or no two other
    pieces fit together. Any other choice can be exchanged for this one without
    needing more sequences. Returns how many sequences hold which lengths.
    """
    fixed, lengths = [], sorted(x for x in counts if counts[x])

    def take(piece: int, many: int) -> None:
        counts[piece] -= many
        if not counts[piece]:
            lengths.remove(piece)

    for piece in reversed(lengths.copy()):
        while counts[piece]:
            room = size - piece
            if lengths[0] > room or len(lengths) == 1 and counts[piece] == 1:
                fixed.append((counts[piece], [piece]))
                take(piece, counts[piece])
                continue
            mate = lengths[max(0, bisect_left(lengths, room + 1) - 1)]
            pair = lengths[0] * 2 if counts[lengths[0]] > 1 else sum(lengths[:2])
            if mate != room and pair <= room:
                break
            # Two pieces that are taken can only make the shortest pair longer, so the rule holds for the whole run.
            many = counts[piece] // 2 if mate == piece else min(counts[piece], counts[mate])
            if not many:
                break
            fixed.append((many, [piece, mate]))
            take(piece, 2 * many if mate == piece else many)
            if mate != piece:
                take(mate, many)
    return fixed


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Packs pieces, longest first, each into the fullest sequence that has room; equal sequences are filled together."""
    groups: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    rooms: list[int] = []

    def put(many: int, content: list[int], room: int) -> None:
        if not groups[room]:
            insort(rooms, room)
        groups[room].append((many, content))

    for piece in sorted((x for x in counts if counts[x]), reverse=True):
        left = counts[piece]
        while left:
            at = bisect_left(rooms, piece)
            if at == len(rooms):
                each = size // piece
                if left >= each:
                    put(left // each, [piece] * each, size - each * piece)
                if left % each:
                    put(1, [piece] * (left % each), size - left % each * piece)
                break
            room = rooms[at]
            many, content = groups[room].pop()
            if not groups[room]:
                rooms.pop(at)
            used = min(many, left)
            if used < many:
                put(many - used, content, room)
            put(used, [*content, piece], room - piece)
            left -= used
    return [group for room in rooms for group in groups[room]]


def plan(counts: dict[int, int], size: int) -> np.ndarray:
    """Rows (length, first, sequences, sequence, offset): the pieces of a length numbered from ``first`` on go,

    one each, to ``sequences`` neighbouring sequences from ``sequence`` on, at ``offset``. In order of length and first.
    """
    counts, used, rows, sequence = dict(counts), defaultdict(int), [], 0
    for many, content in [*reduce_dominated(counts, size), *best_fit(counts, size)]:
        offset = 0
        for piece in content:
            rows.append((piece, used[piece], many, sequence, offset))
            used[piece] += many
            offset += piece
        sequence += many
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``size``; no sequence holds more than ``size``.

    ``pieces`` is read three times, so it should be a stored table. Rows of a
    length are numbered in groups of about 10,000 by a hash of the row, so a
    frequent length is spread over many tasks.
    """
    counts = dict(pieces.groupBy("length").count().collect())
    places = plan(counts, size)
    spread = pieces.sparkSession.createDataFrame(
        [(x, 1 + n // NUMBERED_TOGETHER) for x, n in counts.items()], "length bigint, groups bigint"
    )
    grouped = pieces.join(F.broadcast(spread), "length").withColumn("group", F.pmod(F.xxhash64(*pieces.columns), "groups")).drop("groups")
    before = F.sum("rows").over(Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1))
    offsets = grouped.groupBy("length", "group").agg(F.count("*").alias("rows")).select("length", "group", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "group").orderBy(*pieces.columns)) - 1
    numbered = grouped.withColumn("number", number).join(offsets, ["length", "group"]).withColumn("number", F.col("number") + F.col("before"))

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        key, wanted = places[:, 0] << 44 | places[:, 1], length << 44 | number
        row = places[np.searchsorted(key, wanted, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 3] + number - row[:, 1]), pa.array(row[:, 4])], ["sequence_id", "offset"])

    placed = numbered.withColumn("place", place("length", "number"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")
