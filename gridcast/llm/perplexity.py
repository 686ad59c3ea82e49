"""Language-model scores: an interpolated modified Kneser-Ney bigram model of a whole corpus.

Spark counts the words and word pairs of all training texts. The model is
stored as sorted arrays of hashes with their counts, in raw files that the
Python workers map into memory, so a worker reads only the pages that it needs
and all workers of a machine share them. Every pair is stored, also those seen
only once, unless ``train`` is asked to ``keep`` only pairs seen more often; the
probability of pairs left out goes to the words' own distribution.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored
from gridcast.llm.textbytes import TextBytes, mix, text_slices
from gridcast.session import new_run_dir

#: Hashes of the token that ends every text and of the context in which a text starts.
END, START = np.uint64(0x5E5E5E5E00000001), np.uint64(0xA7A7A7A700000001)
#: Characters of training text per part of the model.
PART_CHARS = 16_000_000
WORDS, PAIRS, FOLLOWS = 0, 1, 2
BLOCKS = "kind int, part bigint, keys binary, counts binary"
HIGH = np.uint64(32)


def tokens_of(run: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of the texts with an end after each, the pair that each token forms with the one before, and where texts start."""
    words, first = TextBytes(run).words()
    tokens = np.insert(words, first[1:], END)
    starts = first + np.arange(len(first))
    before = np.concatenate([[START], tokens[:-1]])
    before[starts[:-1]] = START
    return tokens, before >> HIGH << HIGH | tokens >> HIGH, starts


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their counts (1 each if none are given)."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys, total = keys[order], np.concatenate([[0], np.cumsum(counts[order])])
    edge = np.flatnonzero(np.concatenate([keys[1:] != keys[:-1], [True]])) + 1 if len(keys) else np.empty(0, int)
    return keys[edge - 1], np.diff(total[np.concatenate([[0], edge])])


def blocks(kind: int, keys: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """Sorted keys and their counts, cut by the keys' first ``bits`` bits."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    cut = np.searchsorted(part, np.arange((1 << bits) + 1))
    full = np.flatnonzero(np.diff(cut))
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(full), kind, np.int32)), pa.array(full),
        pa.array([keys[cut[i] : cut[i + 1]].tobytes() for i in full], pa.binary()),
        pa.array([counts[cut[i] : cut[i + 1]].astype(np.int64).tobytes() for i in full], pa.binary()),
    ], ["kind", "part", "keys", "counts"])


def gathered(table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of a kind put together."""
    own = table.filter(pc.equal(table["kind"], kind))
    keys, counts = (b"".join(own[name].to_pylist()) for name in ("keys", "counts"))
    return summed(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64))


def discounts(times: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more, if ``times[k]`` keys have the count k (1 to 4)."""
    y = times[1] / max(1, times[1] + 2 * times[2])
    off = [k - (k + 1) * y * times[k + 1] / times[k] if times[k] else 0.5 * k for k in (1, 2, 3)]
    return np.array([0, *np.clip(off, 0.1, np.arange(1, 4) - 0.05)])


def _times(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[:5]


@dataclass
class BigramModel:
    """Where the model's files are and its totals; see ``train`` for how it is made."""

    files: list[str]
    shared: bool
    bits: int
    train_tokens: int
    train_words: int
    pair_kinds: int
    word_discounts: np.ndarray
    word_rest: float

    def _open(self) -> None:
        """Maps the files: each holds records of a header and five arrays."""
        self.parts = {}
        for name in self.files:
            raw = np.memmap(name if self.shared else SparkFiles.get(os.path.basename(name)), np.uint8, "r")
            at = 0
            while at < len(raw):
                part, n, m = (int(x) for x in raw[at : at + 24].view(np.int64))
                at += 24
                arrays = []
                for length, kind in ((n, "<u8"), (n, "<i8"), (m, "<u8"), (n, "<i8"), (n, "<f4"), (m, "<f4")):
                    size = length * np.dtype(kind).itemsize
                    arrays.append(raw[at : at + size].view(kind))
                    at += size + -size % 8
                self.parts[part] = arrays
                at += 8

    def _find(self, keys: np.ndarray, of: int, wanted: tuple[int, ...]) -> list[np.ndarray]:
        """Looks sorted keys up in the arrays ``of`` and returns the values beside them, 0 where there are none."""
        out = [np.zeros(len(keys)) for _ in wanted]
        cut = np.searchsorted((keys >> np.uint64(64 - self.bits)).astype(np.int64), np.arange((1 << self.bits) + 1))
        for part, arrays in self.parts.items():
            own = slice(cut[part], cut[part + 1])
            if own.start == own.stop or not len(arrays[of]):
                continue
            at = np.minimum(np.searchsorted(arrays[of], keys[own]), len(arrays[of]) - 1)
            hit = arrays[of][at] == keys[own]
            for values, k in zip(out, wanted, strict=True):
                values[own] = np.where(hit, arrays[k][at], 0)
        return out

    def scores(self, run: list[bytes]) -> np.ndarray:
        """Columns: tokens, tokens seen in training, log10 probability by smoothed counts alone, and by the model."""
        if not hasattr(self, "parts"):
            self._open()
        tokens, pairs, starts = tokens_of(run)
        words, word = np.unique(np.concatenate([tokens, [START]]), return_inverse=True)
        count, follows, rest = self._find(words, 0, (1, 3, 4))
        taken = self.word_discounts[np.minimum(follows, 3).astype(int)]
        alone = (follows - taken) / max(1, self.pair_kinds) + self.word_rest / (self.train_words + 1)
        rest = np.where(count > 0, rest, 1.0)
        kinds, pair = np.unique(pairs, return_inverse=True)
        seen = self._find(kinds, 2, (5,))[0][pair]
        before = np.concatenate([word[-1:], word[:-2]])
        before[starts[:-1]] = word[-1]
        base = np.log10((count + 0.5) / (self.train_tokens + 0.5 * (self.train_words + 1)))
        each = np.stack([np.ones(len(tokens)), count[word[:-1]] > 0, base[word[:-1]], np.log10(seen + rest[before] * alone[word[:-1]])], axis=1)
        return np.add.reduceat(each, starts[:-1], axis=0)


def train(rows: DataFrame, text: str, keep: int = 1) -> BigramModel:
    """Counts all words and pairs of the rows' whole texts (null: empty) and stores the model in the shared folder.

    The number of parts follows the amount of text. Each task adds up its own
    counts before it hands them on, so a frequent word or pair stays small.
    """
    chars = rows.agg(F.sum(F.length(text))).first()[0] or 0
    bits = max(2, int(np.ceil(np.log2(1 + chars / PART_CHARS))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, run in text_slices(batch.column(0), 32 << 20):
                tokens, pairs, _ = tokens_of(run)
                words, counts = summed(tokens)
                yield blocks(WORDS, *summed(np.append(words, START), np.append(counts, len(run))), bits)
                yield blocks(PAIRS, *summed(pairs), bits)

    def add_up(table: pa.Table) -> pa.Table:
        """All words of a part, its pairs that are kept, and in how many different pairs each second word stands."""
        keys, counts = gathered(table, PAIRS)
        kept = counts >= keep
        batches = [blocks(WORDS, *gathered(table, WORDS), bits), blocks(PAIRS, keys[kept], counts[kept], bits)]
        batches.append(blocks(FOLLOWS, *summed(keys << HIGH), bits))
        batches.append(pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([0]), pa.array([b""], pa.binary()), pa.array([_times(counts).astype(np.int64).tobytes()], pa.binary())], batches[0].schema.names))
        return pa.Table.from_batches(batches)

    added = stored(rows.select(F.coalesce(text, F.lit("")).alias("text")).mapInArrow(count, BLOCKS).groupBy("part").applyInArrow(add_up, BLOCKS), "word-counts")
    times = added.filter("kind = -1").select("counts").toArrow()["counts"].to_pylist()
    taken = discounts(sum((np.frombuffer(x, np.int64) for x in times), np.zeros(5, np.int64)))

    def assemble(table: pa.Table) -> pa.Table:
        """The record of a part: header and arrays, each filled up to eight bytes; and the part's totals."""
        words, count = gathered(table, WORDS)
        pairs, pair_count = gathered(table, PAIRS)
        second, different = gathered(table, FOLLOWS)
        high = words >> HIGH << HIGH
        at = np.minimum(np.searchsorted(second, high), max(0, len(second) - 1))
        follows = np.where(second[at] == high, different[at], 0) if len(second) else np.zeros(len(words), np.int64)
        first = np.searchsorted(high, pairs >> HIGH << HIGH)
        value = (pair_count - taken[np.minimum(pair_count, 3)]) / count[first]
        rest = np.clip(1 - np.bincount(first, value, len(words)), 1e-6, 1)
        arrays = [np.array([table["part"][0].as_py(), len(words), len(pairs)], np.int64), words, count, pairs, follows, rest.astype("<f4"), value.astype("<f4")]
        record = b"".join(x.tobytes() + bytes(-x.nbytes % 8) for x in arrays)
        own = words != START
        totals = [int(count[own].sum()), int(own.sum()), int(follows.sum()), *_times(follows).tolist()]
        return pa.table({"record": pa.array([record], pa.binary()), "totals": pa.array([totals], pa.list_(pa.int64()))})

    parts = stored(added.filter("kind >= 0").groupBy("part").applyInArrow(assemble, "record binary, totals array<bigint>"), "model-parts")
    path = new_run_dir(rows.sparkSession, "bigram-model")
    parts.select(F.col("record").cast("string")).write.option("lineSep", " " * 8).text(path)
    totals = np.array(parts.select("totals").toArrow()["totals"].to_pylist() or [[0] * 8]).sum(axis=0)
    files = [x.path for x in rows.sparkSession.read.format("binaryFile").load(path).select("path").collect()]
    shared = all(urlparse(x).scheme == "file" for x in files)
    for name in [] if shared else files:
        rows.sparkSession.sparkContext.addFile(name)
    off = discounts(totals[3:])
    left = (off[1] * totals[4] + off[2] * totals[5] + off[3] * (totals[1] - totals[3] - totals[4] - totals[5])) / max(1, totals[2])
    return BigramModel([urlparse(x).path for x in files], shared, bits, int(totals[0]), int(totals[1]), int(totals[2]), off, float(left) if totals[2] else 1.0)


def score(model: BigramModel, text: Column) -> Column:
    """A struct per whole text (null: empty): ``n_tokens``, ``n_known``, ``base_score`` and ``score``, in log10."""

    @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>")
    def scored(texts: pa.Array) -> pa.Array:
        values = np.concatenate([np.empty((0, 4)), *(model.scores(run) for _, run in text_slices(texts, 4 << 20))])
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.StructArray.from_arrays([pa.array(v).cast(k) for v, k in zip(values.T, kinds, strict=True)], ["n_tokens", "n_known", "base_score", "score"])

    return scored(text)
