"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One linear classifier over hashed
character n-grams predicts each bit, and a text gets the language whose
codeword costs the least logistic loss, so a few wrong bits are outvoted.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.samples import labelled_sample
from gridcast.llm.subword import Features, bags, softmax
from gridcast.llm.textbytes import TextBytes, text_slices

UNKNOWN = "und"
FEATURES = Features(sizes=(1, 2, 3), bits=15)


def codewords(classes: int, bits: int = 15, tries: int = 200, seed: int = 3) -> np.ndarray:
    """One row of +1 and -1 per class, far apart: all possible columns if they are few, else the best random draw."""
    if classes < 2:
        return np.ones((classes, 1))
    if 2 ** (classes - 1) - 1 <= bits:
        columns = np.arange(1, 2 ** (classes - 1))
        return np.where(columns[None, :] >> np.arange(classes)[:, None] & 1, 1.0, -1.0)
    bits = max(bits, 4 * int(np.ceil(np.log2(classes))))
    rng = np.random.default_rng(seed)
    draws = (rng.choice([-1.0, 1.0], (classes, bits)) for _ in range(tries))
    return max(draws, key=lambda code: min((code[a] != code[b]).sum() for a, b in combinations(range(classes), 2)))


@dataclass
class LanguageModel:
    """``table``: what each bucket adds to each bit; ``code``: the languages' codewords."""

    languages: list[str]
    code: np.ndarray
    table: np.ndarray
    bias: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """One row per text, one column per language: how the loss of decoding speaks for each."""
        out = np.empty((len(texts), len(self.languages)))
        for rows, run in text_slices(texts):
            data = TextBytes(run)
            bits, count = np.zeros((len(run), self.code.shape[1])), np.zeros(len(run))
            for at, bucket in FEATURES.over(data):
                bits += data.sums(at, self.table[bucket])
                count += data.sums(at, np.ones(len(at)))
            bits = bits / np.maximum(count, 1)[:, None] + self.bias
            out[rows] = softmax(-np.logaddexp(0, -bits[:, None, :] * self.code[None]).sum(axis=2))
        return out


def fit_languages(
    rows: DataFrame, text: str, label: str, per_label: int = 500, max_chars: int = 16_000_000, epochs: int = 8,
    rate: float = 2.0, gain: float = 20.0, batch: int = 32, seed: int = 5,
) -> LanguageModel:
    """Learns every language in ``label`` (null: unknown) from a bounded sample of ``rows``."""
    sample = labelled_sample(rows, text, label, per_label, max_chars)
    names = sample["label"].to_pylist()
    languages = sorted(set(names))
    code = codewords(len(languages))
    table, bias = np.zeros((1 << FEATURES.bits, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    seen, found, rng = np.full_like(table, 1e-4), bags(FEATURES, sample["text"].combine_chunks()), np.random.default_rng(seed)
    truth = code[[languages.index(x) for x in names]]
    for _ in range(epochs if names else 0):
        order = rng.permutation(len(found))
        for part in np.split(order, range(batch, len(order), batch)):
            slope_b = np.zeros_like(bias)
            for i in part:
                bucket, share = found[i][0], found[i][1] * gain
                bits = share @ table[bucket] + bias
                error = -truth[i] / (1 + np.exp(np.clip(truth[i] * bits, -50, 50)))
                slope = np.outer(share, error)
                seen[bucket] += slope**2
                table[bucket] -= rate / len(part) * slope / np.sqrt(seen[bucket])
                slope_b += error
            bias -= (0.1 * slope_b / len(part)).astype(np.float32)
    return LanguageModel(languages, code, gain * table, bias)


def identify(model: LanguageModel, text: Column, margin: float = 0.05) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for each whole text.

    ``lang`` is ``und``, with score 0, if the text is null or has no letter, or
    if the model knows no language. ``ambiguous`` tells that the nearest two
    codewords lie within ``margin`` of each other.
    """

    @F.arrow_udf("struct<lang: string, score: double, ambiguous: boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        if not model.languages:
            best, score, close = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        else:
            shares = model.shares(texts)
            best = [model.languages[i] for i in shares.argmax(axis=1)]
            ranked = np.sort(np.pad(shares, ((0, 0), (1, 0))), axis=1)
            score, close = ranked[:, -1], ranked[:, -1] - ranked[:, -2] < margin
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score), pa.array(close)], ["lang", "score", "ambiguous"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text)).otherwise(unknown)
