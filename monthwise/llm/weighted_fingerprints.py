"""Fingerprints of texts by consistent weighted sampling.

A text is a set of words weighted by how often they occur. For each of a fingerprint's samples
every word draws, from its own hash, the two gamma and one uniform variable of a race that it wins
with a chance in proportion to its weight. Two texts have the same winner (word and weight
step) with the probability of their generalised Jaccard similarity: the sum of the smaller weights
over the sum of the larger ones. So the share of equal samples estimates that similarity.
"""

from __future__ import annotations

import functools
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.tables import whole_text

#: Samples of a fingerprint: the estimate's standard error is at most 0.5 / sqrt(SAMPLES).
SAMPLES = 128
#: Weighted words whose draws a worker holds at most (1 KB each).
HELD_WORDS = 180_000
WORDS_AT_ONCE = 256


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 32-bit numbers, in place (the finalizer of MurmurHash3)."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def _bits(seeds: np.ndarray, draw: int) -> np.ndarray:
    """32 random bits for each seed, others for each ``draw``."""
    return _mix(seeds + np.uint32(draw * 0x9E3779B9 & 0xFFFFFFFF))


def _unit(bits: np.ndarray) -> np.ndarray:
    """Numbers below 2 ** 24 as floats, half a step up: none is zero."""
    numbers = bits.view(np.int32).astype(np.float32)
    numbers += np.float32(0.5)
    return numbers


def _uniform(seeds: np.ndarray, draw: int) -> np.ndarray:
    """A number between 0 and 1 for each seed."""
    return _unit(_bits(seeds, draw) >> np.uint32(8)) * np.float32(2.0**-24)


def _gamma(seeds: np.ndarray, draw: int) -> np.ndarray:
    """A gamma variable of shape 2: the sum of two exponential ones, each from half of the bits."""
    bits = _bits(seeds, draw)
    product = _unit(bits >> np.uint32(16))
    bits &= np.uint32(0xFFFF)
    product *= _unit(bits)
    product *= np.float32(2.0**-32)
    return -np.log(product, out=product)


def _draws(words: np.ndarray, weights: np.ndarray, samples: int) -> np.ndarray:
    """For each weighted word and sample its time in the race, and below it 32 bits that name the draw."""
    low, high = words.astype(np.uint32), (words >> np.uint64(32)).astype(np.uint32)
    seeds = _mix(low[:, None] + np.arange(1, samples + 1, dtype=np.uint32) * np.uint32(0x9E3779B9))
    seeds ^= high[:, None]
    r, c, beta = _gamma(seeds, 1), _gamma(seeds, 2), _uniform(seeds, 3)
    step = np.floor(np.log(weights)[:, None] / r + beta)
    time = c * np.exp(r * (beta - step - np.float32(1)))
    result = np.empty((*seeds.shape, 2), np.uint32)  # little-endian: the time is the upper half
    result[..., 0] = seeds ^ step.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B9)
    result[..., 1] = time.view(np.uint32)  # positive floats sort like their bits
    return result.view("<u8")[..., 0]


class DrawTable:
    """The draws of the weighted words met last, as texts of a corpus share most of theirs."""

    def __init__(self, samples: int) -> None:
        self.row: dict[tuple[bytes, int], int] = {}
        self.draws = np.empty((HELD_WORDS, samples), np.uint64)

    def _add(self, items: list[tuple[bytes, int]]) -> None:
        first = len(self.row)
        words = np.fromiter((xxhash.xxh64_intdigest(word) for word, _ in items), np.uint64, len(items))
        weights = np.fromiter((n for _, n in items), np.float32, len(items))
        self.draws[first : first + len(items)] = _draws(words, weights, self.draws.shape[1])
        self.row.update(zip(items, range(first, first + len(items))))

    def winners(self, text: str) -> np.ndarray:
        """The smallest draw of each sample among all words of the text; zeros without words."""
        items = list(Counter(text.encode().split()).items())
        best = np.full(self.draws.shape[1], np.iinfo(np.uint64).max if items else 0, np.uint64)
        for at in range(0, len(items), WORDS_AT_ONCE):  # few enough to stay in the processor's cache
            part = items[at : at + WORDS_AT_ONCE]
            if len(self.row) + len(part) > HELD_WORDS:
                self.row.clear()
            if new := [item for item in part if item not in self.row]:
                self._add(new)
            rows = np.fromiter(map(self.row.__getitem__, part), np.int64, len(part))
            np.minimum(best, self.draws[rows].min(axis=0), out=best)
        return best


@functools.lru_cache(maxsize=1)
def _draw_table(samples: int) -> DrawTable:
    return DrawTable(samples)


def fingerprints(texts: list[str], samples: int = SAMPLES) -> list[bytes]:
    """Two bytes for each sample; all zero for a text without words."""
    table = _draw_table(samples)
    return [table.winners(text).astype("<u2").tobytes() for text in texts]


def with_fingerprints(df: DataFrame, columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """``df`` with a binary fingerprint column for each text column named in ``columns``.

    Whole texts count, by words between ASCII white space. Null and empty texts have a fingerprint of
    zeros, and equal texts have equal ones. A column named like a new one is replaced; others stay.
    """

    def run(*texts: pa.Array) -> pa.Array:
        made: list[list[bytes]] = [[] for _ in texts]
        for at in range(0, len(texts[0]), 500):
            parts = [column.slice(at, 500).to_pylist() for column in texts]
            # the texts of a row side by side: where they are alike, their words are drawn once
            distinct = list(dict.fromkeys(text for row in zip(*parts) for text in row))
            known = dict(zip(distinct, fingerprints(distinct, samples)))
            for column, part in zip(made, parts):
                column += [known[text] for text in part]
        return pa.StructArray.from_arrays([pa.array(x, pa.binary()) for x in made], names)

    names = [f"f{n}" for n in range(len(columns))]
    made = F.arrow_udf(run, ", ".join(f"{n} binary" for n in names))(*map(whole_text, columns))
    rows = df.select(F.struct("*").alias("row"), made.alias("made"))
    new = {name: F.col("made")[n].alias(name) for name, n in zip(columns.values(), names)}
    return rows.select(*[F.col("row")[c].alias(c) for c in df.columns if c not in new], *new.values())


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples of two fingerprints, which estimates the texts' similarity."""

    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(c.to_pylist()), "<u2").reshape(len(c), -1) for c in (a, b))
        return pa.array((x == y).mean(axis=1) if len(x) else [], pa.float64())

    return F.arrow_udf(run, "double")(a, b)
