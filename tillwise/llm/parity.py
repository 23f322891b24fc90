"""Parity sketches of shingle sets, and the bounds that make a Jaccard join on them exact.

A sketch XORs every shingle into the cell that its hash picks. Shared shingles cancel between two sketches, so the
number of differing cells, their Hamming distance, is at most the size of the sets' symmetric difference. Cells are
64-bit blocks where they serve as join keys, and single bits where many sketches are compared at once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillwise.llm.chunks import Tokens, rolling_hashes, string_hashes

_BITS_PER_SHINGLE = 8
_SPARE_BLOCKS = 12


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle hashes of each text. Fewer words make one shingle, and no words none."""
    tokens = Tokens.between_spaces(pc.ascii_lower(texts))
    words = string_hashes(tokens.vocabulary)[tokens.ids]
    shingles = rolling_hashes(words, length)
    for start, end in pairwise(tokens.offsets.tolist()):
        if end - start < length:
            yield rolling_hashes(words[start:end], max(1, end - start))
        else:
            ordered = np.sort(shingles[start : end - length + 1])
            yield ordered[_run_starts(ordered)]


def bit_sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """The sketch with one-bit cells, packed into 64-bit words."""
    cells = (shingles % np.uint64(64 * words)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=64 * words) & 1).view(np.uint64)


@dataclass(frozen=True)
class JaccardThreshold:
    """What follows from ``100 * intersection >= percent * union``.

    Band b is for the pairs whose larger set has up to 2**b shingles, so a set takes part in its own band and in those
    of its larger partners.
    """

    percent: int

    def max_difference(self, size, other_size):
        """Sets of these sizes link just if their symmetric difference is no larger than this."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> range:
        """The size bands in which a set may find a partner."""
        return (
            range(_size_band(size), _size_band(size * 100 // self.percent) + 1)
            if size
            else range(0)
        )

    def allowance(self, size: int, band: int) -> int:
        """The most blocks in which a set can differ from a partner in a band."""
        return self.max_difference(size, min(1 << band, size * 100 // self.percent))

    def band_count_column(self) -> Column:
        """``len(bands(size))`` for the column ``size``."""
        return expr(
            f"length(bin(size * 100 div {self.percent} - 1)) - length(bin(size - 1)) + 1"
        )

    def allowance_column(self) -> Column:
        """``allowance(size, band)`` for the columns ``size`` and ``band``."""
        partner = f"least(shiftleft(1L, band), size * 100 div {self.percent})"
        return expr(
            f"(size + {partner}) * {100 - self.percent} div {100 + self.percent}"
        )

    def block_keys(self, shingles: np.ndarray, band: int, spread: float) -> np.ndarray:
        """The filled blocks of a set's sketch in a band, which has ``spread`` times the blocks that can differ.

        By the pigeonhole principle a partner shares one of any ``allowance + 1`` of them. The rare sets that fill
        fewer blocks also get the key of the empty block, and so still meet each other.
        """
        blocks = math.ceil(
            spread * (self.max_difference(1 << band, 1 << band) + _SPARE_BLOCKS)
        )
        block = (shingles >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
        keys = np.bitwise_xor.reduceat(shingles, _run_starts(block))
        if len(keys) <= self.allowance(len(shingles), band):
            keys = np.append(keys, np.uint64(0))
        return (keys ^ np.uint64(band)).view(np.int64)

    def links(
        self, sets: list[np.ndarray], labels: np.ndarray, spanning: bool
    ) -> Iterator[tuple[int, int, float]]:
        """The links (position, later position, Jaccard similarity) between sets of different labels.

        Only pairs whose bit sketches are close enough are intersected. With ``spanning``, each link merges two labels
        into the lesser, in place, and pairs that are connected by then are skipped.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        words = math.ceil(sizes.max() * _BITS_PER_SHINGLE / 64)
        sketches = np.stack([bit_sketch(shingles, words) for shingles in sets])
        for later, shingles in enumerate(sets):
            others = np.flatnonzero(labels[:later] != labels[later])
            distances = np.bitwise_count(sketches[others] ^ sketches[later]).sum(
                axis=1, dtype=np.int64
            )
            close = distances <= self.max_difference(sizes[later], sizes[others])
            others = others[close][np.argsort(distances[close])]
            while len(others):
                other, others = others[0], others[1:]
                common = len(np.intersect1d(shingles, sets[other], assume_unique=True))
                union = sizes[later] + sizes[other] - common
                if 100 * common < self.percent * union:
                    continue
                yield other, later, common / union
                if spanning:
                    kept, merged = sorted((labels[other], labels[later]))
                    labels[labels == merged] = kept
                    others = others[labels[others] != kept]


def _size_band(size: int) -> int:
    return max(1, (size - 1).bit_length())


def _run_starts(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
