"""Document fingerprints by one-permutation MinHash, in built-in functions only and without a shuffle.

Every shingle is hashed once. The top bits of the hash choose a bin, and each bin keeps its least hash (Li, Owen and
Zhang 2012). An empty bin borrows from the first filled bin on a random probe sequence of its own (optimal
densification, Shrivastava 2017). Only a few low-order bits of each bin are stored, and the similarity estimate is
corrected for the bins that then agree by chance (Li and König 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwise.llm.expressions import let, shingle_hashes, word_hashes
from tillwise.llm.frames import text_or_empty

_RANDOM_PROBES = 12


@dataclass(frozen=True)
class MinHasher:
    """Fingerprints of ``bins * bits`` bits over shingles of lower-cased words between white space."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill at least 64 bits, with bits up to 32"
            )

    def with_fingerprints(
        self, docs: DataFrame, text_col: str = "text", output: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of each whole text as an array of packed longs.

        A text with too few words is one shingle. Null, empty and blank texts share one fingerprint. Rows are
        independent, so repeated rows stay and an empty table stays empty. Other columns pass through, nulls
        included; one named like ``output`` is replaced.
        """
        hashes = shingle_hashes(
            word_hashes(text_or_empty(text_col), r"\s+"), self.shingle_words
        )
        minima = let(sort_array(hashes), self._bin_minima)
        return docs.withColumn(output, let(let(minima, self._densified), self._packed))

    def similarity(self, left: Column, right: Column) -> Column:
        """The estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprints; null if one is null."""
        lowest_bits = (
            sum(1 << bit for bit in range(0, 64, self.bits)) if self.bits > 1 else -1
        )

        def differing_bins(difference: Column) -> Column:
            folded = _bitwise_or_all(
                shiftrightunsigned(difference, bit) for bit in range(self.bits)
            )
            return bit_count(folded.bitwiseAND(lowest_bits))

        differences = zip_with(left, right, lambda one, other: one.bitwiseXOR(other))
        differing = aggregate(
            differences, lit(0), lambda total, word: total + differing_bins(word)
        )
        estimate = 1 - differing / (self.bins * (1 - 0.5**self.bits))
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _bin(self, value: Column) -> Column:
        """The bin of a signed hash; it rises with the hash."""
        return shiftright(value, 65 - self.bins.bit_length()) + self.bins // 2

    def _bin_minima(self, ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, at: ~self._bin(value).eqNullSafe(
                self._bin(get(ordered, at - 1))
            ),
        )

    def _densified(self, minima: Column) -> Column:
        def with_gap_before(value: Column, at: Column) -> Column:
            gap = (
                self._bin(value) - coalesce(self._bin(get(minima, at - 1)), lit(-1)) - 1
            )
            return concat(
                array_repeat(lit(None).cast("long"), gap.cast("int")), array(value)
            )

        def filled(by_bin: Column, target: Column) -> Column:
            probes = [
                F.hash(target, lit(attempt)).bitwiseAND(self.bins - 1)
                for attempt in range(_RANDOM_PROBES)
            ]
            # The sequence goes on through all bins in a hashed order, so its next hit is found among the filled ones.
            rest = transform(
                minima,
                lambda value: struct(
                    xxhash64(target, self._bin(value)), value.alias("value")
                ),
            )
            return coalesce(
                *[get(by_bin, probe) for probe in (target, *probes)],
                array_min(rest)["value"]
            )

        # Hashing again with the bin keeps chance agreement independent between bins that borrowed the same value.
        targets = sequence(lit(0), lit(self.bins - 1))
        return let(
            flatten(transform(minima, with_gap_before)),
            lambda by_bin: transform(
                targets, lambda target: xxhash64(filled(by_bin, target), target)
            ),
        )

    def _packed(self, values: Column) -> Column:
        per_word = 64 // self.bits
        mask = (1 << self.bits) - 1

        def word(first: Column) -> Column:
            return _bitwise_or_all(
                shiftleft(values[first + at].bitwiseAND(mask), at * self.bits)
                for at in range(per_word)
            )

        return transform(sequence(lit(0), lit(self.bins - 1), lit(per_word)), word)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal text."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def _bitwise_or_all(words) -> Column:
    return reduce(lambda one, other: one.bitwiseOR(other), words)
