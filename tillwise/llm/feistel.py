"""A keyed pseudorandom permutation of the integers in ``[0, bound)``, for any bound."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from math import prod

_ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """Maps each integer to its successor (or predecessor, with ``step=-1``) in a key-dependent cyclic order.

    The order is defined by a balanced Feistel network with cycle walking (Black and Rogaway 2002).
    All integers lie on a single cycle, so there are no fixed points unless the domain has only one element.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def number(
        self,
        value: int,
        bound: int,
        tweak: str,
        accept: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute ``value`` within the integers below ``bound`` that satisfy ``accept``. ``value`` must satisfy it too."""
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{bound:x}:".encode()
        )
        position = _cycle_walk(keyed_hash, value, bound, range(_ROUNDS))
        while True:
            position = (position + self.step) % bound
            value = _cycle_walk(keyed_hash, position, bound, range(_ROUNDS)[::-1])
            if accept(value):
                return value

    def symbols(
        self, values: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence of symbols, each from its own alphabet, by encoding it as a mixed-radix integer."""
        encoded = 0
        for value, alphabet in zip(values, alphabets):
            encoded = encoded * len(alphabet) + alphabet.index(value)
        encoded = self.number(encoded, prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            encoded, index = divmod(encoded, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]


def _cycle_walk(keyed_hash, value: int, bound: int, rounds: range) -> int:
    """Apply the Feistel network until the value is below ``bound``. Reversing ``rounds`` gives the inverse."""
    half_bits = (bound.bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    num_bytes = half_bits // 8 + 1
    while True:
        left, right = value >> half_bits, value & mask
        for round_index in rounds:
            round_hash = keyed_hash.copy()
            round_hash.update(bytes([round_index]) + right.to_bytes(num_bytes))
            left, right = right, left ^ (
                int.from_bytes(round_hash.digest(num_bytes)) & mask
            )
        value = right << half_bits | left
        if value < bound:
            return value
