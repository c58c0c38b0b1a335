"""Keyed permutations of any range of integers, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from math import isqrt

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of `range(size)`, distinct for each `key`, `purpose` and size."""

    key: bytes = field(repr=False)
    purpose: str
    inverse: bool = False

    def __call__(self, value: int, size: int) -> int:
        """Map `value` to its successor in a single keyed cycle over the range, which avoids fixed points."""
        step = -1 if self.inverse else 1
        return self._walk(
            (self._walk(value, size, forward=True) + step) % size, size, forward=False
        )

    def _walk(self, value: int, size: int, forward: bool) -> int:
        """Cycle-walk: apply the network over the smallest square domain covering the range until back in range."""
        modulus = isqrt(size - 1) + 1
        keyed_hash = hashlib.shake_128(
            hashlib.sha256(self.key).digest() + f"{self.purpose}/{size:x}/".encode()
        )

        def round_function(round_no: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(f"{round_no}/{half:x}".encode())
            return int.from_bytes(state.digest(modulus.bit_length() // 8 + 9), "little")

        while True:
            left, right = divmod(value, modulus)
            if forward:
                for round_no in range(_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_no, right)) % modulus,
                    )
            else:
                for round_no in reversed(range(_ROUNDS)):
                    left, right = (
                        right - round_function(round_no, left)
                    ) % modulus, left
            value = left * modulus + right
            if value < size:
                return value
