"""A keyed permutation of an integer range of any size, for format-preserving pseudonymization."""

import hashlib
from dataclasses import dataclass, field
from math import isqrt

_FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class KeyedCycle:
    """A keyed single-cycle permutation of ``0 .. size - 1``.

    Each number maps to its successor in ciphertext order, so unlike plain encryption there are no
    fixed points. ``direction=-1`` inverts ``direction=1``.
    """

    key: bytes = field(repr=False)
    direction: int = 1

    def step(self, number: int, size: int, tweak: str) -> int:
        """Return the next number in the cycle. Each size and tweak defines a separate cycle."""
        position = self._permute(number, size, tweak, 1)
        return self._permute((position + self.direction) % size, size, tweak, -1)

    def _permute(self, number: int, size: int, tweak: str, sign: int) -> int:
        """Apply a Feistel network on the smallest square domain >= ``size``, with cycle walking."""
        modulus = isqrt(size - 1) + 1
        n_bytes = modulus.bit_length() // 8 + 1
        prf = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak} {size:x} ".encode()
        )
        halves = list(divmod(number, modulus))
        while True:
            for round_idx in range(_FEISTEL_ROUNDS)[::sign]:
                round_prf = prf.copy()
                round_prf.update(
                    bytes([round_idx]) + halves[1 - round_idx % 2].to_bytes(n_bytes)
                )
                halves[round_idx % 2] += sign * int.from_bytes(
                    round_prf.digest(n_bytes + 16)
                )
                halves[round_idx % 2] %= modulus
            if (number := halves[0] * modulus + halves[1]) < size:
                return number
