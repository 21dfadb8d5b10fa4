"""Format-preserving encryption using a keyed permutation over an arbitrary finite domain."""

from __future__ import annotations

import hmac
import math
from collections.abc import Sequence
from typing import NamedTuple, TypeVar

Symbol = TypeVar("Symbol")

STEPS = 10


class Feistel(NamedTuple):
    """A Feistel network with HMAC-SHA512 rounds (Black and Rogaway, "Ciphers with Arbitrary Finite Domains").

    Each ``tweak`` selects an independent permutation. Set ``backwards`` to apply the inverse.
    """

    key: bytes
    backwards: bool = False

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute ``value`` within ``[0, domain_size)``. Uses cycle walking, as the network's domain may be larger."""
        radix = math.isqrt(domain_size - 1) + 1
        moduli = (-(-domain_size // radix), radix)
        rounds, sign = (range(STEPS)[::-1], -1) if self.backwards else (range(STEPS), 1)
        while True:
            halves = list(divmod(value, radix))
            for round_index in rounds:
                side = round_index % 2
                digest = hmac.digest(
                    self.key,
                    f"{tweak}|{domain_size}|{round_index}|{halves[1 - side]}".encode(),
                    "sha512",
                )
                halves[side] = (halves[side] + sign * int.from_bytes(digest)) % moduli[
                    side
                ]
            value = halves[0] * radix + halves[1]
            if value < domain_size:
                return value

    def permute_symbols(
        self,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        tweak: str,
    ) -> list:
        """Encode ``symbols`` as a mixed-radix integer with one alphabet per position, permute it and decode it."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
