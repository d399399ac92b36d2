"""Hash function families over users, for computing MinHash signatures."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar


class HashFamily(ABC):
    """An indexed family of hash functions, expressed in Spark SQL."""

    by_position: ClassVar[bool] = False
    """Whether the functions hash a user's dense index instead of the user id."""

    @abstractmethod
    def expression(self, user_col: str, k: int) -> str:
        """Return SQL that applies the `k`-th hash function (1-based) to `user_col`."""


@dataclass(frozen=True)
class SeededHashes(HashFamily):
    """Independent 64-bit hashes of the user id. Recommended for large catalogues."""

    seed: int = 42

    def expression(self, user_col: str, k: int) -> str:
        return f"xxhash64({(self.seed << 20) + k}L, {user_col})"


@dataclass(frozen=True)
class PositionalHashes(HashFamily):
    """The fixed hash family `(7x + 3k) mod 671`, where `x` is the user's index in id order.

    Its range is too small for a large catalogue, and its functions are shifts of one another.
    It exists to reproduce similarity files that were generated with it.
    """

    by_position: ClassVar[bool] = True

    slope: int = 7
    step: int = 3
    modulus: int = 671

    def expression(self, user_col: str, k: int) -> str:
        return f"pmod({self.slope} * {user_col} + {self.step * k}, {self.modulus})"


@dataclass(frozen=True)
class ChainedHashes(HashFamily):
    """Successive states of the LCG `v -> (multiplier * v + 1) mod modulus`, seeded with the id.

    Uses only integer arithmetic, so other systems can reproduce the signatures.
    """

    multiplier: int = 950_706_376
    modulus: int = 2_147_483_647

    def expression(self, user_col: str, k: int) -> str:
        slope = pow(self.multiplier, k, self.modulus)
        offset = (
            sum(pow(self.multiplier, i, self.modulus) for i in range(k)) % self.modulus
        )
        return f"({slope}L * pmod({user_col}, {self.modulus}L) + {offset}L) % {self.modulus}L"
