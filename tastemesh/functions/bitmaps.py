"""Fixed-width hashed bitmaps of sets.

Attaching a set's bitmap to each of its rows lets a join prune candidate pairs before the shuffle.
Both filters allow false positives but no false negatives, so results stay exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Bitmap:
    """A set hashed into `64 * n_words` bits, stored in the columns `<name>_0`, `<name>_1`, ..."""

    name: str
    n_words: int = 4

    @property
    def columns(self) -> list[str]:
        return [f"{self.name}_{word}" for word in range(self.n_words)]

    def of(self, alias: str) -> Bitmap:
        """Return this bitmap with its columns qualified by a join side's `alias`."""
        return Bitmap(f"{alias}.{self.name}", self.n_words)

    def aggregate(self, element: str) -> list[Column]:
        """Return aggregate expressions that set one bit for each `element` in a group."""
        bit = self._bit(element)
        return [
            expr(f"bit_or(if({bit} >> 6 = {word}, 1L << {bit}, 0L)) AS {column}")
            for word, column in enumerate(self.columns)
        ]

    def min_difference(self, other: Bitmap) -> Column:
        """Return a lower bound on the size of the two sets' symmetric difference."""
        word_pairs = zip(self.columns, other.columns, strict=True)
        return expr(
            " + ".join(f"bit_count({left} ^ {right})" for left, right in word_pairs)
        )

    def may_contain(self, element: str) -> Column:
        """Test whether `element` may be in the set. False means it is definitely absent."""
        bit = self._bit(element)
        cases = " ".join(
            f"WHEN {word} THEN {column}" for word, column in enumerate(self.columns)
        )
        return expr(f"(CASE {bit} >> 6 {cases} END & (1L << {bit})) != 0")

    def _bit(self, element: str) -> str:
        """Return SQL for the element's bit index. Shifts wrap modulo 64, so it needs no masking."""
        return f"pmod(hash(bigint({element})), {64 * self.n_words})"
