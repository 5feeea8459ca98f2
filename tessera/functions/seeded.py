"""Seeded start values that must equal those of a JVM program.

Logistic regression starts from ``D`` weights drawn as ``2 * u - 1`` with
``u`` the successive ``nextDouble()`` values of ``java.util.Random(seed)``.
The generator is the 48-bit linear congruential generator documented in the
Java API; only ``D`` numbers are drawn, on the Spark driver.
"""

from __future__ import annotations

# Multiplier, increment and modulus of the documented 48-bit generator.
_MULTIPLIER = 0x5DEECE66D
_ADDEND = 0xB
_MASK = (1 << 48) - 1


class JavaRandom:
    """Bit-exact equivalent of ``java.util.Random`` for ``nextDouble``."""

    def __init__(self, seed: int):
        self._seed = (seed ^ _MULTIPLIER) & _MASK

    def _next(self, bits: int) -> int:
        self._seed = (self._seed * _MULTIPLIER + _ADDEND) & _MASK
        return self._seed >> (48 - bits)

    def next_double(self) -> float:
        return ((self._next(26) << 27) + self._next(27)) * (1.0 / (1 << 53))


def uniform_weights(dim: int, seed: int = 42) -> list[float]:
    """``dim`` values ``2 * nextDouble() - 1`` of a JVM generator seeded with ``seed``."""
    rnd = JavaRandom(seed)
    return [2 * rnd.next_double() - 1 for _ in range(dim)]
