"""64-bit hashes of the words of a text, computed for all words at once."""

from __future__ import annotations

from functools import cache

import numpy as np

SPACE, WORD, SIGN = 0, 1, 2

_BASE = 0x2545F4914F6CDD1D
_MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def _kinds() -> np.ndarray:
    """Kind of every code point: white space, part of a word (as ``\\w`` has it), or another sign."""
    kinds = np.full(0x110000, SIGN, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalnum() or char == "_":
            kinds[code] = WORD
        elif char.isspace():
            kinds[code] = SPACE
    return kinds


# Texts up to this many characters share one table of powers, which a worker keeps.
_KEPT_POWERS = 1 << 17


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the base and of its inverse; a table for a longer text is not kept."""
    return _kept_powers() if size <= _KEPT_POWERS else _new_powers(size)


@cache
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _new_powers(_KEPT_POWERS)


def _new_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2 ** 64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(text: str | None, with_signs: bool = False) -> np.ndarray:
    """Hashes of the lower-case words of a text in order; on request also of runs of other visible signs.

    Each hash is a polynomial over the word's characters, taken as a difference of running sums.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    if not len(codes):
        return np.empty(0, np.uint64)
    kinds = _kinds().take(codes)
    if not with_signs:
        kinds = kinds == WORD
    borders = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    limits = np.empty(len(borders) + 2, np.int64)
    limits[0], limits[1:-1], limits[-1] = 0, borders, len(codes)
    starts, ends = limits[:-1], limits[1:]
    shown = kinds.take(starts) != SPACE
    starts, ends = starts[shown], ends[shown]
    up, down = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    hashed = (sums.take(ends) - sums.take(starts)) * down.take(starts)
    return (hashed ^ (hashed >> np.uint64(32))) * _MIX
