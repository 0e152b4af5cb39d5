"""Texts as arrays of code points, for features computed with numpy in tasks."""

from __future__ import annotations

import functools

import numpy as np

SPACE = 32
# Letters handled at a time, so that memory doesn't follow the longest text.
PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


@functools.cache
def _folding(symbols: int) -> np.ndarray:
    """For each code point its lower-case letter, a space for white space, else ``symbols``."""
    table = np.full(0x110000, symbols, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
        elif char.isspace():
            table[code] = SPACE
    return table


def letters(text: str | None, symbols: int = SPACE) -> np.ndarray:
    """Code points of ``text``: letters in lower case, white space as spaces, all else as ``symbols``."""
    return _folding(symbols)[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]


def squeezed(codes: np.ndarray) -> np.ndarray:
    """``codes`` between single spaces, runs of spaces made one."""
    codes = np.concatenate(([SPACE], codes, [SPACE])).astype(np.uint32)
    blank = codes == SPACE
    return codes[~(blank & np.concatenate(([False], blank[:-1])))]


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    ones = np.full(PIECE + 1, _BASE), np.full(PIECE + 1, inverse)
    for powers in ones:
        powers[0] = 1
    return tuple(np.multiply.accumulate(powers) for powers in ones)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word (run of letters, lower case) in text order.

    The hash is a polynomial over the letters, taken for all words at once
    from running sums. Runs of over a million letters are hashed in parts.
    """
    codes = letters(text)
    found, start = [], 0
    up, down = _powers()
    while start < len(codes):
        part = codes[start:start + PIECE]
        if start + PIECE < len(codes):
            gaps = np.flatnonzero(part == SPACE)
            part = part[:gaps[-1] + 1] if len(gaps) else part
        inside = np.concatenate(([False], part != SPACE, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part.astype(np.uint64) * up[:len(part)], out=sums[1:])
        first, last = edges[::2], edges[1::2]
        found.append(mixed((sums[last] - sums[first]) * down[first]))
        start += len(part)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)
