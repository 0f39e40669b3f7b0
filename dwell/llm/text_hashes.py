"""Numpy hashing of words and byte strings inside tasks.

A word is a run of characters other than space and ``\\t\\n\\v\\f\\r``.  Hashes
are 64-bit polynomials over randomly chosen byte values, so equal strings have
equal hashes on every executor, and different strings differ but for a chance
of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WHITE = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15 | 1
PIECE = 1 << 20

_random = np.random.default_rng(20240304)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
IS_WHITE = np.zeros(256, bool)
IS_WHITE[list(WHITE)] = True
#: Any ASCII character but letters and digits.
IS_SEPARATOR = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])
ORDER_FACTORS = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: For a second hash of the same bytes, independent of the first.
CHECK_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, PIECE + 4096), base % 2**64, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running polynomial sums: entry i covers the first i bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings [start, end), the same wherever the string stands."""
    inverse = powers(pow(BASE, -1, 2**64), len(sums))
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def pieces(text: bytes) -> Iterator[bytes]:
    """``text`` cut at white space into pieces of about a megabyte, to bound memory."""
    at = 0
    while len(text) - at > 2 * PIECE:
        end = at + PIECE
        while end < len(text) and text[end] not in WHITE:
            end += 1
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(text: str | None, breaks: np.ndarray = IS_WHITE) -> np.ndarray:
    """One hash per word of ``text``, in order; A-Z equal a-z.  ``breaks`` marks the bytes between words."""
    found = []
    for piece in pieces((text or "").encode("utf-8", "surrogatepass")):
        data = np.frombuffer(piece, np.uint8)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~breaks[data]
        edges = np.diff(inside)
        sums = prefix_hashes(data, FOLDED_VALUES)
        found.append(span_hashes(sums, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)))
    return found[0] if len(found) == 1 else np.concatenate(found)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; of the whole sequence if it is shorter."""
    n = min(length, len(words))
    if n == 0:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total += words[k:len(words) - n + 1 + k] * ORDER_FACTORS[k]
    return mixed(total)
