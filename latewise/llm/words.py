"""Words and hashed word runs of a text, for use inside Spark tasks.

Words are runs of characters other than ASCII white space; only the letters
A-Z are folded to lower case. Runs of words are known by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8; none for a missing text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def hashed(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words, in order of position."""
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    out = hashes[:n].copy()
    for i in range(1, width):
        out = mixed(out * _MULTIPLIERS[0] + hashes[i : i + n] * _MULTIPLIERS[1] + np.uint64(i))
    return out


def shingles(text: str | None, width: int) -> np.ndarray:
    """The distinct word runs of ``text``, sorted by hash.

    A text of fewer than ``width`` words has one: all its words. A text
    without words has none.
    """
    hashes = hashed(words_of(text))
    return np.unique(runs(hashes, min(width, len(hashes)))) if len(hashes) else hashes
