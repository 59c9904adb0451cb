"""Hashed word shingles of whole texts and the minimum hashes that find similar sets."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _random(n: int, seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**64, n, np.uint64, endpoint=False)


_BYTE = _random(256, 1)
_PLACE = _random(64, 2) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and of its inverse."""
    one = np.ones(1, np.uint64)
    back = np.full(1, pow(int(_STEP), -1, 2**64), np.uint64)
    return tuple(np.multiply.accumulate(np.concatenate([one, np.repeat(x, size - 1)])) for x in (one * _STEP, back))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order; words end at ASCII white space and A-Z count as a-z."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    word = np.concatenate([[False], ~_SPACE[raw], [False]])
    edge = np.flatnonzero(word[1:] != word[:-1])
    start, end = edge[::2], edge[1::2]
    forth, back = _powers(1 << max(16, int(len(raw)).bit_length()))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * forth[: len(raw)], out=total[1:])
    return mix((total[end] - total[start]) * back[start])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run, one without words has none."""
    w = word_hashes(text or "")
    size = min(words, len(w))
    if not size:
        return w
    runs = len(w) - size + 1
    h = np.full(runs, size, np.uint64)
    for k in range(size):
        h += w[k : k + runs] * _PLACE[k]
    h = np.sort(mix(h))
    return h[np.concatenate([[True], h[1:] != h[:-1]])]


def bands_needed(similarity: float, miss: float = 1e-9) -> int:
    """Pairs of minimum hashes after which sets of this Jaccard similarity share none with probability ``miss`` at most."""
    return 1 if similarity >= 1 else math.ceil(math.log(miss) / math.log(1 - similarity**2))


def band_keys(hashes: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band: two minimum hashes under independent orders of all shingles."""
    turn, flip = _random(2 * bands, 3) | np.uint64(1), _random(2 * bands, 4)
    least = np.full(2 * bands, 2**64 - 1, np.uint64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at : at + 8192]
        np.minimum(least, ((part[None, :] ^ flip[:, None]) * turn[:, None]).min(1), out=least)
    return mix(least[::2] * _STEP + least[1::2] + np.arange(bands, dtype=np.uint64))
