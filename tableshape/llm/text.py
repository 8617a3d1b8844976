"""Word and shingle hashes of whole texts, vectorised over bytes.

Words are runs of bytes other than space and \\t \\n \\v \\f \\r; A-Z count as a-z. A text is
hashed in slices cut between words, so memory stays bounded for texts of any length.
"""

import numpy as np

_SLICE = 4 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE[65:91] = _BYTE[97:123]
_powers = np.cumprod(np.full(256, _BASE))


def _slice_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    inside = ~_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    lengths = edges[1::2] - edges[0::2]
    if not len(lengths):
        return np.empty(0, np.uint64), lengths
    if lengths.max() > len(_powers):
        _powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE[raw[inside]] * _powers[place], first)), lengths


def word_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash and the byte length of each word, in order. NULL has no words."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if len(raw) <= _SLICE:
        return _slice_hashes(raw)
    parts, at = [], 0
    while at < len(raw):
        end = min(at + _SLICE, len(raw))
        while end < len(raw) and not _SPACE[raw[end]]:
            end += 1
        parts.append(_slice_hashes(raw[at:end]))
        at = end
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order; fewer words make one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k:k + n]
    return mix(total + np.uint64(size))
