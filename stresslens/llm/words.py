"""Vectorised word hashing for texts as UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_WINDOW = 1 << 20

#: The six ASCII characters that separate words: space and 0x09 to 0x0D.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_FACTOR, _WINDOW + 1), _powers(_INVERSE, _WINDOW + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _hash_window(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(data) <= _WINDOW else (_powers(_FACTOR, len(data) + 1), _powers(_INVERSE, len(data) + 1))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), starts, ends


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One 64-bit hash per word, and each word's first byte and end.

    Equal words have equal hashes everywhere.  Long texts are hashed in windows
    that end at white space, so memory follows the window and not the text.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) <= _WINDOW:
        return _hash_window(data)
    parts, at = [], 0
    while at < len(data):
        end = at + _WINDOW
        if end < len(data):
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                while end < len(data) and not _SPACE[data[end]]:
                    end += 1
        h, s, e = _hash_window(data[at:end])
        parts.append((h, s + at, e + at))
        at = end
    return tuple(np.concatenate(x) for x in zip(*parts))


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; a shorter text is one run, an empty one none."""
    if not len(words):
        return words
    length = min(length, len(words))
    n = len(words) - length + 1
    out = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        out = out * np.uint64(_FACTOR) + words[i : i + n]
    return mix(out)
