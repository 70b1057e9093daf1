"""Vectorised word hashing of single texts, for use inside Spark tasks.

A word is a maximal run of bytes that a table does not map to zero. Its hash
is a 64-bit polynomial over the mapped bytes, so equal words have equal
hashes in every task and every run.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Longer texts are hashed piece by piece, cut between words, to bound memory.
PIECE_BYTES = 1 << 20

_white = [0x20, *range(0x09, 0x0E)]


def _table(separators) -> np.ndarray:
    table = np.arange(256, dtype=np.uint64)
    table[65:91] += 32
    table[0] = 256
    table[list(separators)] = 0
    return table


# ASCII letters lower-cased, ASCII white space between words.
SPACED = _table(_white)
# The same, with all ASCII punctuation and control characters between words too.
LETTERS = _table(b for b in range(128) if not chr(b).isalnum())


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 1 << 14), _powers(_INVERSE, 1 << 14)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _hashes(raw: np.ndarray, table: np.ndarray, stem: int | None = None) -> np.ndarray:
    global _UP, _DOWN
    n = len(raw)
    if n > len(_UP):
        size = 1 << n.bit_length()
        _UP, _DOWN = _powers(_BASE, size), _powers(_INVERSE, size)
    b = table[raw]
    inside = np.zeros(n + 2, np.int8)
    inside[1:-1] = b != 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if stem:
        ends = np.minimum(ends, starts + stem)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(b * _UP[:n], out=total[1:])
    return mixed((total[ends] - total[starts]) * _DOWN[starts])


def word_hashes(text: str | None, table: np.ndarray = SPACED, stem: int | None = None) -> np.ndarray:
    """The hashes of a text's words, in order; NULL counts as an empty text.

    With ``stem``, only that many leading bytes of each word count.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(raw) <= PIECE_BYTES:
        return _hashes(raw, table, stem) if len(raw) else np.empty(0, np.uint64)
    gaps = np.flatnonzero(table[raw] == 0)
    cuts, at = [0], 0
    while len(raw) - at > PIECE_BYTES:
        near = np.searchsorted(gaps, at + PIECE_BYTES, side="right") - 1
        if near < 0 or gaps[near] <= at:  # one word longer than a piece stays whole
            near += 1
        at = int(gaps[near]) if near < len(gaps) else len(raw)
        cuts.append(at)
    return np.concatenate([_hashes(raw[a:b], table, stem) for a, b in zip(cuts, [*cuts[1:], len(raw)]) if b > a])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` words, in order; fewer words give none."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out = mixed(out * np.uint64(3) + words[k : len(words) - n + 1 + k])
    return out
