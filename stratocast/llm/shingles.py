"""Word shingles of whole texts as sorted sets of 64-bit numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

# Bytes hashed at once; a piece ends at the next white space.
PIECE_BYTES = 1 << 16
_SPACE = re.compile(rb"\s")
_IS_WORD = np.array([_SPACE.match(bytes([b])) is None for b in range(256)])

# A word's hash is the sum of its bytes' codes times rising powers of an odd number.
_BASE = 0x9E3779B97F4A7C15
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))}
# Weight of each word of a shingle over the one after it.
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from 0."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, 2 * PIECE_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = _mixed(np.arange(1, 257, dtype=np.uint64))


def _pieces(text: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + PIECE_BYTES)
        end = space.start() if space else len(text)
        yield text[at:end]
        at = end


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order. Equal words have equal hashes."""
    found = [np.empty(0, np.uint64)]
    for piece in _pieces(text.lower()):
        codes = np.frombuffer(piece, np.uint8)
        inside = np.zeros(len(codes) + 2, np.bool_)
        inside[1:-1] = _IS_WORD[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_CODES[codes] * _powers_of(_BASE, len(codes)), out=sums[1:])
        # Dividing by the power at its start makes a word's sum independent of its place.
        back = _powers_of(pow(_BASE, -1, 1 << 64), len(codes))
        found.append(_mixed((sums[ends] - sums[starts]) * back[starts]))
    return np.concatenate(found)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` consecutive words of a UTF-8 text, sorted.

    Letters A-Z are lower-cased; words end at spaces and at the control characters from
    tab to carriage return. A shorter text gives its whole word sequence as one shingle,
    and a text without words the empty set."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    last = len(hashes) - width + 1
    joined = np.full(last, width, np.uint64)
    for k in range(width):
        joined = joined * _STEP + hashes[k:k + last]
    found = np.sort(_mixed(joined))
    return found[np.append(True, found[1:] != found[:-1])]
