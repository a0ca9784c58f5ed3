"""Hash the words of many texts at once with array operations.

A word's hash is a polynomial in its bytes modulo 2**64, taken from running
sums, then mixed. It is the same in every process.
"""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
PIECE = 1 << 20

#: Which bytes belong to words: all but space and \t to \r; or ASCII letters, digits and all of non-ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _hash_piece(piece: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.zeros(len(piece) + 2, np.int8)
    inside[1:-1] = is_word[piece]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    bits = max(20, int(len(piece)).bit_length())
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum((piece + np.uint64(1)) * _powers(BASE, bits)[: len(piece)], out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * _powers(BASE_INVERSE, bits)[starts])


def hash_words(texts: list[bytes], is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of ``texts`` after lower-casing A-Z.

    Returns the hashes of all words in order, their byte starts and ends
    within their own text, and ``len(texts) + 1`` bounds: text i has words
    ``bounds[i]:bounds[i + 1]``.
    """
    data = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
    begins = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=begins[1:])
    starts, ends, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        cut = at + PIECE  # then on to the end of the word there
        while cut < len(data):
            gap = np.flatnonzero(~is_word[data[cut : cut + PIECE]])
            if len(gap):
                cut += int(gap[0])
                break
            cut += PIECE
        s, e, h = _hash_piece(data[at:cut], is_word)
        starts.append(s + at)
        ends.append(e + at)
        hashes.append(h)
        at = cut
    first, last = np.concatenate(starts), np.concatenate(ends)
    bounds = np.searchsorted(first, begins)
    shift = np.repeat(begins[:-1], np.diff(bounds))
    return np.concatenate(hashes), first - shift, last - shift, bounds


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words, by its first word."""
    n = len(words) - length + 1
    out = np.full(max(n, 0), length, np.uint64)
    for k in range(length if n > 0 else 0):
        out = out * np.uint64(BASE) + words[k : k + n]
    return mix(out)
