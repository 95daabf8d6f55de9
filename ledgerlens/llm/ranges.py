"""Fingerprints of ranges in sequences, and the anchors that equal windows share.

A text is a sequence of 64-bit symbols, one for each byte or word.  Every window of a
given length has one anchor: the place in it where the fingerprint of a short seed is
least.  Equal windows have the same anchor, wherever they occur, so it is enough to
compare windows by the few anchors of a text instead of one by one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random symbol for each byte.
BYTES = np.random.default_rng(64).integers(0, 1 << 64, 256, dtype=np.uint64)
#: In the order of anchors, the high bits compare fingerprints and the low ones places.
PLACE = np.uint64((1 << 31) - 1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, size: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2 ... modulo 2**64."""
    known = _powers[base]
    while len(known) < size:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
        if len(known) <= 1 << 22:
            _powers[base] = known
    return known[:size]


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Sequence:
    """Fingerprints of the ranges of one sequence of symbols, in constant time each."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _power(_BASE, len(symbols)), out=self.sums[1:])
        self.shift = _power(_INVERSE, len(symbols) + 1)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])

    def each(self, length: int) -> np.ndarray:
        """Of every range of one length, in order."""
        many = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:many]) * self.shift[:many])


def _least_in_each(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    out = values
    while 2 * have <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    return np.minimum(out[:len(values) - width + 1], out[width - have:]) if have < width else out


class Runs(NamedTuple):
    """Runs of windows next to each other that share an anchor."""

    anchor: np.ndarray  # place of the seed
    seed: np.ndarray  # its fingerprint
    first: np.ndarray  # first window of the run
    windows: np.ndarray  # how many


def anchored_runs(sequence: Sequence, borders: np.ndarray, seed: int, window: int) -> Runs:
    """The runs of all windows that lie within one text; ``borders`` are those of the texts."""
    seeds = sequence.each(seed)
    many = len(sequence.sums) - window
    if many <= 0:
        return Runs(*(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64)))
    keys = (seeds & ~PLACE) | np.arange(len(seeds), dtype=np.uint64)
    anchors = (_least_in_each(keys, window - seed + 1) & PLACE).astype(np.int64)
    ends = np.repeat(borders[1:], np.diff(borders))[:many]
    starts = np.flatnonzero(np.arange(window, window + many) <= ends)
    anchors = anchors[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    return Runs(anchors[at], seeds[anchors[at]], starts[at], np.diff(np.append(at, len(starts))))


#: Which bytes belong to words: all but ASCII white space.
NOT_SPACE = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def words(
    content: np.ndarray, borders: np.ndarray, symbols: np.ndarray = BYTES, inside: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """A symbol for each word (run of bytes that are ``inside``) and the borders of the texts in words.

    No word goes on into the next text.
    """
    solid = inside[content]
    before = np.zeros(len(content), bool)
    before[1:] = solid[:-1]
    before[borders[:-1][borders[:-1] < len(content)]] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.zeros(len(content), bool)
    after[:-1] = solid[1:] & before[1:]
    ends = np.flatnonzero(solid & ~after) + 1
    return Sequence(symbols[content]).between(starts, ends), np.searchsorted(starts, borders)


def single_bytes(content: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A symbol for each byte."""
    return BYTES[content], borders


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1 ... for ``count`` numbers each, one after another."""
    total = np.cumsum(counts)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + counts, counts)
