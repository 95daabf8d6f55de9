"""A range coder for token ids that mixes order-0, order-1 and order-2 predictions.

Ids come in blocks.  Each block starts from an empty model, so blocks can be decoded alone
and in any order.  Python would be slow one id at a time, so a block is cut into rows and
numpy takes a step in all rows at once.  The rows share the block's model, which learns
from the ids coded so far after 1, 4, 16, 64 and so on steps.

The model gives each id a share of the coding range:

* order 0: as often as the id occurred.  Ids that are new, or too rare for a share of their own,
  have one share together and are written out beside the code;
* order 1 and order 2: an id that followed the last one or two ids before.  It gets an extra share, as
  large as such a prediction proved right in the same place.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256  # ids of a row
ID_END = 1 << 18  # ids are smaller
SHARES = 1 << 17  # what order 0 has to give
SLOTS = 1 << 16  # remembered contexts of each order
STEPS = 4  # steps whose shares are looked up together
U = np.uint64


class _Model:
    """What a block has taught so far; ids are under ``end``, which stands for the ids without a share of their own."""

    def __init__(self, end: int):
        self.counts = np.zeros(end, np.int64)
        self.followers = np.zeros((2, SLOTS), np.int64)
        self.extra = np.zeros((2, SLOTS), np.int32)
        self._deal()

    def _deal(self) -> None:
        """Deal out the shares of order 0 by the counts."""
        end, total, least = len(self.counts), int(self.counts.sum()), 1
        while np.count_nonzero(self.counts >= least) > SHARES // 4:
            least *= 2
        known = np.flatnonzero(self.counts >= least)
        rest = SHARES // 2 * (np.count_nonzero(self.counts == 1) + 1) // (total + 1) + 1
        share = 1 + self.counts[known] * (SHARES - len(known) - rest) // max(total, 1)
        share = np.append(share, SHARES - share.sum())
        known = np.append(known, end)
        first = np.cumsum(share) - share
        self.rest = int(first[-1])
        self.start, self.share = np.full(end + 1, first[-1], np.int32), np.full(end + 1, share[-1], np.int32)
        self.start[known], self.share[known] = first, share
        self.owner = np.repeat(known, share)
        self.guess = self.start[self.followers]  # where the share of each predicted id starts
        self.extra[self.guess == self.rest] = 0

    def learn(self, ids: np.ndarray, contexts: tuple[np.ndarray, np.ndarray]) -> None:
        self.counts += np.bincount(ids, minlength=len(self.counts))
        for followers, extra, at in zip(self.followers, self.extra, contexts):
            followers[at] = ids
            right = np.bincount(at[followers[at] == ids], minlength=SLOTS)
            seen = np.bincount(at, minlength=SLOTS)
            odds = SHARES * (right - 1) // (seen - right + 1)
            np.copyto(extra, np.minimum(odds, 16 * SHARES), where=seen > 0, casting="same_kind")
        self._deal()


def _contexts(last: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return last & (SLOTS - 1), (last * 40503 + before * 30011 >> 3) & (SLOTS - 1)


def _rounds(steps: int) -> list[tuple[int, int]]:
    """The steps between which the model learns."""
    ends = [4**k for k in range(steps.bit_length()) if 4**k < steps] + [steps]
    return list(zip([0, *ends], ends))


def _part(size: np.ndarray, total: np.ndarray) -> np.ndarray:
    """A ``total``-th of each range, rounded down by a little more than floating point numbers can be off."""
    return (size / total * (1 - 2**-50)).astype(U)


def _shrink(low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose range got small, and the range they go on with before it is scaled up.

    If the upper 32 bits of a small range are not settled, it is cut where they change, so no carry
    ever reaches bits that were put out.
    """
    small = np.flatnonzero(size < U(1 << 32))
    start, left = low[small], size[small]
    open_ = (start ^ (start + left - U(1))) >> U(32) != 0
    left[open_] = (~start[open_] + U(1)) & U(0xFFFFFFFF)
    return small, left


def encode(block: np.ndarray) -> bytes:
    """Code the rows of a block; each id is under ``ID_END``."""
    rows, steps = block.shape
    end = int(block.max()) + 1
    if end > ID_END:
        raise ValueError(f"ids of {ID_END} and more cannot be coded")
    model, low, size = _Model(end), np.zeros(rows, U), np.full(rows, (1 << 64) - 1, U)
    ids = np.zeros((steps + 2, rows), np.int64)  # two zeros come before each row
    ids[2:] = block.T
    out_row, out_word, written = [], [], []
    for first, last in _rounds(steps):
        for at in range(first, last, STEPS):
            to = min(at + STEPS, last)
            some = ids[at + 2:to + 2]
            start, share = model.start[some], model.share[some]
            written.append(some[start == model.rest])
            begin, total = start.copy(), np.full(some.shape, SHARES, np.int32)
            for order, context in enumerate(_contexts(ids[at + 1:to + 1], ids[at:to])):
                guess, extra = model.guess[order][context], model.extra[order][context]
                begin += extra * (guess < start)
                share += extra * (guess == start)
                total += extra
            for begin_, share_, total_ in zip(begin.astype(U), share.astype(U), total.astype(float)):
                size = _part(size, total_)
                low += size * begin_
                size *= share_
                small, left = _shrink(low, size)
                out_row.append(small)
                out_word.append((low[small] >> U(32)).astype("<u4"))
                low[small] <<= U(32)
                size[small] = left << U(32)
        if last < steps:
            model.learn(ids[first + 2:last + 2].ravel(), tuple(c.ravel() for c in _contexts(ids[first + 1:last + 1], ids[first:last])))
    # Any value in the range ends a row; its two upper words are put out.
    for shift in (32, 0):
        out_row.append(np.arange(rows))
        out_word.append((low >> U(shift)).astype("<u4"))
    row, word = np.concatenate(out_row).astype(np.min_scalar_type(rows)), np.concatenate(out_word)
    new = np.concatenate(written).astype("<u4")
    head = np.array([rows, end, len(new)], "<u4")
    return b"".join([head.tobytes(), np.bincount(row, minlength=rows).astype("<u4").tobytes(), new.tobytes(), word[np.argsort(row, kind="stable")].tobytes()])


def decode(coded: bytes, steps: int) -> np.ndarray:
    """The rows of a block, ``steps`` ids in each."""
    rows, end, n_new = np.frombuffer(coded, "<u4", 3).tolist()
    lengths = np.frombuffer(coded, "<u4", rows, 12).astype(np.int64)
    new = np.frombuffer(coded, "<u4", n_new, 12 + 4 * rows).astype(np.int64)
    words = np.append(np.frombuffer(coded, "<u4", offset=12 + 4 * rows + 4 * n_new), [0, 0]).astype(U)
    at, new_at = np.cumsum(lengths) - lengths, 0
    code, at = (words[at] << U(32)) | words[at + 1], at + 2
    model, low, size = _Model(end), np.zeros(rows, U), np.full(rows, (1 << 64) - 1, U)
    ids = np.zeros((steps + 2, rows), np.int64)
    for first, last in _rounds(steps):
        for step in range(first, last):
            one, two = _contexts(ids[step + 1], ids[step])
            guess1, extra1 = model.guess[0][one], model.extra[0][one]
            guess2, extra2 = model.guess[1][two], model.extra[1][two]
            size = _part(size, (extra1 + extra2 + SHARES).astype(float))
            value = ((code - low) // size).astype(np.int32)
            # Take the extra shares out again, the last one put in first.
            place = guess2 + extra1 * (guess1 < guess2)
            value = np.maximum(np.minimum(value, place), value - extra2)
            value = np.maximum(np.minimum(value, guess1), value - extra1)
            found = model.owner.take(value, mode="clip")
            start = model.start[found]
            begin = start + extra1 * (guess1 < start) + extra2 * (guess2 < start)
            share = model.share[found] + extra1 * (guess1 == start) + extra2 * (guess2 == start)
            low += size * begin.astype(U)
            size *= share.astype(U)
            small, left = _shrink(low, size)
            code[small] = (code[small] << U(32)) | words.take(at[small], mode="clip")
            at[small] += 1
            low[small] <<= U(32)
            size[small] = left << U(32)
            unknown = np.flatnonzero(found == end)
            if len(unknown):
                found[unknown] = new.take(range(new_at, new_at + len(unknown)), mode="clip")
                new_at += len(unknown)
            ids[step + 2] = found
        if last < steps:
            model.learn(ids[first + 2:last + 2].ravel(), tuple(c.ravel() for c in _contexts(ids[first + 1:last + 1], ids[first:last])))
    return np.ascontiguousarray(ids[2:].T)
