"""Simple-8b coding of unsigned integers in 64-bit words, vectorised with NumPy.

The top four bits of a word select how many values the other 60 bits hold and
how wide they are. Selector 0 is an escape: it holds the top four bits of the
next word's single value, for values of 2**60 and more.
"""

from __future__ import annotations

import numpy as np

# Values per word and bits per value, by selector.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
SINGLE = len(COUNTS) - 1
LOW_60 = np.uint64((1 << 60) - 1)


def encode(values: np.ndarray) -> np.ndarray:
    """Words that hold ``values``; the last word may be filled up with zeros."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    padded = np.concatenate([values, np.zeros(COUNTS.max(), np.uint64)])
    best = np.full(n, SINGLE, np.int8)
    short = padded.astype(np.uint32) if n and values.max() < 1 << 32 else padded
    for selector in range(SINGLE - 1, 0, -1):
        count, width = int(COUNTS[selector]), int(WIDTHS[selector])
        # Values fit where a run of ``count`` small ones begins; runs double up to that length.
        fits, run = short < (1 << width), 1
        while run < count:
            step = min(run, count - run)
            fits = fits[:-step] & fits[step:]
            run += step
        fits = fits[:n]
        if not fits.any():
            break  # narrower values in longer runs fit nowhere either
        np.copyto(best, selector, where=fits)
    taken = COUNTS.astype(np.uint8)[best].tobytes()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += taken[at]
    starts = np.array(starts, np.int64)
    chosen = best[starts]
    escaped = padded[starts] > LOW_60
    escaped &= chosen == SINGLE
    place = np.arange(len(starts)) + np.cumsum(escaped)
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    for selector in np.unique(chosen).tolist():
        rows, width = np.flatnonzero(chosen == selector), int(WIDTHS[selector])
        first, packed = starts[rows], np.full(len(rows), selector << 60, np.uint64)
        for i in range(COUNTS[selector]):
            packed |= (padded[first + i] & LOW_60) << np.uint64(i * width)
        words[place[rows]] = packed
    words[place[escaped] - 1] = padded[starts[escaped]] >> np.uint64(60)
    return words


def decode(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` values that ``words`` hold."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        rows, count, width = np.flatnonzero(selectors == selector), int(COUNTS[selector]), int(WIDTHS[selector])
        if not selector:
            out[ends[rows]] |= (words[rows] & np.uint64(15)) << np.uint64(60)
            continue
        steps = np.arange(count)
        mask = np.uint64((1 << width) - 1)
        out[ends[rows, None] - count + steps] |= (words[rows, None] >> (steps * width).astype(np.uint64)) & mask
    return out[:n]
