"""Simple-8b coding of unsigned integers in 64-bit words, vectorised over blocks.

The top four bits of a word select how many values share its lower 60 bits,
from 60 values of one bit to one value of 60 bits.  Larger values are escaped:
the word holds the value's index in a list that is stored beside the words.
Values are coded in blocks of :data:`BLOCK`; each block begins with a new
word, and the offset of that word is kept, so all blocks decode at once and
any of them decodes alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Values in a word by selector, and the bits that each then has.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 15
_PER_WORD = np.append(COUNTS, [1, 1])


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the offset of each block's first word, and the escaped values."""
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.uint32), np.empty(0, np.uint64)
    ends = np.minimum(np.arange(BLOCK, n + BLOCK, BLOCK), n)
    padded = np.zeros(n + 60, np.uint64)
    padded[:n] = values
    large = values >> np.uint64(60) != 0
    selector = np.full(n, ESCAPE, np.uint8)
    top = int(values.max())
    compared = padded.astype(np.uint32) if top < 1 << 32 else padded
    for s in range(len(COUNTS) - 1, -1, -1):
        count, limit = int(COUNTS[s]), 1 << int(WIDTHS[s])
        if top < limit:
            selector[:] = s
            continue
        over = np.zeros(n + 61, np.int32)
        np.cumsum(compared >= limit, out=over[1:])
        fits = over[count : count + n] == over[:n]
        if not fits.any():
            break
        selector[fits] = s
    # All blocks advance together, one word at a time.
    at, places = np.arange(0, n, BLOCK), []
    block = np.arange(len(at))
    while len(at):
        places.append((block, at))
        at = at + _PER_WORD[selector[at]]
        more = at < ends[block]
        at, block = at[more], block[more]
    of_block = np.concatenate([b for b, _ in places])
    start = np.concatenate([a for _, a in places])
    start.sort()  # blocks are contiguous, so this is the order of the words
    per_block = np.bincount(of_block, minlength=len(ends))
    offsets = (np.cumsum(per_block) - per_block).astype(np.uint32)
    chosen = selector[start]
    end = np.repeat(ends, per_block)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            words[rows] |= (np.cumsum(large)[start[rows]] - 1).astype(np.uint64)
            continue
        for k in range(int(COUNTS[s])):
            here = start[rows] + k
            value = np.where(here < end[rows], padded[here], 0).astype(np.uint64)
            words[rows] |= value << np.uint64(k * int(WIDTHS[s]))
    return words, offsets, values[large]


def decode(words: np.ndarray, offsets: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of :func:`encode`'s result."""
    out = np.zeros(n + 60, np.uint64)
    if not n:
        return out[:0]
    chosen = (words >> np.uint64(60)).astype(np.uint8)
    counts = _PER_WORD[chosen]
    before = np.cumsum(counts) - counts
    per_block = np.diff(np.append(offsets, len(words)).astype(np.int64))
    firsts = np.arange(0, n, BLOCK)
    start = before - np.repeat(before[offsets] - firsts, per_block)
    end = np.repeat(np.minimum(firsts + BLOCK, n), per_block)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            out[start[rows]] = escaped[(words[rows] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(int(COUNTS[s])):
            here = start[rows] + k
            inside = here < end[rows]
            out[here[inside]] = (words[rows[inside]] >> np.uint64(k * int(WIDTHS[s]))) & mask
    return out[:n]
