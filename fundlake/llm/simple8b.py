"""Simple-8b: integers packed into 64-bit words, in blocks that decode without a loop over words.

The low four bits of a word select how many integers it holds and how wide they are. Selector
0 is the escape: the word holds the place of a value too wide for any other selector in a list
kept beside the words. Every block covers ``BLOCK`` integers (the last one fewer) and starts a
new word, so with the blocks' offsets all of them are packed and unpacked side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
SELECTOR_BITS = 4

#: Integers in a word, by selector; 60 bits are shared out evenly among them.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS


def _selectors(blocks: np.ndarray) -> np.ndarray:
    """For every place in every block, the selector that packs most integers from there on."""
    best = np.zeros(blocks.shape, np.uint8)
    bits = np.zeros((len(blocks), BLOCK + COUNTS[-1]), np.uint8)
    bits[:, :BLOCK] = np.frexp(blocks.astype(np.float64))[1]
    widest, reached = bits[:, :BLOCK].copy(), 1
    for selector in range(1, len(COUNTS)):
        for k in range(reached, COUNTS[selector]):
            np.maximum(widest, bits[:, k:k + BLOCK], out=widest)
        reached, fits = COUNTS[selector], widest <= WIDTHS[selector]
        if not fits.any():
            break
        best[fits] = selector
    return best


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the offset of each block's first word (and the end), and the escaped values."""
    n = len(values)
    blocks = np.zeros((-(-n // BLOCK), BLOCK), np.uint64)
    blocks.reshape(-1)[:n] = values
    lengths = np.minimum(n - np.arange(len(blocks)) * BLOCK, BLOCK)
    best = _selectors(blocks)
    at, open_, found = np.zeros(len(blocks), np.int64), np.arange(len(blocks)), []
    while len(open_):
        selector = best[open_, at[open_]]
        found.append(np.stack([open_, at[open_], selector]))
        at[open_] += COUNTS[selector]
        open_ = open_[at[open_] < lengths[open_]]
    block, place, selector = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.argsort(block, kind="stable")
    block, place, selector = block[order], place[order], selector[order]

    padded = np.concatenate([blocks.reshape(-1), np.zeros(COUNTS.max(), np.uint64)])
    start, words = block * BLOCK + place, selector.astype(np.uint64)
    for s in range(1, len(COUNTS)):
        rows = np.flatnonzero(selector == s)
        for k in range(COUNTS[s] if len(rows) else 0):
            inside = place[rows] + k < BLOCK
            words[rows[inside]] |= padded[start[rows[inside]] + k] << np.uint64(SELECTOR_BITS + k * WIDTHS[s])
    escaped = np.flatnonzero(selector == 0)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64) << np.uint64(SELECTOR_BITS)
    return words, np.searchsorted(block, np.arange(len(blocks) + 1)), padded[start[escaped]]


def unpack(words: np.ndarray, offsets: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` integers that ``pack`` was given."""
    selector = (words & np.uint64(15)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    first = ends - COUNTS[selector]
    block = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = first - first[offsets[:-1]][block] if len(words) else first
    values = np.zeros((max(len(offsets) - 1, 0), BLOCK), np.uint64)
    for s in range(len(COUNTS)):
        rows = np.flatnonzero(selector == s)
        payload = words[rows] >> np.uint64(SELECTOR_BITS)
        if s == 0:
            values[block[rows], place[rows]] = escaped[payload.astype(np.int64)]
            continue
        for k in range(COUNTS[s] if len(rows) else 0):
            inside = place[rows] + k < BLOCK
            part = payload[inside] >> np.uint64(k * WIDTHS[s]) & np.uint64((1 << int(WIDTHS[s])) - 1)
            values[block[rows[inside]], place[rows[inside]] + k] = part
    return values.reshape(-1)[:n]
