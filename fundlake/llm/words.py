"""Words of UTF-8 texts and their 64-bit hashes, computed with numpy on whole byte arrays.

A word is a run of bytes other than the ASCII white-space characters, which in UTF-8 is
the same as a run of such characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Texts are hashed in stretches of about this many bytes, so that a long one needs no more memory.
_STRETCH = 1 << 20

_LETTERS = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_ORDER = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(16)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xCF1BBCDCB7A56463)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, grown as longer stretches come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            n = max(n, 4096, 2 * len(self.up))
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers()


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in ``data`` (bytes as uint8)."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def _stretches(data: np.ndarray) -> Iterator[np.ndarray]:
    """``data`` in pieces that end between words."""
    at = 0
    while len(data) - at > _STRETCH:
        reach = _STRETCH
        while not (gaps := np.flatnonzero(SPACE[data[at + reach // 2: at + reach]])).size and at + reach < len(data):
            reach *= 2
        if not gaps.size:
            break
        cut = at + reach // 2 + gaps[-1]
        yield data[at:cut]
        at = cut
    yield data[at:]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of ``data``, in order; equal words have equal hashes."""
    found = []
    for piece in _stretches(data):
        starts, ends = word_spans(piece)
        if starts.size:
            _POWERS.reach(len(piece))
            total = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(_LETTERS[piece] * _POWERS.up[:len(piece)], out=total[1:])
            found.append(mix((total[ends] - total[starts]) * _POWERS.down[starts]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words; none when there are fewer words."""
    n = len(hashes) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    return mix(sum(hashes[k:k + n] * _ORDER[k] for k in range(width)))


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow string array, without copying; null is empty."""
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else [0]
    raw = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    valid = texts.is_valid().to_numpy(zero_copy_only=False)
    for k in range(len(texts)):
        yield raw[bounds[k]:bounds[k + 1]] if valid[k] else raw[:0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts hold about ``size`` bytes, or a single longer text."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
    for start, end in zip(edges, edges[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts``, A-Z lower-cased, as one binary array, and the text each is from."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~SPACE[data]
    new = np.zeros(len(data) + 1, bool)
    new[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | new[1:-1]
    ends[:-1] &= ~inside[1:] | new[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(LOWER[data[inside]])])
    return words, np.searchsorted(offsets, starts, side="right") - 1
