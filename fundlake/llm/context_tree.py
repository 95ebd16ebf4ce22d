"""Context-tree weighting over the bytes of texts, from counts.

A byte is eight binary decisions, each a node of a binary tree over byte values. Every such
node has a context tree of its own, over the bytes that precede in the text. A tree node
holds how often its decision went either way and gives a Krichevsky-Trofimov estimate; the
weighting mixes the estimates of all depths by how well each would have coded the counts.

Contexts reach back over earlier words. A missing byte before the start of a text counts as zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fundlake.llm.words import split_words

DEPTH = 6
BITS = 8

# A tree node is named by its context (6 bytes) and its place among byte values (8 bits).
_NODE_BITS = 8


def mask(depth: int) -> int:
    """The bits of a context that hold its last ``depth`` bytes."""
    return (1 << 8 * depth) - 1


def byte_contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, byte and text index of every byte of the ``texts``: their words, each ended by a space, and a line break."""
    words, text = split_words(texts)
    return word_contexts(words, text, len(texts))


def word_contexts(words: pa.Array, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for ``n`` texts from their words and the text that each is from, as ``split_words`` gives them."""
    bounds = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1) if len(words) else np.zeros(1, np.int64)
    lengths = np.diff(bounds)
    starts = bounds[:-1] + np.arange(len(words)) + text
    sizes = np.bincount(text, lengths + 1, n).astype(np.int64) + 1
    joined = np.full(sizes.sum(), 0x20, np.uint8)
    ends = np.cumsum(sizes) - 1
    joined[ends] = 0x0A
    joined[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)] = np.frombuffer(words.buffers()[2] or b"", np.uint8)[:bounds[-1]]
    context = np.zeros(len(joined), np.int64)
    for back in range(1, DEPTH + 1):
        context[back:] |= joined[:-back].astype(np.int64) << 8 * (back - 1)
    first = ends + 1 - sizes
    for place in range(DEPTH):
        at = first[np.diff(first, append=len(joined)) > place] + place
        context[at] &= mask(place)
    return context, joined, np.repeat(np.arange(n), sizes)


def count_nodes(grams: np.ndarray, n: np.ndarray, first: int) -> list[np.ndarray]:
    """Depth, name, zeros and ones of all nodes from depth ``first`` down, from how often each ``context << 8 | byte`` occurs."""
    context, byte = grams & ~0xFF, grams & 0xFF
    names = np.concatenate([context | 1 << bit | byte >> BITS - bit for bit in range(BITS)])
    one = np.concatenate([byte >> BITS - 1 - bit & 1 for bit in range(BITS)])
    zeros, ones, levels = np.tile(n, BITS) * (1 - one), np.tile(n, BITS) * one, []
    for depth in range(DEPTH, first - 1, -1):
        names, which = np.unique(shorten(names, depth), return_inverse=True)
        zeros, ones = np.bincount(which, zeros, len(names)), np.bincount(which, ones, len(names))
        levels.append((np.full(len(names), depth), names, zeros, ones))
    return [np.concatenate(column) for column in zip(*levels, strict=True)]


def shorten(names: np.ndarray, depth: int) -> np.ndarray:
    """The names of the nodes at ``depth`` above those named."""
    return names & (mask(depth) << _NODE_BITS | (1 << _NODE_BITS) - 1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive ``x``, by Stirling's series at ``x + 8``."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3)
    return series - sum(np.log(x + k) for k in range(8))


def kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class ContextTree:
    """The weighted trees: for every node, the chance of a one when it is the deepest that matches.

    A tree may be held in parts: an upper one, and lower ones that each have all nodes under some
    of its deepest nodes.
    """

    def __init__(self, depths: np.ndarray, names: np.ndarray, zeros: np.ndarray, ones: np.ndarray, first: int = 0, last: int = DEPTH,
                 children: np.ndarray | None = None, above: ContextTree | None = None) -> None:
        """Takes each node's depth, name (``context << 8 | place``) and counts.

        Whatever a node has seen beyond its listed children is one more child, the rest. An upper
        part ends at depth ``last``; ``children`` has the ``held`` sums of the lower parts, a column for each
        node given. A lower part starts at depth ``first``, under the part ``above``.
        """
        self.first, self.above, self.names, counts = first, above, [], []
        for depth in range(first, last + 1):
            at = np.flatnonzero(depths == depth)
            at = at[np.argsort(names[at])]
            self.names.append(names[at])
            counts.append(np.stack([zeros[at], ones[at]]).astype(float))
        below = np.zeros((3, len(at))) if children is None else children[:, at]

        levels = range(len(counts))
        parents = [None] + [np.searchsorted(self.names[k - 1], shorten(self.names[k], first + k - 1)) for k in levels[1:]]
        stops, rests = [None] * len(counts), [None] * len(counts)
        for k in reversed(levels):
            own, rest = kt_log_probability(*counts[k]), counts[k] - below[:2]
            has_children = below[:2].sum(axis=0) > 0
            weighted = np.where(has_children, np.logaddexp(own, below[2] + kt_log_probability(*rest)) - np.log(2), own)
            stops[k] = np.where(has_children, np.exp(own - np.log(2) - weighted), 1.0)
            rests[k] = (rest[1] + 0.5) / (rest.sum(axis=0) + 1)
            #: Zeros, ones and log probability of each of the first nodes, which their parents sum up.
            self.held = np.stack([*counts[k], weighted])
            if k:
                below = np.stack([np.bincount(parents[k], c, len(self.names[k - 1])) for c in self.held])

        self.ones, mixed, left = [], np.zeros(len(self.names[0])), np.ones(len(self.names[0]))
        if above:
            at = np.searchsorted(above.names[-1], shorten(self.names[0], first - 1))
            mixed, left = above.mixed[at], above.left[at]
        for k in levels:
            if k:
                mixed, left = mixed[parents[k]], left[parents[k]]
            estimate = (counts[k][1] + 0.5) / (counts[k].sum(axis=0) + 1)
            mixed, left = mixed + left * stops[k] * estimate, left * (1 - stops[k])
            self.ones.append(mixed + left * rests[k])
        self.mixed, self.left = mixed, left

    def _chances(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of a one at each node of full depth, and which of them match down to the last level."""
        one, open_ = self.above._chances(names) if self.above else (np.full(len(names), 0.5), np.arange(len(names)))
        for k, known in enumerate(self.names):
            if not len(known):
                return one, open_[:0]
            wanted = shorten(names[open_], self.first + k)
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            match = known[at] == wanted
            open_ = open_[match]
            one[open_] = self.ones[k][at[match]]
        return one, open_

    def log10(self, contexts: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Log10 probability of each byte after its context."""
        total = np.zeros(len(contexts))
        following = following.astype(np.int64)
        for bit in range(BITS):
            names = contexts << _NODE_BITS | 1 << bit | following >> (BITS - bit)
            new = np.diff(names, prepend=-1) != 0  # bytes in order share most of their nodes
            one = self._chances(names[new])[0][np.cumsum(new) - 1]
            total += np.log10(np.where(following >> (BITS - 1 - bit) & 1, one, 1 - one))
        return total
