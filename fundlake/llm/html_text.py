"""The main text of web pages, from flat blocks of text.

A page is cut into blocks, and each is described by its number of words and its share of words in
links, by those of its neighbours, and by what the markup around it says. A decision tree trained on
the blocks of a few labelled pages tells the article's blocks from menus, notices, adverts and comments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundlake.llm.page_blocks import ARTICLE, NAMED, Block, text_blocks
from fundlake.llm.words import slices

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "mark", "behind", "heading"]

#: Labelled pages. ``{12}`` stands for twelve words; blocks of the main text begin with ``*``.
LABELLED_PAGES = Path(__file__).with_name("labelled_pages.html")

# Class names alone tell where the text is only if this share of the words outside menus and the like is there.
LEAST_SHARE = 0.25

DEPTH = 6


def block_table(blocks: list[Block]) -> np.ndarray:
    """The ``FEATURES`` of a page's blocks, one row each."""
    words, linked, marks, heading = (np.array([b[k] for b in blocks], float) for k in range(1, 5))
    links = linked / words
    inside = [words[marks >= mark].sum() for mark in (0, NAMED, ARTICLE)]
    best = ARTICLE if inside[2] else NAMED if inside[1] > LEAST_SHARE * inside[0] else 0
    around = [np.pad(values, 1)[at:len(values) + at] for at in (0, 2) for values in (words, links)]
    return np.stack([words, links, *around, marks, np.maximum(best - marks, 0), heading], axis=1)


def train_tree(table: np.ndarray, labels: np.ndarray, depth: int = DEPTH):
    """A decision tree: a leaf's label, or the feature and bound to ask about with the trees for at most and above it."""
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = None
    for feature, values in enumerate(table.T):
        for low, high in zip(np.unique(values)[:-1], np.unique(values)[1:], strict=True):
            below = values <= (low + high) / 2
            mixed = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[below], labels[~below]))
            if best is None or mixed < best[0] - 1e-12:
                best = mixed, feature, (low + high) / 2
    if best is None:
        return bool(share >= 0.5)
    _, feature, bound = best
    below = table[:, feature] <= bound
    return feature, bound, train_tree(table[below], labels[below], depth - 1), train_tree(table[~below], labels[~below], depth - 1)


def judge(tree, table: np.ndarray) -> np.ndarray:
    """The tree's label for each row of ``table``."""
    if isinstance(tree, bool):
        return np.full(len(table), tree)
    feature, bound, low, high = tree
    below = table[:, feature] <= bound
    labels = np.empty(len(table), bool)
    labels[below], labels[~below] = judge(low, table[below]), judge(high, table[~below])
    return labels


def labelled_blocks(pages: str) -> tuple[np.ndarray, np.ndarray]:
    """The features and labels of all blocks of labelled pages, which each begin with ``<!DOCTYPE``."""
    filled = re.sub(r"\{(\d+)\}", lambda n: " ".join(["word"] * int(n[1])), pages)
    found = [text_blocks(page) for page in filled.split("<!DOCTYPE html>")[1:]]
    return np.concatenate([block_table(blocks) for blocks in found]), np.array([b.text.startswith("*") for blocks in found for b in blocks])


def main_text(page: str, tree) -> str:
    """The blocks of ``page`` that ``tree`` takes for its main text, joined by single spaces."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    return " ".join(b.text for b, is_main in zip(blocks, judge(tree, block_table(blocks)), strict=True) if is_main)


def _extract(tree):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "html"):
                texts = [main_text(page or "", tree) for page in rows["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows["page_id"], rows["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return extract


def extract_text(pages: DataFrame, labelled: str | None = None) -> DataFrame:
    """The main text of every page's ``html``: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).

    Character references are decoded, white space within a block becomes one space, and blocks are joined by
    one. Left out are menus, page headers and footers, sidebars, notices, adverts, forms, scripts, styles and readers'
    comments. A null or empty page, or one without main text, gives an empty text. However long a page is, all of it is
    read. Repeated rows each give a row; an empty table gives none; other columns are not read. ``labelled``
    replaces the ``LABELLED_PAGES`` that the decision tree is trained on.
    """
    tree = train_tree(*labelled_blocks(labelled or LABELLED_PAGES.read_text()))
    types = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract(tree), f"page_id {types['page_id']}, url {types['url']}, text string, n_chars bigint")
