"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document's words give a set of five-word shingles, and the set a signature of 32 MinHash
values cut to 16 bits. Two signatures differ in about ``32 * (1 - similarity)`` positions.
The signature is split into eight chunks of four: if two signatures differ in at most 15
positions, some chunk has at most one difference (pigeonhole). One allowed difference in a
chunk is enumerated by leaving out each of its positions in turn, so a document has 32 keys
and every pair within that distance shares one. At the threshold of 0.75 a pair shares no
key once in 45,000 cases.

Pairs are never listed within a group of copies. Every key has one document as its centre. A
document is compared with the nearest centre of its keys, on their full shingle sets, and what
links up becomes one component. This is repeated with other centres as long as it links many.
Where a key still holds several components, their documents are joined on it. A second
signature, whose distance is never above that of the shingle sets, finds the nearest centre and
rules out nearly all pairs below the threshold, and no others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import saved
from fundlake.llm.words import LOWER, mix, text_bytes, windows, word_hashes

SHINGLE = 5
CHUNKS, CHUNK, BITS = 8, 4, 16
# Rounds compare each document with a single centre, until one links less than this share of the documents in it.
WORTHWHILE = 0.01

# Bits of the second signature. It tells little about sets of over twice as many shingles, whose pairs are all compared in full.
PARITY_BITS = 2048
# Documents under one key are dealt out in blocks of about this many, each of which meets all others of the key.
BLOCK = 4096

_SEEDS = np.random.default_rng(2).integers(0, 1 << 64, (2, CHUNKS * CHUNK, 1), np.uint64)
_SEEDS[0] |= np.uint64(1)


def shingle_set(text: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles; of all its words if it has fewer."""
    words = word_hashes(LOWER[text])
    ordered = np.sort(windows(words, min(SHINGLE, len(words)))) if len(words) else words
    return ordered[np.diff(ordered, prepend=~ordered[:1]) != 0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """32 MinHash values of 16 bits."""
    least = np.full(CHUNKS * CHUNK, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        hashed = shingles[at:at + 4096] * _SEEDS[0] + _SEEDS[1]
        np.minimum(least, hashed.min(axis=1), out=least)
    return mix(least) >> np.uint64(64 - BITS)


def parity(shingles: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of shingles falls on it, as 64-bit integers.

    A shingle that only one of two sets has changes one bit, so two sets differ in at least as
    many shingles as their signatures differ in bits.
    """
    times = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits(times % 2 == 1).view(np.uint64)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each row of ``signatures``, a key per chunk and position left out of it."""
    chunks = signatures.reshape(-1, CHUNKS, CHUNK)
    keys = np.empty(chunks.shape, np.uint64)
    for out in range(CHUNK):
        number = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(out)
        keys[:, :, out] = number << np.uint64(BITS * (CHUNK - 1))
        for at, position in enumerate(p for p in range(CHUNK) if p != out):
            keys[:, :, out] |= chunks[:, :, position] << np.uint64(BITS * at)
    return keys.reshape(len(signatures), -1).view(np.int64)


def _node(shingles: np.ndarray) -> int | None:
    """A 64-bit name for a shingle set; none for an empty one."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    """An Arrow array of integer lists."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64) if rows else pa.array([], pa.int64()))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, signatures = [], [], np.zeros((len(batch), CHUNKS * CHUNK), np.uint64)
        for k, text in enumerate(text_bytes(batch["text"])):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            nodes.append(_node(shingles))
            signatures[k] = signature(shingles)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["_row"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
             _lists(list(chunk_keys(signatures)))], ["doc_id", "_row", "n_shingles", "_node", "_keys"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):  # sets take more room than their texts
            sets = [shingle_set(text) for text in text_bytes(batch["text"].slice(at, 256))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(s) for s in sets], pa.int64()), _lists(sets), _lists([parity(s) for s in sets])], ["_node", "_shingles", "_parity"])


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``) as rows ``_node``, ``_component``.

    Every component hooks onto its smallest neighbour and follows the chain of hooks to its
    end. Links inside a component then drop out; the others go into the next round.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = saved(both.select(F.col("a").alias("_node"), F.col("a").alias("_component")).distinct(), "labels")
    between = saved(both.filter("a <> b").distinct(), "links")
    while not between.isEmpty():
        hooks = saved(between.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("b")), "hooks")
        moved = True
        while moved:
            onward = hooks.select(F.col("a").alias("b"), F.col("b").alias("_end"))
            hooks = saved(hooks.join(onward, "b").select("a", F.col("_end").alias("b"), (F.col("_end") < F.col("b")).alias("_moved")), "hooks")
            moved = not hooks.filter("_moved").isEmpty()
        ends = hooks.select(F.col("a").alias("_component"), F.col("b").alias("_end"))
        labels = saved(labels.join(ends, "_component", "left").select(
            "_node", F.coalesce("_end", "_component").alias("_component")), "labels")
        for side in "ab":
            between = between.join(hooks.select(F.col("a").alias(side), F.col("b").alias("_end")), side).drop(side).withColumnRenamed("_end", side)
        between = saved(between.filter("a <> b").select("a", "b").distinct(), "links")
    return labels


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets have a similarity of at least 0.75."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("_node").alias(side), F.col("_shingles").alias(f"_{side}")), side)
    shared, sizes = F.size(F.array_intersect("_a", "_b")), F.size("_a") + F.size("_b")
    return saved(pairs.filter(100 * shared >= 75 * (sizes - shared)).select("a", "b"), "confirmed")


def _labelled(entries: DataFrame, links: DataFrame | None) -> DataFrame:
    """``entries`` with the component that each node belongs to so far."""
    if links is None:
        return entries.withColumn("_component", F.col("_node"))
    return saved(entries.drop("_component").join(components(links), "_node", "left").withColumn(
        "_component", F.coalesce("_component", "_node")), "entries")


def _open_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs with a common key, in different components, whose set sizes allow a link."""
    other = right.select("_key", F.col("_node").alias("b"), F.col("_n").alias("_n_b"), F.col("_component").alias("_component_b"))
    return left.join(other, "_key").filter(
        (F.col("_component") != F.col("_component_b"))
        & (4 * F.least("_n", "_n_b") >= 3 * F.greatest("_n", "_n_b"))
    ).select(F.col("_node").alias("a"), "b", (F.col("_n") + F.col("_n_b")).alias("_total")).distinct()


def _differing_bits(a: str, b: str) -> Column:
    """In how many bits two second signatures differ."""
    return sum(F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(PARITY_BITS // 64))


def _nearest(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For each ``a``, the pair with the nearest ``b`` if it may reach the threshold."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("_node").alias(side), F.col("_parity").alias(f"_{side}")), side)
    near = pairs.select("a", "b", "_total", _differing_bits("_a", "_b").alias("_d")).filter("7 * _d <= _total")
    return near.groupBy("a").agg(F.min_by("b", F.struct("_d", "b")).alias("b"))


def _parted(entries: DataFrame) -> DataFrame:
    """The keys whose documents belong to several components, with the number of documents."""
    return entries.groupBy("_key").agg(
        F.min("_component").alias("_lo"), F.max("_component").alias("_hi"), F.count(F.lit(1)).alias("_crowd")).filter("_lo <> _hi").select("_key", "_crowd")


def _close_pairs(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs with a common key, in different components, whose second signatures allow a link.

    Sets of ``m`` and ``n`` shingles reach the threshold if at most ``(m + n) / 7`` are in only one of them.
    """
    blocks = F.floor(F.col("_crowd") / BLOCK).cast("int")
    parted = saved(entries.select("_key", "_node", "_n", "_component").join(_parted(entries), "_key"), "open-entries")
    keys = parted.groupBy("_node").agg(F.collect_list("_key").alias("_keys"))  # at most one for each key of a signature
    rows = saved(parted.join(keys.join(sets.select("_node", "_parity"), "_node"), "_node").withColumn("_blocks", blocks), "open-rows")
    columns = ["_node", "_n", "_component", "_parity", "_keys"]
    left = rows.select("_key", F.pmod(F.hash("_node"), F.col("_blocks") + 1).alias("_block"), *columns)
    right = rows.select("_key", F.explode(F.sequence(F.lit(0), "_blocks")).alias("_block"), *[F.col(c).alias(f"{c}_b") for c in columns])
    return left.join(right, ["_key", "_block"]).filter(
        (F.col("_node") < F.col("_node_b")) & (F.col("_component") != F.col("_component_b"))
        & (7 * _differing_bits("_parity", "_parity_b") <= F.col("_n") + F.col("_n_b"))
        & (F.col("_key") == F.array_min(F.array_intersect("_keys", "_keys_b")))  # each pair under one of its keys
    ).select(F.col("_node").alias("a"), F.col("_node_b").alias("b"))


def _links(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that connect every group of similar nodes among those that share keys."""
    links, turn, worthwhile = None, 0, True
    while worthwhile:
        entries = _labelled(entries, links)
        if turn:  # keys whose documents all belong together have nothing more to compare
            entries = saved(entries.join(_parted(entries), "_key", "left_semi"), "entries")
        centres = saved(entries.groupBy("_key").agg(
            F.max_by(F.struct("_node", "_n", "_component"), F.struct("_company", "_node") if turn == 0 else F.xxhash64("_node", F.lit(turn))).alias("_c")).select("_key", "_c.*"), "centres")
        found = _confirmed(saved(_nearest(_open_pairs(entries, centres), sets), "pairs"), sets)
        links = found if links is None else links.union(found)
        worthwhile = found.count() > WORTHWHILE * entries.select("_node").distinct().count()
        turn += 1
    return links.union(_confirmed(saved(_close_pairs(_labelled(entries, links), sets), "pairs"), sets))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least 0.75.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set), ``component_id``
    (the smallest identifier reachable over links) and ``kept`` (true for that document). A
    text without words, empty or null, has no shingles and links with nothing. Every copy of
    a repeated row has the same values. A null identifier is never a component's name unless
    all its documents lack one. Other columns are not read.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"))
    sketches = saved(rows.mapInArrow(
        _sketch, f"doc_id {doc_id}, _row bigint, n_shingles bigint, _node bigint, _keys array<bigint>"), "sketches")

    # Equal sets are one node, for which any one of its documents stands in.
    nodes = sketches.filter("_node IS NOT NULL").groupBy("_node").agg(
        F.min("_row").alias("_row"), F.first("n_shingles").alias("_n"), F.first("_keys").alias("_keys"))
    keyed = saved(nodes.select("_node", "_row", "_n", F.explode("_keys").alias("_key")), "keys")
    shared = saved(keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_crowd")).filter("_crowd > 1"), "shared-keys")
    entries = saved(keyed.join(shared, "_key"), "entries")
    # The text that many others are copies of shares most keys with them, so it makes the best centre.
    company = entries.groupBy("_node").agg(F.sum("_crowd").alias("_company"))

    texts = rows.join(entries.select("_row").distinct(), "_row", "left_semi").dropDuplicates(["_row"])
    sets = saved(texts.select("text").mapInArrow(_full_sets, "_node bigint, _shingles array<bigint>, _parity array<bigint>"), "shingle-sets")
    labels = components(_links(saved(entries.select("_key", "_node", "_n").join(company, "_node"), "entries"), sets))

    grouped = saved(sketches.select("doc_id", "n_shingles", "_node").join(labels, "_node", "left").withColumn(
        "_component", F.coalesce("_component", "_node")), "grouped")
    names = saved(grouped.filter("_component IS NOT NULL").groupBy("_component").agg(F.min("doc_id").alias("component_id")), "names")
    named = grouped.join(names, "_component", "left")
    component = F.when(F.col("_component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
