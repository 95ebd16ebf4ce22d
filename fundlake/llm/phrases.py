"""Phrases of two to five words that occur together far more often than by chance.

Every word of a text is a pointer to the suffix that starts there. Pointers are first counted by
their leading two words over the whole corpus, and those with rare leading words are abandoned:
no frequent phrase can begin there. The others are routed by their leading three words to tasks
that part them by multikey three-way quicksort: a pivot word splits the pointers into smaller,
equal and larger ones, the equal ones go on with the next word, and parts that have become too
small for a frequent phrase are abandoned. The size of an equal part is the phrase's count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.common import saved
from fundlake.llm.words import LOWER, SPACE, mix, slices, text_bytes, word_hashes, word_spans

LONGEST = 5
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]

#: The language of texts without one.
UNKNOWN = "und"

# Tasks learn which words and pairs are frequent from a bitmap of this many bits (8 MB) over their
# keys, whatever their number. A rare one that shares a bit costs time, not correctness.
FILTER_BITS = 26
_BITMAP_BYTES = 4096  # that one row of Spark's bitmap aggregate holds

_BREAK = 10
_PLAIN = LOWER.copy()
_PLAIN[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK

# Texts are searched in stretches of about this many bytes, and suffixes sorted about this many at a time.
_STRETCH = 4 << 20
_SORTED = 1 << 20


def _stretches(texts: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of ``texts``, lower-cased and with a line end for each mark that parts pieces, cut between pieces."""
    data = _PLAIN[np.frombuffer(b"\n".join(t.tobytes() for t in text_bytes(texts)), np.uint8)]
    ends = np.append(np.flatnonzero(data == _BREAK) + 1, len(data))
    at = 0
    while at < len(data):
        last = max(np.searchsorted(ends, at + _STRETCH, "right") - 1, np.searchsorted(ends, at, "right"))
        yield data[at:ends[last]]
        at = ends[last]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Languages with stretches of their texts and the keys of the words in them."""
    for batch in batches:
        for rows in slices(batch):
            languages = pc.fill_null(rows["lang"], UNKNOWN)
            for language in pc.unique(languages).to_pylist():
                salt = np.frombuffer(hashlib.blake2b(language.encode(), digest_size=8).digest(), np.uint64)
                for data in _stretches(rows["text"].filter(pc.equal(languages, language))):
                    yield language, data, np.maximum(mix(word_hashes(data) ^ salt), np.uint64(1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, data, keys in _words(batches):
        found, first, times = np.unique(keys, return_index=True, return_counts=True)
        starts, ends = word_spans(data)
        bounds = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[~SPACE[data]])])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array([language] * len(found), pa.string()),
             words.take(pa.array(first)).cast(pa.large_string()).cast(pa.string()), pa.array(times)], ["_key", "lang", "word", "n"])


def key_filter(rows: DataFrame, key: Column) -> np.ndarray:
    """A bitmap of the ``key`` values in ``rows``, of the same size for any number of them."""
    place = F.shiftrightunsigned(key, 64 - FILTER_BITS) + 1
    parts = rows.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("bits")).collect()
    bitmap = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part in parts:
        bitmap[(part["part"] - 1) * _BITMAP_BYTES:part["part"] * _BITMAP_BYTES] = np.frombuffer(part["bits"], np.uint8)
    return bitmap


def _in_filter(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - FILTER_BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _pair_key(first, second):
    """What the filter of pairs is kept by, for columns of Spark or arrays."""
    if isinstance(first, Column):
        return first.bitwiseXOR(F.shiftleft(second, 1))
    return first ^ second << np.uint64(1)


def _combined(columns: list[np.ndarray]) -> pa.RecordBatch:
    """The distinct rows of the given word columns, with their number as ``n``."""
    name = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        name = mix(name + column)
    _, first, times = np.unique(name, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [*[pa.array(column[first].view(np.int64)) for column in columns], pa.array(times)], [*WORDS[:len(columns)], "n"])


def _adjacent(data: np.ndarray) -> np.ndarray:
    """For each word but the last, whether the next one is in the same piece."""
    piece = np.searchsorted(np.flatnonzero(data == _BREAK), word_spans(data)[0])
    return piece[:-1] == piece[1:]


def _count_pairs(frequent):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, keys in _words(batches):
            known = _in_filter(frequent.value, keys)
            at = np.flatnonzero(_adjacent(data) & known[:-1] & known[1:]) if len(keys) else []
            if len(at):
                yield _combined([keys[at], keys[at + 1]])

    return count


def _suffixes(frequent):
    """Suffixes of three to five words, cut before the first rare pair and filled up with zeros."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, keys in _words(batches):
            if len(keys) < 3:
                continue
            go_on = np.zeros(len(keys) + LONGEST, bool)
            go_on[:len(keys) - 1] = _adjacent(data) & _in_filter(frequent.value, _pair_key(keys[:-1], keys[1:]))
            keys = np.append(keys, np.zeros(LONGEST, np.uint64))
            at = np.flatnonzero(go_on[:-1] & go_on[1:])
            if len(at):
                columns, reached = [keys[at], keys[at + 1], keys[at + 2]], np.ones(len(at), bool)
                for k in range(3, LONGEST):
                    reached = reached & go_on[at + k - 1]
                    columns.append(np.where(reached, keys[at + k], np.uint64(0)))
                yield _combined(columns)

    return find


def frequent_prefixes(suffixes: np.ndarray, times: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """Prefixes of the ``suffixes`` (a row of words each, filled up with zeros) that occur ``least`` times or more.

    ``times`` says how often each suffix occurs.
    """
    parts = [(np.arange(len(suffixes)), 0)]
    while parts:
        rows, depth = parts.pop()
        if times[rows].sum() < least:
            continue
        words = suffixes[rows, depth]
        pivot = words[len(words) // 2]
        parts += [(rows[words < pivot], depth), (rows[words > pivot], depth)]
        equal = rows[words == pivot]
        count = int(times[equal].sum())
        if pivot and count >= least:
            yield suffixes[equal[0], :depth + 1], count
            if depth + 1 < suffixes.shape[1]:
                parts.append((equal, depth + 1))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted suffixes and their counts, about ``_SORTED`` at a time; those with the same leading three words stay together."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
        held += len(batch)
        if held >= _SORTED:
            rows = np.concatenate(waiting, axis=1)
            ends = np.flatnonzero((np.diff(rows[:3]) != 0).any(axis=0)) + 1
            if len(ends):
                yield rows[:-1, :ends[-1]].T, rows[-1, :ends[-1]]
                rows = rows[:, ends[-1]:]
            waiting, held = [rows], 0
    if waiting:
        rows = np.concatenate(waiting, axis=1)
        yield rows[:-1].T, rows[-1]


def _count_phrases(least: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes, times in _runs(batches):
            found = [(words.tolist(), n) for words, n in frequent_prefixes(np.ascontiguousarray(suffixes), times, least) if len(words) > 2]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in found], pa.list_(pa.int64())), pa.array([n for _, n in found], pa.int64())], ["_words", "a"])

    return count


def frequent_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The words of ``texts`` (``lang``, ``text``) and the phrases that occur ``least`` times or more.

    Words: ``_key`` (unique over all languages), ``lang``, ``word``, ``n``. Phrases: ``_words`` (keys), ``a``.
    """
    context = texts.sparkSession.sparkContext
    words = saved(texts.mapInArrow(_count_words, "_key bigint, lang string, word string, n bigint")
                  .groupBy("_key", "lang", "word").agg(F.sum("n").alias("n")), "words")
    known = context.broadcast(key_filter(words.filter(F.col("n") >= least), F.col("_key")))
    pairs = saved(texts.mapInArrow(_count_pairs(known), "w1 bigint, w2 bigint, n bigint")
                  .groupBy("w1", "w2").agg(F.sum("n").alias("n")).filter(F.col("n") >= least), "word-pairs")
    leading = context.broadcast(key_filter(pairs, _pair_key(F.col("w1"), F.col("w2"))))
    schema = ", ".join(f"{w} bigint" for w in [*WORDS, "n"])
    # Equal suffixes are added up after the exchange, so what one leading phrase brings into a task is distinct.
    routed = texts.mapInArrow(_suffixes(leading), schema).repartition(*WORDS[:3]).groupBy(*WORDS).agg(F.sum("n").alias("n"))
    longer = routed.sortWithinPartitions(*WORDS[:3]).mapInArrow(_count_phrases(least), "_words array<bigint>, a bigint")
    return words, saved(pairs.select(F.array("w1", "w2").alias("_words"), F.col("n").alias("a")).union(longer), "phrases")


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(16,0)")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much likelier they are than their parts side by side.

    Texts are lower-cased (A-Z) and parted at ``. , ; : ! ?`` and line ends; phrases of two to five
    words count wherever they occur within a piece, ``least`` times or more. A phrase scores
    ``floor(1000 * a * n / (l * r))`` for its counts as a whole (``a``) and of its two parts (``l``, ``r``) and for all
    words of its language (``n``), at the cut where that is lowest, ties to the first. Phrases that never
    occur outside a longer one are left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, ordered within a language by
    score, count, both descending, then phrase. Null and empty texts have no words; a null language is ``und``. Repeated
    rows count as often as they stand there. Very long texts are searched in stretches that end between pieces. An empty
    table gives no rows; other columns are not read.
    """
    words, phrases = frequent_phrases(docs.select(F.col("lang").cast("string"), "text"), least)
    spelled = phrases.select("_words", "a", F.posexplode("_words").alias("_at", "_key")).join(words.drop("n"), "_key")
    named = saved(spelled.groupBy("_words", "a").agg(
        F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("_at", "word"))).alias("_spelled")).select(  # at most five words
        "_words", "a", "lang", F.array_join("_spelled.word", " ").alias("phrase")), "spelled-phrases")

    counts = named.select("_words", "a").union(words.filter(F.col("n") >= least).select(F.array("_key"), "n"))
    cuts = named.withColumn("_k", F.explode(F.sequence(F.lit(1), F.size("_words") - 1)))
    for side, part in (("l", F.slice("_words", F.lit(1), F.col("_k"))), ("r", F.slice("_words", F.col("_k") + 1, F.size("_words")))):
        cuts = cuts.withColumn(f"_{side}", part).join(counts.select(F.col("_words").alias(f"_{side}"), F.col("a").alias(side)), f"_{side}").drop(f"_{side}")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    weighed = cuts.join(totals, "lang").withColumns({"_up": 1000 * _exact("a") * _exact("n"), "_down": _exact("l") * _exact("r")})
    scored = weighed.groupBy("_words", "lang", "phrase", "a", "n").agg(
        F.min(F.struct(F.expr("_up div _down").alias("score"), "_k", "l", "r")).alias("_best"))

    # A phrase within a longer one is also within one that is longer by a word and at least as frequent.
    inner = F.explode(F.array(*[F.slice("_words", F.lit(start), F.size("_words") - 1) for start in (1, 2)]))
    around = named.filter(F.size("_words") > 2).select(inner.alias("_words"), F.col("a").alias("_a"))
    kept = scored.join(around.groupBy("_words").agg(F.max("_a").alias("_a")), "_words", "left").filter(F.coalesce(F.col("_a") < F.col("a"), F.lit(True)))
    rows = kept.select("lang", "phrase", "a", "_best.l", "_best.r", "n", "_best.score")

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of many small shares go into the final order, so that no task sorts a whole language.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("phrase"), F.lit(shares))
    best = rows.withColumn("_share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_share").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
