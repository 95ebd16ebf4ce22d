"""Language-model scores of texts: context-tree weighting, with a word-count model beside it.

A context tree over bytes is built for each language of the training documents. A text's
language is not given to the model: its probability is the mean over the trees. The trees grow
with the documents, so no task holds a whole one: the nodes under the same last bytes are built
together, and every distinct byte with its context (a gram) is scored there once and joined to
the texts. The most frequent words and grams are looked up in the tasks instead, which
keeps most of the rows, and every very common one, out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import saved
from fundlake.llm.context_tree import ContextTree, byte_contexts, count_nodes, mask, shorten, word_contexts
from fundlake.llm.words import slices, split_words

END = b"\n"

# Contexts seen less often are not told apart from the other rare ones after the same shorter context.
LEAST_SEEN = 2

# The tree's nodes under each context of this many bytes are in one task. Those above them are few at any size of corpus.
SPLIT = 3

# Languages with a smaller share of the training words have one tree together.
LEAST_LANGUAGE = 0.02

# How many of the most frequent words, and of the most frequent bytes with their contexts, are looked up in the tasks.
FREQUENT = 1 << 16
FREQUENT_GRAMS = 1 << 21

_GRAM = (1 << 56) - 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and text ends by language; those of documents not trained on count zero times."""
    for batch in (part for whole in batches for part in slices(whole)):
        words, doc = split_words(batch["text"])
        languages = batch["_lang"].dictionary_encode()
        code = np.where(batch["_train"].to_numpy(zero_copy_only=False), languages.indices.to_numpy(), -1)
        for k in np.unique(code):
            counts = words.filter(pa.array(code[doc] == k)).value_counts()
            found = pa.concat_arrays([counts.field(0).cast(pa.binary()), pa.array([END], pa.binary())])
            times = np.append(counts.field(1).to_numpy(), (code == k).sum())
            lang = languages.dictionary[int(k)].as_py() if k >= 0 else None
            yield pa.RecordBatch.from_arrays(
                [found, pa.array([lang] * len(found), pa.string()), pa.array(times * (k >= 0), pa.int64())], ["_word", "_lang", "_n"])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each context, by tree; packed as tree, context and byte.

    Those of documents not trained on count zero times.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def summed() -> pa.RecordBatch:
        grams, which = np.unique(np.concatenate([g for g, _ in held]), return_inverse=True)
        n = np.bincount(which, np.concatenate([n for _, n in held]), len(grams)).astype(np.int64)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["_gram", "_n"])

    for batch in (part for whole in batches for part in slices(whole, size=4 << 20)):
        contexts, following, text = byte_contexts(batch["text"])
        tree, train = batch["_tree"].to_numpy().astype(np.int64), batch["_train"].to_numpy(zero_copy_only=False)
        grams = tree[text] << 56 | contexts << 8 | following
        for trained in (True, False):
            found, n = np.unique(grams[train[text] == trained], return_counts=True)
            held.append((found, n * trained))
        if sum(len(g) for g, _ in held) > 1 << 22:
            yield summed()
    if held:
        yield summed()


def _subtrees(batches: Iterator[pa.RecordBatch], rows: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tree, gram and count of the rows, which are ordered by ``_suffix``, in runs that end between suffixes."""
    waiting: list[pa.RecordBatch] = []
    new = 0

    def run(table: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        packed = table["_gram"].to_numpy()
        return packed >> 56, packed & _GRAM, table["_n"].to_numpy()

    for batch in batches:
        waiting.append(batch)
        new += len(batch)
        if new >= rows:
            table, new = pa.concat_batches(waiting), 0
            suffix = table["_suffix"].to_numpy()
            end = int(np.searchsorted(suffix, suffix[-1]))
            if end:
                yield run(table.slice(0, end))
            waiting = [table.slice(end)]
    if waiting:
        yield run(pa.concat_batches(waiting))


def _lower_part(grams: np.ndarray, n: np.ndarray, above: ContextTree | None = None) -> ContextTree:
    depth, name, zeros, ones = count_nodes(grams, n, SPLIT)
    kept = zeros + ones >= LEAST_SEEN
    return ContextTree(depth[kept], name[kept], zeros[kept], ones[kept], first=SPLIT, above=above)


_SUMS = ["zeros", "ones", "held_zeros", "held_ones", "held_log"]


def _sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the deepest nodes of the upper part have seen, and what their children hold."""
    for tree, grams, n in _subtrees(batches):
        for k in np.unique(tree[n > 0]):
            at = (tree == k) & (n > 0)
            depth, name, zeros, ones = count_nodes(grams[at], n[at], SPLIT - 1)
            top = depth == SPLIT - 1
            name, part = name[top], _lower_part(grams[at], n[at])
            up = np.searchsorted(name, shorten(part.names[0], SPLIT - 1))
            sums = [zeros[top], ones[top], *[np.bincount(up, c, len(name)) for c in part.held]]
            yield pa.RecordBatch.from_arrays([pa.array(k << 56 | name), *[pa.array(c.astype(float)) for c in sums]], ["name", *_SUMS])


def _upper_parts(grams: DataFrame, trees: int) -> list[ContextTree]:
    """Each tree's nodes above the depth ``SPLIT``."""
    found = grams.mapInArrow(_sum_subtrees, "name bigint, " + ", ".join(f"{c} double" for c in _SUMS)).groupBy("name").agg(
        *[F.sum(c).alias(c) for c in _SUMS]).toArrow()
    packed, sums = found["name"].to_numpy(), np.stack([found[c].to_numpy() for c in _SUMS])
    parts = []
    for k in range(trees):
        at = packed >> 56 == k
        name, (zeros, ones, *held) = packed[at] & _GRAM, sums[:, at]
        levels = [(np.full(len(name), SPLIT - 1), name, zeros, ones, *held)]
        for depth in range(SPLIT - 2, -1, -1):
            name, which = np.unique(shorten(name, depth), return_inverse=True)
            zeros, ones = np.bincount(which, zeros, len(name)), np.bincount(which, ones, len(name))
            levels.append((np.full(len(name), depth), name, zeros, ones, *np.zeros((3, len(name)))))
        depth, name, zeros, ones, *held = (np.concatenate(c) for c in zip(*levels, strict=True))
        kept = zeros + ones >= LEAST_SEEN
        parts.append(ContextTree(depth[kept], name[kept], zeros[kept], ones[kept], last=SPLIT - 1, children=np.stack(held)[:, kept]))
    return parts


def _score_grams(upper):
    """Log10 probability of each distinct byte after its context under every tree."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, grams, n in _subtrees(batches):
            distinct, which = np.unique(grams, return_inverse=True)
            scores = np.empty((len(distinct), len(upper.value)), np.float32)
            for column, (k, above) in enumerate(upper.value):
                at = (tree == k) & (n > 0)
                scores[:, column] = _lower_part(grams[at], n[at], above).log10(distinct >> 8, distinct & 0xFF)
            lists = pa.ListArray.from_arrays(np.arange(len(distinct) + 1, dtype=np.int32) * scores.shape[1], scores.ravel())
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct), pa.array(np.bincount(which, n, len(distinct)).astype(np.int64)), lists], ["_gram", "_c", "_scores"])

    return score


def gram_scores(texts: DataFrame, trees: int) -> tuple[DataFrame, int]:
    """The ``_scores`` of every distinct ``_gram`` (context and byte) of the texts under each tree that has any, and their number.

    ``texts`` has ``text``, ``_tree`` and ``_train``. ``_c`` is how often the gram was trained on.
    """
    suffix = F.shiftright("_gram", 8).bitwiseAND(F.lit(mask(SPLIT)))
    grams = saved(texts.mapInArrow(_count_grams, "_gram bigint, _n bigint").groupBy("_gram").agg(F.sum("_n").alias("_n")), "grams")
    grams = grams.withColumn("_suffix", suffix).repartition("_suffix").sortWithinPartitions("_suffix")
    upper = list(enumerate(_upper_parts(grams, trees)))
    upper = [(k, part) for k, part in upper if len(part.names[0])] or upper[:1]
    scored = grams.mapInArrow(_score_grams(texts.sparkSession.sparkContext.broadcast(upper)), "_gram bigint, _c bigint, _scores array<float>")
    return saved(scored, "gram-scores"), len(upper)


def _frequent_grams(scored: DataFrame, trees: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent grams in order, with their scores."""
    size = F.floor(8 * F.log2(F.col("_c") + 1))
    sizes = sorted(scored.groupBy(size.alias("size")).count().collect(), reverse=True)
    within = [r["size"] for r, n in zip(sizes, np.cumsum([r["count"] for r in sizes]), strict=True) if n <= FREQUENT_GRAMS]
    top = scored.filter(size >= min(within, default=1 << 10)).select("_gram", *[F.col("_scores")[k].alias(f"v{k}") for k in range(trees)]).toArrow()
    grams = top["_gram"].to_numpy()
    order = np.argsort(grams)
    return grams[order], np.stack([top[f"v{k}"].to_numpy()[order] for k in range(trees)], axis=1)


def _sum_frequent(frequent):
    """For each text, sums over its frequent words and grams; each of the others as a row of its own."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, values, grams, scores = frequent.value
        scores = np.append(scores, np.zeros((1, scores.shape[1]), scores.dtype), axis=0)
        names = ["_row", "doc_id", "_word", "_gram", "_n", "_sums"]
        for batch in (part for whole in batches for part in slices(whole, size=4 << 20)):
            found, doc = split_words(batch["text"])
            codes = found.dictionary_encode()
            place = pc.index_in(codes.dictionary.cast(pa.binary()), value_set=words).fill_null(-1).to_numpy(zero_copy_only=False)
            code = codes.indices.to_numpy(zero_copy_only=False)
            at, n = place[code], len(batch)
            tokens = np.bincount(doc, minlength=n) + 1
            sums = [np.bincount(doc[at >= 0], column[at[at >= 0]], n) for column in values.T]

            contexts, following, text = word_contexts(found, doc, n)
            distinct, which = np.unique(contexts << 8 | following, return_inverse=True)
            known = np.searchsorted(grams, distinct)
            known[np.append(grams, -1)[known] != distinct] = -1
            seen = known[which]
            sums = np.stack([tokens, *sums, *[np.bincount(text, column[seen], n) for column in scores.T]], axis=1).astype(float)
            lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * sums.shape[1], sums.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch["_row"], batch["doc_id"], pa.nulls(n, pa.binary()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), lists], names)

            def rows(of: np.ndarray, times: np.ndarray, word: pa.Array | None, gram: pa.Array | None) -> pa.RecordBatch:
                n = len(of)
                return pa.RecordBatch.from_arrays([
                    batch["_row"].take(pa.array(of)), pa.nulls(n, batch["doc_id"].type), pa.nulls(n, pa.binary()) if word is None else word,
                    pa.nulls(n, pa.int64()) if gram is None else gram, pa.array(times, pa.int64()), pa.nulls(n, lists.type)], names)

            rare, times = np.unique(doc[at < 0] * len(place) + code[at < 0], return_counts=True)
            if len(rare):
                yield rows(rare // len(place), times, codes.dictionary.take(pa.array(rare % len(place))).cast(pa.binary()), None)
            rare, times = np.unique(text[seen < 0] * len(distinct) + which[seen < 0], return_counts=True)
            if len(rare):
                yield rows(rare // len(distinct), times, None, pa.array(distinct[rare % len(distinct)]))

    return add


def _bucket(modulus: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % modulus


def language_model_scores(docs: DataFrame) -> DataFrame:
    """Score every text under models learned from nine tenths of the documents.

    Documents whose identifier has a CRC-32 divisible by ten are held out of training. Tokens
    are the words with A-Z lower-cased, and one end per text. Returns one row per input row:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word counts with 0.1 added to each) and ``score`` (context trees), both log10
    probabilities of the whole text. A null or empty text is one end. A null language is a
    language of its own; repeated rows count as often as they occur. Without training
    documents every word is unknown and every bit has an even chance.
    """
    sc = docs.sparkSession.sparkContext
    read = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("_lang"), (_bucket(10) != 0).alias("_train"))
    counts = saved(read.select("text", "_lang", "_train").mapInArrow(_count_words, "_word binary, _lang string, _n bigint")
                   .groupBy("_word", "_lang").agg(F.sum("_n").alias("_n")), "word-counts")

    languages = counts.groupBy("_lang").agg(F.sum("_n").alias("_n"))
    total = languages.agg(F.sum("_n")).first()[0] or 0
    large = [r["_lang"] for r in languages.filter(F.col("_n") > LEAST_LANGUAGE * total).orderBy("_lang").collect()]
    place = F.array_position(F.lit(large), F.col("_lang")) if large else F.lit(0)  # from 1 on, and 0 for the other languages
    tree = F.when(place > 0, place - 1).otherwise(len(large)).cast("bigint")
    scored, trees = gram_scores(read.select("text", tree.alias("_tree"), "_train"), len(large) + 1)

    distinct = saved(counts.groupBy("_word").agg(F.sum("_n").alias("_c")), "vocabulary")
    vocabulary = distinct.agg(F.count_if(F.col("_c") > 0)).first()[0]
    values = [(F.col("_c") > 0).cast("double").alias("v0"), F.log10(F.col("_c") + 0.1).alias("v1")]
    end = distinct.filter(F.col("_word") == F.lit(END)).select(*values).first() or [0.0, 0.0]
    top = distinct.filter(F.col("_word") != F.lit(END)).orderBy(F.desc("_c"), "_word").limit(FREQUENT).select("_word", *values).toArrow()
    table = np.stack([top["v0"].to_numpy(), top["v1"].to_numpy()], axis=1)
    frequent = sc.broadcast((top["_word"].combine_chunks().cast(pa.binary()), table, *_frequent_grams(scored, trees)))

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    word_key = F.xxhash64("_word").bitwiseOR(F.lit(-1 << 63))  # negative, as no gram is
    parts = saved(read.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "text").mapInArrow(
        _sum_frequent(frequent), f"_row bigint, doc_id {doc_id}, _word binary, _gram bigint, _n bigint, _sums array<double>").select(
        "_row", "doc_id", F.when(F.col("_word").isNotNull(), word_key).otherwise(F.col("_gram")).alias("_key"), "_n", "_sums"), "text-parts")

    sums = [f"s{k}" for k in range(2 + trees)]
    zero = F.lit(0.0)
    lookup = distinct.select(word_key.alias("_key"), *values, *[zero.alias(f"v{k + 2}") for k in range(trees)]).union(
        scored.select("_gram", zero, zero, *[F.col("_scores")[k].cast("double") for k in range(trees)]))
    rare = parts.filter("_key IS NOT NULL").select("_row", "_key", "_n").join(lookup, "_key").groupBy("_row").agg(
        *[F.sum(F.col("_n") * F.col(f"v{k}")).alias(s) for k, s in enumerate(sums)])
    whole = parts.filter("_key IS NULL").select(
        "_row", "doc_id", F.col("_sums")[0].cast("bigint").alias("n_tokens"), *[F.col("_sums")[k + 1].alias(f"f{k}") for k in range(len(sums))])
    joined = whole.join(rare, "_row", "left").select(
        "doc_id", "n_tokens", *[(F.col(f"f{k}") + F.coalesce(s, zero) + (end[k] if k < 2 else 0.0)).alias(s) for k, s in enumerate(sums)])

    best = F.greatest(*sums[2:]) if trees > 1 else F.col(sums[2])
    mixture = best + F.log10(sum(F.pow(F.lit(10.0), F.col(s) - best) for s in sums[2:]) / trees)
    return joined.select(
        "doc_id", (_bucket(10) == 0).alias("held_out"), "n_tokens", F.round("s0").cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("s1") - F.col("n_tokens") * F.log10(F.lit(total + 0.1 * (vocabulary + 1)))).alias("base_score"), mixture.alias("score"))
