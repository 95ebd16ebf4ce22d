"""Encoding and decoding texts with a SentencePiece model, as a relational lattice.

A text is cut before every run of spaces, around line breaks and between a
word and the punctuation after it, where no piece of the model may cross. For each distinct word of a partition, all substrings up to the longest piece are joined to the
piece table; the matches are the edges of the word's lattice. A higher-order aggregate folds
them into a path:

* ``merges``, for models whose scores are merge ranks: edges are taken from the best score down,
  and one that crosses an edge taken before is left out. This gives the model's own encoding.
* ``viterbi``, for models whose scores are log probabilities: the path with the highest sum.

Characters that no piece covers become one piece per byte. The words of a partition are numbered in
the order in which they first occur, and a new numbering starts once a group of words is full. Each
group is encoded by itself and read back by number, so texts are never shuffled, no word gathers
rows from everywhere, and a task holds one group at a time. Texts are stored with their group and
word numbers, so the ids do not depend on how a later read splits the files.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from fundlake.llm.common import saved
from fundlake.llm.words import slices
from fundlake.session import work_dir

SPACE = "▁"
_LETTER, _PUNCTUATION = r"[^\W\d_²]", f"[{re.escape(string.punctuation)}]"
_WORD = re.compile(rf"\n| *{_LETTER}++(?={_PUNCTUATION})| *[^ \n]+| +")

# Longer runs without a space, such as encoded files, are left to the model's own library.
LONGEST_WORD = 200

# Cuts of a word of up to this many characters fit into the bits of one integer.
_BITS = 62

_GROUP_WORDS = 1 << 20
# A group's lattice is folded in this many parts, small enough to be sorted in memory.
_GROUP_PARTS = 32


def _constant(values: list) -> Column:
    """An array of strings as one constant."""
    return F.split(F.lit(",".join(map(str, values))), ",")


def piece_table(spark: SparkSession, model: SentencePieceProcessor) -> DataFrame:
    """The ``piece``, ``id`` and ``score`` of every piece that can match text."""
    rows = [(model.id_to_piece(i), i, float(model.get_score(i))) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if any(re.search(rf"[^{SPACE}]{SPACE}|\n|{_LETTER}{_PUNCTUATION}", piece) for piece, *_ in rows):
        raise ValueError("the model has pieces that reach over a space, a line break or the end of a word")
    return spark.createDataFrame(rows, "piece string, id int, score double")


def _merged(edges: Column, length: Column) -> Column:
    """Ends of the pieces (with 0 before them) left by taking edges in the order of their scores."""
    def take(cuts: Column, edge: Column) -> Column:
        fits = F.array_contains(cuts, edge["start"]) & F.array_contains(cuts, edge["end"])
        return F.when(fits, F.filter(cuts, lambda c: (c <= edge["start"]) | (c >= edge["end"]))).otherwise(cuts)

    return F.aggregate(F.filter(edges, lambda e: e["end"] - e["start"] > 1), F.sequence(F.lit(0), length), take)


def _merged_bits(edges: Column) -> Column:
    """The same as ``_merged`` for short words, with a bit for each cut."""
    def take(cuts: Column, edge: Column) -> Column:
        fits = cuts.bitwiseAND(edge["ends"]) == edge["ends"]
        return F.when(fits, cuts.bitwiseAND(F.bitwise_not(edge["inner"]))).otherwise(cuts)

    return F.aggregate(edges, F.lit(-1).cast("bigint"), take)


def _best_path(edges: Column, length: Column) -> Column:
    """Ends of the pieces (with 0 before them) on the path with the highest sum of scores."""
    state = "struct<score:double,cuts:array<int>>"
    start = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        F.when(i == 0, F.lit(0.0)).alias("score"), F.when(i == 0, F.array(F.lit(0))).alias("cuts")).cast(state))

    def relax(best: Column, edge: Column) -> Column:
        origin = F.get(best, edge["start"])
        score = origin["score"] - edge["cost"]
        better = score > F.coalesce(F.get(best, edge["end"])["score"], F.lit(float("-inf")))
        reached = F.struct(score.alias("score"), F.concat(origin["cuts"], F.array(edge["end"])).alias("cuts")).cast(state)
        return F.when(better, F.transform(best, lambda x, i: F.when(i == edge["end"], reached).otherwise(x))).otherwise(best)

    ordered = F.array_sort(edges, lambda a, b: a["start"] - b["start"])
    return F.get(F.aggregate(ordered, start, relax), length)["cuts"]


def encode_words(words: DataFrame, pieces: DataFrame, byte_ids: list[int], rule: str = "merges", key: tuple[str, ...] = ("word",)) -> DataFrame:
    """The piece ``ids`` of each ``word``, in which U+2581 stands for a space, under its unique ``key``."""
    longest = pieces.agg(F.max(F.length("piece"))).first()[0]
    starts = words.select("*", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
    ends = starts.select("*", F.explode(F.sequence(
        F.col("start") + 1, F.least(F.col("start") + longest, F.length("word")))).alias("end"))
    matches = ends.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start"))).join(
        F.broadcast(pieces), "piece", "left").filter("id IS NOT NULL OR end = start + 1")
    # A single character without a piece still is an edge, at the lowest score.
    edge = F.struct(
        (-F.coalesce("score", F.lit(-1e30))).alias("cost"), "start", "end", "id", F.expr("IF(id IS NULL, piece, NULL) AS char"),
        F.expr("shiftleft(1L, start) | shiftleft(1L, end) AS ends"), F.expr("shiftleft(1L, end) - shiftleft(1L, start + 1) AS inner"))
    lattice = matches.groupBy(*key).agg(
        F.sort_array(F.collect_list(edge)).alias("edges"), F.max("end").alias("length"), F.max(F.col("id").isNull()).alias("bytes"))

    short = (F.col("length") <= _BITS) if rule == "merges" else F.lit(False)
    cuts = (_merged if rule == "merges" else _best_path)(F.col("edges"), F.col("length"))
    path = lattice.select("*", F.when(short, _merged_bits(F.col("edges"))).alias("bits"), F.when(~short, cuts).alias("cuts"))
    taken = F.when(short, F.filter("edges", lambda e: (F.col("bits").bitwiseAND(e["ends"]) == e["ends"]) & (
        F.col("bits").bitwiseAND(e["inner"]) == 0))).otherwise(F.filter("edges", lambda e: F.array_contains("cuts", e["start"]) & (
            F.get(F.col("cuts"), F.array_position("cuts", e["start"]).cast("int")) == e["end"])))
    in_order = path.select(*key, "bytes", F.sort_array(F.transform(taken, lambda e: F.struct(e["start"], e["id"], e["char"]))).alias("path"))

    def char_bytes(char: Column) -> Column:
        digits = F.transform(F.sequence(F.lit(0), F.octet_length(char) - 1), lambda k: F.substring(F.hex(char), 2 * k + 1, F.lit(2)))
        return F.transform(digits, lambda d: F.element_at(_constant(byte_ids).cast("array<int>"), F.conv(d, 16, 10).cast("int") + 1))

    with_bytes = F.flatten(F.transform("path", lambda e: F.when(e["id"].isNotNull(), F.array(e["id"])).otherwise(char_bytes(e["char"]))))
    return in_order.select(*key, F.when(F.col("bytes"), with_bytes).otherwise(F.col("path.id")).alias("ids"))


class _WordGroups:
    """Numbers the words of a partition's texts, in groups of about ``_GROUP_WORDS`` distinct ones, which end between texts."""

    def __init__(self) -> None:
        self.group = -1
        self.next()

    def next(self) -> None:
        self.group += 1
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__

    def full(self) -> bool:
        return len(self.numbers) >= _GROUP_WORDS

    def number(self, text: str | None) -> np.ndarray:
        """The numbers of the text's words; the model sees a space before every text."""
        words = _WORD.findall(" " + text.replace(SPACE, " ")) if text else []
        return np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))


def _number_words(model_path: str, schema: pa.Schema):
    def row_batch(n: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every text with its group and the ``numbers`` of its words, and the words of each group.

        Words too long for the lattice come with their ids.
        """
        part, groups = TaskContext.get().partitionId(), _WordGroups()
        model = SentencePieceProcessor(model_file=model_path)

        def held() -> Iterator[pa.RecordBatch]:
            words = iter(groups.numbers.items())
            while some := list(islice(words, 1 << 16)):
                long = [len(word) > LONGEST_WORD for word, _ in some]
                yield row_batch(
                    len(some), part=pa.array([part] * len(some)), group=pa.array([groups.group] * len(some)),
                    number=pa.array([number for _, number in some]),
                    word=pa.array([None if x else word for (word, _), x in zip(some, long, strict=True)], pa.string()),
                    ids=pa.array([_by_library(model, word) if x else None for (word, _), x in zip(some, long, strict=True)], pa.list_(pa.int32())))

        for rows in (part for batch in batches for part in slices(batch)):
            group, numbers = [], []
            for text in rows["text"]:
                if groups.full():
                    yield from held()
                    groups.next()
                numbers.append(groups.number(text.as_py()))
                group.append(groups.group)
            yield row_batch(len(rows), part=pa.array([part] * len(rows)), group=pa.array(group), doc_id=rows["doc_id"], text=rows["text"], numbers=_lists(numbers))
        yield from held()

    return number


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays))


def _assemble(folder: str):
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, known = None, None
        for rows in (part for batch in batches for part in slices(batch)):
            encoded = []
            for part, group, numbers in zip(rows["part"].to_pylist(), rows["group"].to_pylist(), rows["numbers"], strict=True):
                if (part, group) != place:
                    place, known = (part, group), None
                    known = _read_group(f"{folder}/part={part}/group={group}")
                encoded.append(_joined(numbers.values.to_numpy(), *known))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["text"], _lists(encoded)], ["doc_id", "text", "ids"])

    return assemble


def _joined(numbers: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The ids of the numbered words, one after the other."""
    lengths = sizes[numbers]
    before = np.cumsum(lengths) - lengths
    return ids[np.arange(lengths.sum()) + np.repeat(starts[numbers] - before, lengths)]


def _by_library(model: SentencePieceProcessor, word: str) -> list[int]:
    # The library puts a space before every text; a line break keeps it apart.
    return model.encode(word[1:]) if word[0] == " " else model.encode("\n" + word)[2:]


def _read_group(uri: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each number of a group, where its ids start and how many there are; and all ids."""
    store, path = fs.FileSystem.from_uri(uri)
    found = [file.path for file in store.get_file_info(fs.FileSelector(path, allow_not_found=True)) if file.path.endswith(".parquet")]
    numbers, sizes, ids = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for name in found:
        with store.open_input_file(name) as source:
            for batch in pq.ParquetFile(source).iter_batches(columns=["number", "ids"]):
                numbers.append(batch["number"].to_numpy())
                sizes.append(pc.list_value_length(batch["ids"]).to_numpy())
                ids.append(batch["ids"].flatten().to_numpy())
    order, lengths = np.concatenate(numbers), np.concatenate(sizes)
    by_number = np.zeros((2, len(order)), np.int64)
    by_number[:, order] = np.cumsum(lengths) - lengths, lengths
    return *by_number, np.concatenate(ids)


def encode_texts(docs: DataFrame, model_path: str, rule: str = "merges") -> DataFrame:
    """Add the piece ids of every text.

    Returns one row per input row: ``doc_id``, ``text`` and ``ids``. A null or empty text has no ids.
    ``model_path`` must be readable on every executor. ``docs`` is read once. Repeated rows are encoded
    like any other; an empty table gives no rows.
    """
    model = SentencePieceProcessor(model_file=model_path)
    read, folder = docs.select("doc_id", "text"), f"{work_dir(docs.sparkSession, 'pieces')}/words"
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in read.schema)
    numbered = StructType.fromDDL(f"part int, group int, number int, word string, ids array<int>, {types}, numbers array<int>")
    stored = saved(read.mapInArrow(_number_words(model_path, to_arrow_schema(numbered)), numbered), "words", "zstd")
    words = stored.filter("number IS NOT NULL").select("part", "group", "number", "word", "ids")
    groups = words.select("part", "group").distinct().count()
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    key = ("part", "group", "slice", "number")
    spread = words.filter("word IS NOT NULL").select(
        "part", "group", (F.col("number") % _GROUP_PARTS).alias("slice"), "number", F.translate("word", " ", SPACE).alias("word"),
    ).repartition(max(1, groups) * _GROUP_PARTS, *key[:3])
    encoded = encode_words(spread, piece_table(docs.sparkSession, model), byte_ids, rule, key).drop("slice")
    encoded.union(words.filter("word IS NULL").select("part", "group", "number", "ids")).write.partitionBy("part", "group").parquet(
        folder, compression="zstd")
    return stored.filter("numbers IS NOT NULL").select("part", "group", *read.columns, "numbers").mapInArrow(_assemble(folder), f"{types}, ids array<int>")


def decode_ids(ids: Column, model_path: str) -> Column:
    """The text that an array of piece ids stands for."""
    model = SentencePieceProcessor(model_file=model_path)
    known = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else p.replace(SPACE, " ").encode()
             for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    parts = F.transform(ids, lambda i: F.element_at(_constant([k.hex() for k in known]), i + 1))
    return F.substring(F.unhex(F.array_join(parts, "")).cast("string"), 2, 1 << 30)
