"""Token ids of documents in binary files, ordered by document and packed with Simple-8b.

A file holds, as little-endian 64-bit integers: the number of documents, blocks, words and
escaped values; the documents' identifiers; the end of each document among the file's ids; the
offset of each block's first word, and their end; the words; the escaped values.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlake.llm.common import saved
from fundlake.llm.files import new_file, open_file
from fundlake.llm.simple8b import pack, unpack
from fundlake.llm.words import SPACE, slices
from fundlake.session import work_dir

END_ID = 2
FILE_IDS = 1 << 22

# A null identifier is stored as the smallest integer.
NO_ID = np.iinfo(np.int64).min

# Byte-level tokenizers never join a word with white space that follows it, so a text is cut before
# its white space, and each worker remembers this many pieces, and as many that it used before them.
_REMEMBERED = 1 << 19

# Pieces are encoded together in texts of about this many bytes.
_JOINED = 1 << 16

# The UTF-8 bytes of white space beyond ASCII, which tokenizers take together with spaces that follow it.
_WIDE_SPACES = np.array([int.from_bytes(chr(c).encode()) for c in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])


def _split(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts, and the number of pieces in each."""
    joined = pa.array(texts, pa.large_string())
    bounds = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[:bounds[-1]]
    space = SPACE[data]
    first = np.zeros(len(data), bool)
    first[1:] = space[1:] & ~space[:-1]
    starts = np.flatnonzero(first)
    wide = np.flatnonzero(data[starts - 1] >= 0x80)
    last = [data[starts[wide] - back].astype(np.int64) << 8 * (back - 1) for back in (1, 2, 3)]
    within = np.isin(last[0] | last[1], _WIDE_SPACES) | np.isin(last[0] | last[1] | last[2], _WIDE_SPACES)
    first[starts[wide[within]]] = False
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(first)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), joined.buffers()[2]])
    return pieces.dictionary_encode(), np.diff(np.searchsorted(starts, bounds))


class TextEncoder:
    """Ids of texts as little-endian 32-bit integers, with the encodings of recent words at hand."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        # A byte-level tokenizer writes every byte of a token as one character.
        names = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(names.values(), default=0) + 1, np.int64)
        self.sizes[list(names.values())] = [len(name) for name in names]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        pieces, counts = _split(texts)
        if len(self.known) > _REMEMBERED:
            self.earlier, self.known = self.known, {}
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, distinct))
        missing = [k for k, ids in enumerate(found) if ids is None]
        again = {piece: self.earlier[piece] for piece in map(distinct.__getitem__, missing) if piece in self.earlier}
        self.known.update(again)
        self._learn([piece for piece in map(distinct.__getitem__, missing) if piece not in again])
        for k in missing:
            found[k] = self.known[distinct[k]]
        found = pa.array(found, pa.large_binary()).take(pieces.indices)
        ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1) if len(found) else np.zeros(1, np.int64)
        ids, bounds = memoryview(found.buffers()[2] or b""), ends[np.cumsum([0, *counts])].tolist()
        return [bytes(ids[a:b]) for a, b in itertools.pairwise(bounds)]

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces: many in one text where each starts with white space and ends without."""
        alone, together, size = [], [[]], 0
        for piece in pieces:
            if piece[:1].isspace() and (0x20 < piece[-1] < 0x80 or not piece.decode()[-1].isspace()):
                if size > _JOINED:
                    together.append([])
                    size = 0
                together[-1].append(piece)
                size += len(piece)
            else:
                alone.append(piece)
        for some in together:
            whole, = self.tokenizer.encode_batch_fast([b"".join(some).decode()], add_special_tokens=False)
            ids = np.array(whole.ids, "<u4")
            reached, wanted = np.append(0, np.cumsum(self.sizes[ids])), np.cumsum([0, *map(len, some)])
            cuts = np.searchsorted(reached, wanted)
            if reached[-1] != wanted[-1] or (reached[cuts] != wanted).any():
                alone += some  # the tokenizer changes the text, so its tokens do not tell where a piece ends
                continue
            packed, cuts = ids.tobytes(), (4 * cuts).tolist()
            self.known.update((piece, packed[a:b]) for piece, a, b in zip(some, cuts, cuts[1:], strict=False))
        for piece, found in zip(alone, self.tokenizer.encode_batch_fast([p.decode() for p in alone], add_special_tokens=False), strict=True):
            self.known[piece] = np.array(found.ids, "<u4").tobytes()


_ENCODERS: dict[str, TextEncoder] = {}


def write_file(uri: str, doc_ids: list[int | None], encoded: list[bytes]) -> None:
    """One file with the ids of the given documents, each followed by the end id."""
    end = np.array([END_ID], "<u4").tobytes()
    ids = np.frombuffer(b"".join(part for text in encoded for part in (text, end)), "<u4")
    words, offsets, escaped = pack(ids)
    ends = np.cumsum([len(text) // 4 + 1 for text in encoded])
    names = np.array([NO_ID if d is None else d for d in doc_ids], "<i8")
    with new_file(uri) as out:
        for part in ([len(doc_ids), len(offsets) - 1, len(words), len(escaped)], names, ends, offsets, words, escaped):
            out.write(np.asarray(part).astype("<i8" if part is names else "<u8").tobytes())


def read_file(uri: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Identifiers, ends and ids of a file's documents."""
    with open_file(uri) as file:
        docs, blocks, words, escaped = np.frombuffer(file.read(32), "<u8").astype(int)
        sizes = (docs, docs, blocks + 1, words, escaped)
        names, ends, offsets, packed, rest = (np.frombuffer(file.read(8 * int(n)), "<u8") for n in sizes)
    ends = ends.astype(np.int64)
    return names.view(np.int64), ends, unpack(packed, offsets.astype(np.int64), rest, int(ends[-1])).astype("<u4")


def _write(folder: str, tokenizer: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        encoder = _ENCODERS.get(tokenizer) or _ENCODERS.setdefault(tokenizer, TextEncoder(tokenizer))
        names: list[int | None] = []
        encoded: list[bytes] = []

        def flush() -> pa.RecordBatch:
            nonlocal number
            uri, ids = f"{folder}/part-{part:06d}-{number:06d}.s8b", sum(map(len, encoded)) // 4 + len(encoded)
            write_file(uri, names, encoded)
            row = pa.RecordBatch.from_pylist([{"file": uri, "part": part, "number": number, "ids": ids}])
            number += 1
            names.clear()
            encoded.clear()
            return row

        waiting = 0
        for rows in (part for batch in batches for part in slices(batch)):
            new = encoder.encode([text or "" for text in rows["text"].to_pylist()])
            for name, ids in zip(rows["doc_id"].to_pylist(), new, strict=True):
                names.append(name)
                encoded.append(ids)
                waiting += len(ids) // 4
                if waiting >= FILE_IDS:
                    yield flush()
                    waiting = 0
        if names:
            yield flush()

    return write


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Write the ids of all texts into files in ``folder`` in ascending ``doc_id`` order, null first.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor can read. A null
    text is empty; every document ends with the end id. A marker of the tokenizer within a text
    becomes its own id, as in the tokenizers library. Returns the files: ``file``, ``start`` (ids in all
    earlier files) and ``ids``.
    """
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(F.col("doc_id").asc()).sortWithinPartitions("doc_id")
    files = saved(ordered.mapInArrow(_write(folder, tokenizer), "file string, part bigint, number bigint, ids bigint"), "token-files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"), "ids")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            names, ends, ids = read_file(file["file"])
            starts = np.concatenate([[0], ends[:-1]])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, mask=names == NO_ID), pa.array(starts + file["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """What the ``files`` hold: one row per document with ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers)."""
    spread = saved(files, "file-starts")
    tasks = max(1, spread.count())
    return spread.repartition(tasks, "file").mapInArrow(_read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def packed_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write all texts as token files in the session's shared folder and read them back."""
    return read_token_files(write_token_files(docs, tokenizer, work_dir(docs.sparkSession, "tokens")))
