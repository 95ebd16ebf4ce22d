"""Web pages as WARC archives: written as one gzip stream, then made addressable.

Many archives arrive as a single gzip stream, in which no record can be reached without
inflating all before it. The normaliser inflates such a file once, from start to end, and
writes every record as a gzip member of its own, with an index of the members' offsets beside
the file. On the way, records whose payload another page already has become revisit records.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import urllib.parse
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import saved
from fundlake.llm.files import new_file, open_file
from fundlake.session import work_dir

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
LEAST_REVISIT_BYTES = 100
LEVEL = 1
FILE_BYTES = 64 << 20  # of payload, after which a new file begins

# Marks a page without an identifier or an address.
NONE = "none"


def record(kind: str, page_id: int | None, url: str | None, date: str, digest: str, size: int, block: bytes, refers_to: int | None = None) -> bytes:
    """One WARC record; ``digest`` and ``size`` describe the full payload."""
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{NONE if page_id is None else page_id}>"), ("WARC-Date", date),
        ("WARC-Target-URI", urllib.parse.quote(url or NONE, safe="%/:=&?~#+!$,;'@()*[]")), ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("X-Payload-Length", size), ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    if kind == "revisit":
        fields[1:1] = [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(stream) -> tuple[dict[str, str], bytes] | None:
    """The next record's fields and block from a stream of inflated bytes; none at its end."""
    line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        fields[name.decode()] = value.strip().decode()
    block = stream.read(int(fields["Content-Length"]))
    if stream.read(4) != b"\r\n\r\n":
        raise ValueError("a WARC record does not end where its length says")
    return fields, block


def page_number(value: str | None) -> int | None:
    """The page of a record identifier such as ``<urn:page:7>``."""
    number = value.rpartition(":")[2].rstrip(">") if value else NONE
    return None if number in (NONE, "None") else int(number)


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        rows = ((row["page_id"], row["url"], (row["html"] or "").encode()) for batch in batches
                for at in range(0, len(batch), 256) for row in batch.slice(at, 256).to_pylist())
        row = next(rows, None)
        while row:
            uri, written, index = f"{folder}/crawl-{part:06d}-{number:06d}.warc.gz", 0, []
            with new_file(uri) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=LEVEL, mtime=0) as stream:
                while row and written < FILE_BYTES:
                    page_id, url, payload = row
                    digest = hashlib.sha256(payload).hexdigest()
                    stream.write(record("response", page_id, url, date, digest, len(payload), HTTP + payload))
                    index.append({"file": uri, "place": len(index), "page_id": page_id, "digest": digest, "bytes": len(payload)})
                    written += len(payload)
                    row = next(rows, None)
            number += 1
            yield pa.RecordBatch.from_pylist(index, pa.schema(
                [("file", pa.string()), ("place", pa.int64()), ("page_id", pa.int64()), ("digest", pa.string()), ("bytes", pa.int64())]))

    return write


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write each page's ``html`` as a response record, one gzip stream per file.

    Returns one row per record: ``file``, ``place`` in it, ``page_id``, ``digest`` and ``bytes`` of the payload.
    """
    read = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    return saved(read.mapInArrow(_write(folder, date), "file string, place bigint, page_id bigint, digest string, bytes bigint"), "records")


def repeated_payloads(records: DataFrame) -> DataFrame:
    """The ``records`` to turn into revisits, with the page that keeps the payload (``refers_to``).

    It is the smallest ``page_id``; payloads under 100 bytes are always kept, as are those of pages
    without an identifier.
    """
    long = records.filter((F.col("bytes") >= LEAST_REVISIT_BYTES) & F.col("page_id").isNotNull())
    first = saved(long.groupBy("digest").agg(F.min(F.struct("page_id", "file", "place")).alias("_first"), F.count(F.lit(1)).alias("_n"))
                  .filter("_n > 1").select("digest", "_first"), "first-pages")
    return long.join(first, "digest").filter(F.struct("page_id", "file", "place") != F.col("_first")).select(
        "file", "place", F.col("_first.page_id").alias("refers_to"))


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for job in batch.to_pylist():
            revisits = {r["place"]: r["refers_to"] for r in job["revisits"] or []}
            uri, index, at, place = job["file"].replace("/crawl-", "/pages-"), [], 0, 0
            with open_file(job["file"]) as source, gzip.GzipFile(fileobj=source) as stream, new_file(uri) as out:
                while (found := read_record(stream)):
                    fields, block = found
                    refers_to = revisits.get(place)
                    whole = record(
                        "response" if refers_to is None else "revisit", page_number(fields["WARC-Record-ID"]),
                        urllib.parse.unquote(fields["WARC-Target-URI"]), fields["WARC-Date"], fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                        int(fields["X-Payload-Length"]), block if refers_to is None else block[:block.index(b"\r\n\r\n") + 4], refers_to)
                    member = gzip.compress(whole, LEVEL, mtime=0)
                    out.write(member)
                    index.append([at, len(member)])
                    at, place = at + len(member), place + 1
            with new_file(f"{uri}.index") as out:
                out.write(json.dumps(index).encode())
            yield pa.RecordBatch.from_pylist([{"file": uri, "records": place}])


def normalise_archives(records: DataFrame) -> DataFrame:
    """Rewrite the archives that hold ``records`` with a gzip member per record and an index beside each.

    Returns the new files: ``file``, ``records``.
    """
    revisits = repeated_payloads(records).groupBy("file").agg(F.collect_list(F.struct("place", "refers_to")).alias("revisits"))  # one file's records
    jobs = saved(records.select("file").distinct().join(revisits, "file", "left"), "archives")
    return saved(jobs.repartition(max(1, jobs.count()), "file").mapInArrow(_normalise, "file string, records bigint"), "page-archives")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for job in batch.to_pylist():
            with open_file(f"{job['file']}.index") as index:
                members = json.loads(index.read())
            rows = []
            with open_file(job["file"]) as source:
                for offset, length in members:
                    source.seek(offset)
                    head, _, rest = zlib.decompress(source.read(length), 31).partition(b"\r\n\r\n")
                    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["X-Payload-Length"])
                    if fields["WARC-Type"] == "response":
                        payload = rest[rest.index(b"\r\n\r\n") + 4:-4]
                        if (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                            raise ValueError(f"a payload in {job['file']} does not match its digest")
                    rows.append({"page_id": page_number(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
                                 "record_type": fields["WARC-Type"], "refers_to": page_number(fields.get("WARC-Refers-To"))})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]))


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the normalised ``files``, reached through their indexes and checked against its digest."""
    return files.repartition(max(1, files.count()), "file").mapInArrow(
        _read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages in the session's shared folder, normalise the archives and read them back.

    Returns one row per input row: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256),
    ``record_type`` (``response`` or ``revisit``) and ``refers_to`` (the page that keeps a revisit's
    payload). A null ``html`` is an empty payload. Of repeated rows one stays a response. An empty table gives
    no rows; other columns are not read.
    """
    return read_archives(normalise_archives(write_archives(pages, work_dir(pages.sparkSession, "warc"))))
