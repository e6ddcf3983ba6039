"""Web archives with a two-level capture index.

Pages are written as WARC records, each its own gzip member, so any record can
be read alone.  The index lists every capture under its URL key with the host
reversed (``org,example,www)/path``).  It is sorted, cut into compressed
blocks, and each index file ends with a sparse directory: the first key and
the place of each block.  A lookup finds the file, then the block, by binary
search, and only then reads that block and the record.

Files are written by the tasks through the file system that the folder's URI
names.  A task that runs again writes new files, and only files named in the
tables written after it are ever read.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarmeld.llm.exact_copies import copy_groups, text_digest
from solarmeld.llm.store import new_folder, written

# Payloads with fewer bytes are stored again rather than referred to.
SMALLEST_REVISIT = 100
BLOCK_CAPTURES = 3000
NO_ID = "-"

WRITTEN = "capture string, file string, offset long, length long"
PARTS = "first string, last string, file string, offset long, length long"
RECORD = ("capture string, id long, url string, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long, payload string")


@dataclass(frozen=True)
class Archive:
    """Where an archive's index is: its folder and the table of index files."""

    folder: str
    parts: DataFrame


def capture_key(url: Column, page_id: Column) -> Column:
    """Host labels in reverse order, the rest of the URL, and the page id."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"(?s)\A.*?://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest, F.lit(" "),
                    F.coalesce(page_id.cast("string"), F.lit(NO_ID)))


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member; a revisit holds the headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    name = NO_ID if page_id is None else page_id
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def decode_record(member: bytes) -> dict:
    """The fields of a record; the digest of a response is taken from its payload."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    told = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    number = lambda name: None if name == NO_ID else int(name)
    of = lambda field: number(fields[field].removeprefix("<urn:page:").removesuffix(">"))
    record = {"id": of("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"]}
    if record["record_type"] == "revisit":
        return record | {"payload_bytes": int(told["Content-Length"]), "refers_to": of("WARC-Refers-To"),
                         "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"), "payload": None}
    return record | {"payload_bytes": len(payload), "refers_to": None,
                     "payload_digest": hashlib.sha256(payload).hexdigest(), "payload": payload.decode()}


def _write_records(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at, name = None, 0, f"{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            entries = []
            if out is None and batch.num_rows:
                store, path = _folder(folder)
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            for capture, page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                member = encode_record(page_id, url, (payload or "").encode(), digest, refers_to)
                out.write(member)
                entries.append((capture, name, at, len(member)))
                at += len(member)
            if entries:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*entries)], ["capture", "file", "offset", "length"])
        if out is not None:
            out.close()
    return write


def _write_index(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out, at, directory, last, name = None, 0, [], None, f"{uuid.uuid4().hex}.idx"

        def put(values: list) -> tuple[int, int]:
            nonlocal at
            packed = zlib.compress(json.dumps(values).encode())
            out.write(packed)
            at += len(packed)
            return at - len(packed), len(packed)

        block = []
        for row in rows:
            if out is None:
                store, path = _folder(folder)
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            block.append(row)
            last = row[0]
            if len(block) == BLOCK_CAPTURES:
                directory.append((block[0][0], *put(block)))
                block = []
        if block:
            directory.append((block[0][0], *put(block)))
        if out is None:
            return
        offset, length = put(directory)
        out.close()
        yield pa.RecordBatch.from_pylist([{"first": directory[0][0], "last": last, "file": name,
                                           "offset": offset, "length": length}])
    return write


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html") -> Archive:
    """Write one record per row, and the index.

    Of rows with equal payloads the smallest id holds the payload and the
    others refer to it.  A null payload is an empty one; null URLs and ids are
    allowed.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    groups = copy_groups(rows.select("id", text_digest(F.col("payload")).alias("digest"),
                                     F.octet_length("payload").cast("long").alias("size")))
    revisits = groups.filter((F.col("size") >= SMALLEST_REVISIT) & (F.col("id") != F.col("keep_id"))).select(
        F.col("id").alias("_id"), F.col("digest").alias("_digest"), F.col("keep_id").alias("refers_to"))
    digested = rows.withColumn("digest", text_digest(F.col("payload"))).join(
        revisits, (F.col("id") == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    entries = written(digested.select(
        capture_key(F.col("url"), F.col("id")).alias("capture"), "id", "url", "payload",
        F.lower(F.hex("digest")).alias("digest"), "refers_to").mapInArrow(_write_records(folder), WRITTEN), "captures")
    parts = entries.repartitionByRange("capture").sortWithinPartitions("capture").mapInArrow(_write_index(folder), PARTS)
    return Archive(folder, written(parts, "capture-index"))


class IndexReader:
    """Finds captures in sorted order; keeps the directory and block last used."""

    def __init__(self, folder: str, parts: list[tuple]):
        self.store, self.path = _folder(folder)
        self.parts = sorted(parts)
        self.lasts = [part[1] for part in self.parts]
        self.kept: dict[str, tuple] = {}

    def _read(self, kind: str, file: str, offset: int, length: int) -> list:
        if self.kept.get(kind, (None,))[0] != (file, offset):
            with self.store.open_input_file(f"{self.path}/{file}") as source:
                rows = json.loads(zlib.decompress(source.read_at(length, offset)))
            self.kept[kind] = ((file, offset), rows, [row[0] for row in rows])
        return self.kept[kind][1:]

    def find(self, capture: str) -> Iterator[list]:
        for _, _, file, offset, length in self.parts[bisect.bisect_left(self.lasts, capture):]:
            blocks, firsts = self._read("directory", file, offset, length)
            if firsts[0] > capture:
                return
            # Equal captures may start in the block before the one that begins with them.
            for first, at, size in blocks[max(0, bisect.bisect_left(firsts, capture) - 1):]:
                if first > capture:
                    return
                entries, names = self._read("block", file, at, size)
                start = bisect.bisect_left(names, capture)
                yield from entries[start:bisect.bisect_right(names, capture, start)]


def look_up(archive: Archive, wanted: DataFrame) -> DataFrame:
    """Where the records of the wanted captures are (column ``capture``, without repeats).

    Only the list of index files is sent to the tasks: one row per file.
    """
    folder, parts = archive.folder, [tuple(row) for row in archive.parts.collect()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = IndexReader(folder, parts)
        for batch in batches:
            hits = [hit for capture in batch.column(0).to_pylist() for hit in reader.find(capture)]
            if hits:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*hits)], ["capture", "file", "offset", "length"])

    return (wanted.select("capture").distinct().repartitionByRange("capture").sortWithinPartitions("capture")
            .mapInArrow(search, WRITTEN))


def read_records(archive: Archive, hits: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records at the given places, read in the order in which they lie."""
    folder = archive.folder
    names = [column.split()[0] for column in RECORD.split(", ")]
    kinds = [pa.int64() if column.endswith("long") else pa.string() for column in RECORD.split(", ")]
    schema = pa.schema(list(zip(names, kinds)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _folder(folder)
        name, source = None, None
        for batch in batches:
            records = []
            for capture, file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    name, source = file, store.open_input_file(f"{path}/{file}")
                records.append({"capture": capture} | decode_record(source.read_at(length, offset)))
                if not with_payload:
                    records[-1]["payload"] = None
                if len(records) == 200:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records = []
            if records:
                yield pa.RecordBatch.from_pylist(records, schema)

    return (written(hits, "capture-hits").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, RECORD))


def archive_folder(spark: SparkSession) -> str:
    return new_folder(spark, "web-archive")
