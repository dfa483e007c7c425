"""Web archives (WARC): write pages, give every record a gzip member of its own, read records by offset.

Some crawlers compress a whole archive as one gzip stream, so that reading one record means
inflating all before it. ``normalise`` inflates such a stream once, from front to back, writes every
record as its own member and beside the archive an index of offsets. Readers then start anywhere.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared_files import new_name, open_folder
from salesmart.session import run_folder, stage

#: Bytes of records after which a writer starts another archive.
ARCHIVE_BYTES = 32 << 20
CHUNK = 1 << 20
LEVEL = 3
GZIP = 31  # zlib's window setting for gzip streams
ID_PREFIX = "urn:page:"
FILES = "folder string, path string, index string"
RECORDS = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record. A revisit has the page's HTTP header only and names the record with its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{record_id}>",
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<{ID_PREFIX}{refers_to}>"
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_head(lines: bytes) -> dict[str, str]:
    """The named fields of a record's or an HTTP message's header; names in lower case."""
    fields = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _fits(payload: bytes, stated: str) -> bool:
    """Whether a stated digest, such as ``sha1:...`` in base 32 or hexadecimal, is the payload's; true if its kind is unknown."""
    kind, _, value = stated.rpartition(":")
    kind = kind.lower().replace("-", "") or "sha1"
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(kind, payload)
    return value.upper().rstrip("=") in (base64.b32encode(found.digest()).decode().rstrip("="), found.hexdigest().upper())


def parse_record(record: bytes) -> dict:
    """A record as a row. The payload is what follows the HTTP header, or the whole block if there is none."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = parse_head(head)
    block = block[:int(fields["content-length"])]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    bare = lambda name: fields[name].strip("<>").removeprefix(ID_PREFIX) if name in fields else None
    revisit, stated = fields["warc-type"] == "revisit", fields.get("warc-payload-digest")
    if not revisit and stated is not None and not _fits(payload, stated):
        raise ValueError(f"the payload of record {bare('warc-record-id')} doesn't match its digest")
    return {"record_id": bare("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "refers_to": bare("warc-refers-to"), "payload_digest": (stated and stated.removeprefix("sha1:")) if revisit else digest(payload),
            "payload_bytes": (int(size) if (size := parse_head(http).get("content-length", "")).isdecimal() else None) if revisit else len(payload),
            "payload": None if revisit else payload}


def inflate(source) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, a chunk at a time.

    Zero bytes between and after members are padding. A member without its end is an error.
    """
    member = None
    while data := source.read(CHUNK):
        while data:
            if member is None:
                if not (data := data.lstrip(b"\0")):
                    break
                member = zlib.decompressobj(GZIP)
            yield member.decompress(data, 4 * CHUNK)
            data = member.unconsumed_tail or member.unused_data
            if member.eof:
                member = None
    if member is not None:
        yield member.flush()
        if not member.eof:
            raise ValueError("the archive is cut off: its last gzip member has no end")


def split_records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Whole records, each with the blank lines that end it; holds one record and one chunk."""
    waiting, need = bytearray(), 0
    for chunk in chunks:
        waiting += chunk
        while len(waiting) >= need:
            if not need:
                end = waiting.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 4 + int(parse_head(bytes(waiting[:end]))["content-length"]) + 4
                continue
            yield bytes(waiting[:need])
            del waiting[:need]
            need = 0
    if waiting:
        raise ValueError("the archive ends within a record")


def write_archives(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   min_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write a record for each page into archives that are one gzip stream each; returns their list.

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest id becomes a
    response and the others revisit it. A null payload is empty; a null url is left out; a page without
    an id is a response that none refers to. Rows that repeat both id and payload count as one
    page and get the same kind of record.
    """
    spark = pages.sparkSession
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col(page_id).alias("page"), F.col(url).alias("url"),
                         F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload"))
    digests = pages.where(F.col("page").isNotNull() & (F.octet_length("payload") >= min_bytes)).select("page", F.sha1("payload").alias("sha1"))
    shared = digests.groupBy("sha1").agg(F.min("page").alias("first"), F.max("page").alias("_last")).where("first < _last")
    revisits = (digests.join(shared, "sha1").where("page > first")
                .select("page", F.struct("sha1", "first").alias("same")).groupBy("page").agg(F.collect_set("same").alias("same")))
    records = pages.join(revisits, "page", "left")
    folder = run_folder(spark, "archives")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, where = open_folder(folder)
        files.create_dir(where, recursive=True)
        out, size = None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, gzip, size = f"{where}/{new_name('crawl', '.warc.gz')}", zlib.compressobj(LEVEL, wbits=GZIP), 0
                    out = files.open_output_stream(path, compression=None)
                content = row["payload"].encode()
                first = {s["sha1"]: s["first"] for s in row["same"] or ()}.get(hashlib.sha1(content).hexdigest()) if row["same"] else None
                record = build_record("" if row["page"] is None else str(row["page"]), row["url"], content,
                                      None if first is None else str(first), date)
                out.write(gzip.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(gzip.flush())
                    out.close()
                    out = None
                    yield _files(folder, path, None)
        if out is not None:
            out.write(gzip.flush())
            out.close()
            yield _files(folder, path, None)

    return stage(records.mapInArrow(run, FILES), "archive_list")


def _files(folder: str, path: str, index: str | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], pa.string()) for v in (folder, path, index)], ["folder", "path", "index"])


def normalise(archives: DataFrame) -> DataFrame:
    """Rewrite each archive with a gzip member for each record, and an index file beside it.

    An index line is a JSON object with record_id, offset and length. Returns the list of new files.
    """
    def rewrite(row: dict) -> Iterator[pa.RecordBatch]:
        files, where = open_folder(row["folder"])
        path = f"{where}/{new_name('records', '.warc.gz')}"
        offset = 0
        with (files.open_input_stream(row["path"], compression=None) as source,
              files.open_output_stream(path, compression=None) as out, files.open_output_stream(f"{path}.index", compression=None) as index):
            for record in split_records(inflate(source)):
                gzip = zlib.compressobj(LEVEL, wbits=GZIP)
                member = gzip.compress(record) + gzip.flush()
                out.write(member)
                record_id = parse_head(record.partition(b"\r\n\r\n")[0]).get("warc-record-id", "").strip("<>")
                index.write(json.dumps({"record_id": record_id, "offset": offset, "length": len(member)}).encode() + b"\n")
                offset += len(member)
        yield _files(row["folder"], path, f"{path}.index")

    return stage(_each_file(archives, rewrite, FILES), "archive_list")


def read_records(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, found through their indexes, with its payload checked.

    A revisit has no payload; its digest and size are those of the page it stands for, null if not stated.
    Other records get the digest of their payload; that of records without an HTTP message is their content.
    """
    def read(row: dict) -> Iterator[pa.RecordBatch]:
        files, _ = open_folder(row["folder"])
        with files.open_input_stream(row["index"], compression=None) as index:
            places = [json.loads(line) for line in index.read().splitlines()]
        found, size = [], 0
        with files.open_input_file(row["path"]) as source:
            for place in places:
                source.seek(place["offset"])
                found.append(parse_record(zlib.decompress(source.read(place["length"]), GZIP)))
                size += len(found[-1]["payload"] or b"")
                if size >= 4 << 20:
                    yield pa.RecordBatch.from_pylist(found, schema=_RECORD_SCHEMA)
                    found, size = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=_RECORD_SCHEMA)

    return _each_file(archives, read, RECORDS)


_RECORD_SCHEMA = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                            for name, kind in (field.split(" ") for field in RECORDS.split(", "))])


def _each_file(archives: DataFrame, work: Callable[[dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from work(row)

    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(parts).mapInArrow(run, schema)
