"""Web pages as WARC archives that can be read from any record on.

Writing goes in two steps. Tasks first stream their pages into archives that are
one gzip stream each, as crawlers and plain ``gzip`` leave them. The normaliser
then inflates each such stream once and writes every record as a gzip member of
its own, with an index file beside the archive that has each member's offset
and length. Pages with equal content are stored once: one record is the
response, the others are revisits that refer to it.

Archives go to the shared folder. Every attempt of a task writes files of its
own name, and only those of the attempt that succeeded are passed on.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawmart.llm.corpus import read_corpus, stored
from drawmart.session import run_dir

DATE = "2000-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20

ARCHIVES = "archive string, records long"
RECORDS = ("id string, uri string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to string, archive string, offset long, payload binary")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def record(key: str | None, uri: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """One WARC record; a null key leaves its id empty. A revisit has the page's HTTP headers and digest but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    kind = "response" if refers_to is None else "revisit"
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{quote(key or '')}>", f"WARC-Date: {DATE}",
            f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}",
            "Content-Type: application/http;msgtype=response"]
    if uri is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{quote(refers_to)}>", f"WARC-Profile: {SAME_PAYLOAD}"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return b"".join(["\r\n".join(head).encode(), b"\r\n\r\n", http.encode(), payload, b"\r\n\r\n"])


def headers(lines: bytes) -> dict[str, str]:
    """The named fields of a record's or a response's head."""
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def split_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the raw bytes of each record of an inflated stream."""
    data = b""
    while True:
        while (end := data.find(b"\r\n\r\n")) < 0:
            more = stream.read(CHUNK)
            if not more:
                if data:
                    raise ValueError("the archive ends within a record")
                return
            data += more
        fields = headers(data[:end])
        size = end + 4 + int(fields["Content-Length"]) + 4
        parts, have = [data], len(data)
        while have < size:
            more = stream.read(max(CHUNK, size - have))
            if not more:
                raise ValueError("the archive ends within a record")
            parts.append(more)
            have += len(more)
        data = b"".join(parts)
        yield fields, data[:size]
        data = data[size:]


def normalise(source: str, target: str, level: int = 6) -> int:
    """Rewrite a gzip archive with a member for each record, and index them in ``<target>.index``.

    The source is inflated once, as a stream, whether it has one member or many.
    """
    (source_fs, source), (target_fs, target) = _open(source), _open(target)
    offset, n = 0, 0
    with (source_fs.open_input_stream(source, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream,
          target_fs.open_output_stream(target, compression=None) as out,
          target_fs.open_output_stream(target + ".index", compression=None) as index):
        for fields, data in split_records(stream):
            member = gzip.compress(data, level, mtime=0)
            out.write(member)
            index.write(json.dumps([fields["WARC-Record-ID"], offset, len(member)]).encode() + b"\n")
            offset += len(member)
            n += 1
    return n


def read_member(file, offset: int, size: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, HTTP fields and payload of the record whose member lies at ``offset``."""
    file.seek(offset)
    data = zlib.decompress(file.read(size), 31)
    head, http, payload = data[:-4].split(b"\r\n\r\n", 2)
    fields = headers(head)
    digest = "sha1:" + b32encode(sha1(payload).digest()).decode()
    if fields["WARC-Type"] == "response" and digest != fields["WARC-Payload-Digest"]:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
    return fields, headers(http), payload


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, n = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        files, path = _open(name)
        files.create_dir(path.rpartition("/")[0])
        with files.open_output_stream(path, compression=None) as out, gzip.GzipFile(fileobj=out, mode="wb",
                                                                                    compresslevel=1) as stream:
            for batch in batches:
                for key, uri, html, first in zip(*(batch[c] for c in ("key", "uri", "html", "first")), strict=True):
                    stream.write(record(key.as_py(), uri.as_py(), (html.as_py() or "").encode(), first.as_py()))
                    n += 1
        yield pa.RecordBatch.from_pydict({"archive": [name], "records": [n]})
    return write


def _normaliser(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["archive"].to_pylist():
                name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                files, path = _open(name)
                files.create_dir(path.rpartition("/")[0])
                yield pa.RecordBatch.from_pydict({"archive": [name], "records": [normalise(source, name)]})
    return run


def _read(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a for batch in batches for a in batch["archive"].to_pylist()):
            files, path = _open(archive)
            with files.open_input_stream(path + ".index", compression=None) as index:
                members = [json.loads(line) for line in index.read().splitlines()]
            rows, size = [], 0
            with files.open_input_file(path) as file:
                for _, offset, length in members:
                    fields, http, payload = read_member(file, offset, length)
                    rows.append((_name(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                                 int(http["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 _name(fields.get("WARC-Refers-To")), archive, offset,
                                 payload if with_payload else None))
                    size += len(payload) if with_payload else 0
                    if len(rows) >= 10_000 or size >= 16 * CHUNK:
                        yield _batch(rows)
                        rows, size = [], 0
            if rows:
                yield _batch(rows)
    return run


def _name(uri: str | None) -> str | None:
    return unquote((uri or "").removeprefix("<urn:page:").removesuffix(">")) or None


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in RECORDS.split(", ")), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      list(names))


def write_archives(pages: DataFrame, *, key: str = "page_id", uri: str = "url", html: str = "html",
                   least_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages`` as a WARC record; returns ``archive, records``.

    Of rows whose payloads are equal and have ``least_bytes`` or more, the one
    with the smallest key is the response and the others revisit it; rows that
    share that smallest key are all responses. A null page is an empty
    payload, a null URL is left out, and other columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select(pages[key].alias("key"), pages[uri].alias("uri"), pages[html].alias("html"),
                        F.sha1(F.coalesce(pages[html], F.lit("")).cast("binary")).alias("digest"))
    prints = stored(rows.select("key", "digest", F.octet_length(F.coalesce("html", F.lit(""))).alias("size")),
                    "payload-digests")
    firsts = (prints.where(F.col("size") >= least_bytes).groupBy("digest")
              .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Only repeats are looked up, by their own key, so copies of one page do not meet in one task.
    repeats = (prints.join(firsts, "digest").where(~F.col("key").eqNullSafe(F.col("first")))
               .select(F.col("key").alias("k"), F.col("digest").alias("d"), F.col("first").cast("string")).distinct())
    records = rows.join(repeats, F.col("key").eqNullSafe(F.col("k")) & (F.col("digest") == F.col("d")), "left")
    folder = run_dir(spark, "warc")
    raw = stored(records.select(F.col("key").cast("string"), "uri", "html", "first").mapInArrow(_writer(f"{folder}/raw"), ARCHIVES), "archives")
    archives = stored(raw.repartition(max(1, raw.count())).mapInArrow(_normaliser(f"{folder}/records"), ARCHIVES),
                      "archives")
    for row in raw.toLocalIterator():  # the unindexed streams are of no more use
        files, path = _open(row.archive)
        files.delete_file(path)
    return archives


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of indexed archives (column ``archive``), each inflated from its own offset."""
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(_read(with_payload), RECORDS)


def page_archive_records(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages and list the records as read back."""
    pages = read_corpus(spark, base, "pages")
    kind = pages.schema["page_id"].dataType
    records = read_archives(write_archives(pages), with_payload=False)
    return records.select(F.col("id").try_cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"), "archive", "offset")
