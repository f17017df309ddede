"""WARC archives as a Spark data source, and archiving pages without storing a payload twice."""

from __future__ import annotations

import base64
import re
import struct
import uuid
import zlib
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, In, InputPartition,
                                    WriterCommitMessage)

from wayfarer.session import run_folder, ship_package
from wayfarer.sources.tables import read_table

RECORD = ("record_id STRING, record_type STRING, target_uri STRING, refers_to STRING, payload_digest STRING, "
          "payload_bytes BIGINT, payload BINARY")
# Columns that stand in a record's header, by the header's name.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Compressed bytes that one task reads; smaller files share a task.
SPLIT_BYTES = 64 << 20
CHUNK = 1 << 16
# A gzip header with the extra field that WARC writers use for lengths: flags, time, system, size of the
# extra fields, mark, size of this one, compressed length of the whole member, length of its content.
MEMBER_HEAD = struct.Struct("<4sIBBH2sHII")
WITH_EXTRA, SKIP_MARK = b"\x1f\x8b\x08\x04", b"sl"
SHA1 = re.compile(r"sha1:([A-Za-z2-7]{32})")
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
# Smaller payloads are stored each time.
MIN_SHARED_BYTES = 1000


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    own: str
    final: str


class Members:
    """The gzip members of an archive one after the other, each read only as far as asked."""

    def __init__(self, source):
        self.source, self.at = source, 0
        self.chunk, self.chunk_at = b"", 0

    def ahead(self, least: int = 1) -> memoryview:
        """Compressed bytes from the current place on; fewer than ``least`` only at the end of the file."""
        if self.chunk_at + len(self.chunk) - self.at < least:
            self.source.seek(self.at)
            self.chunk, self.chunk_at = self.source.read(CHUNK), self.at
        return memoryview(self.chunk)[self.at - self.chunk_at:]

    def next(self) -> bool:
        """Go to the next member; false at the end of the file."""
        self.inflate = zlib.decompressobj(31)
        head = bytes(self.ahead(MEMBER_HEAD.size)[:MEMBER_HEAD.size])
        self.end = None
        if len(head) == MEMBER_HEAD.size:
            magic, *_, mark, _, length, _ = MEMBER_HEAD.unpack(head)
            if (magic, mark) == (WITH_EXTRA, SKIP_MARK):
                self.end = self.at + length
        return bool(head)

    def read(self, size: int = 0) -> bytes:
        """More of the member's content, at most ``size`` bytes if given; empty at its end."""
        while not self.inflate.eof:
            data = self.ahead()
            if not data:
                raise EOFError("the archive ends within a record")
            out = self.inflate.decompress(data, size)
            self.at += len(data) - len(self.inflate.unconsumed_tail) - len(self.inflate.unused_data)
            if out:
                return out
        return b""

    def skip(self) -> None:
        """Pass over the rest of the member, without inflating it where its header tells its length."""
        if self.end is not None:
            self.at = self.end
        else:
            while self.read():
                pass

    def until(self, mark: bytes, found: bytes = b"") -> tuple[bytes, bytes]:
        """Content up to ``mark``, from ``found`` on, and what was read beyond it."""
        while mark not in found and (more := self.read(4096)):
            found += more
        head, _, beyond = found.partition(mark)
        return head, beyond


def gzip_member(content: bytes) -> bytes:
    """``content`` as a gzip member that tells its own length, unless that takes more than 32 bits."""
    pack = zlib.compressobj(3, wbits=-15)
    data = pack.compress(content) + pack.flush()
    length = MEMBER_HEAD.size + len(data) + 8
    if max(length, len(content)) >= 1 << 32:
        pack = zlib.compressobj(3, wbits=31)
        return pack.compress(content) + pack.flush()
    head = MEMBER_HEAD.pack(WITH_EXTRA, 0, 0, 255, 12, SKIP_MARK, 8, length, len(content))
    return head + data + struct.pack("<II", zlib.crc32(content), len(content))


def header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def unchunked(body: bytes) -> bytes:
    """The content of an HTTP body sent in chunks, as far as it goes.

    Some crawlers store the joined content and keep the header that announces
    chunks; such a body is returned as it is.
    """
    parts, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        at = size.end() + int(size[1], 16)
        parts.append(body[size.end():at])
        if at == size.end() or at >= len(body):
            return b"".join(parts)
        if body[at:at + 2] != b"\r\n":
            break
        at += 2
    return b"".join(parts) if parts and at >= len(body) else body


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload, self.wanted = path, with_payload, {}

    def pushFilters(self, filters):
        """Take equality tests on header columns; Spark applies the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                name = HEADERS[f.attribute[0]].lower()
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self):
        store, folder = pafs.FileSystem.from_uri(self.path)
        files = sorted((f for f in store.get_file_info(pafs.FileSelector(folder)) if f.base_name.endswith(".warc.gz")),
                       key=lambda f: f.path)
        groups, size = [], 0
        for f in files:
            if not groups or size + f.size > SPLIT_BYTES:
                groups.append(Files([]))
                size = 0
            groups[-1].paths.append(f.path)
            size += f.size
        return groups or [Files([])]

    def read(self, partition):
        store, _ = pafs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as source:
                members = Members(source)
                while members.next():
                    head, beyond = members.until(b"\r\n\r\n")
                    fields = header_fields(head)
                    if all(fields.get(name) in values for name, values in self.wanted.items()):
                        yield self.record(fields, members, beyond)
                    members.skip()

    def record(self, fields: dict[str, str], members: Members, body: bytes) -> tuple:
        size, http = int(fields.get("content-length", 0)), {}
        if fields.get("content-type", "").startswith("application/http"):
            head, body = members.until(b"\r\n\r\n", body)
            http, size = header_fields(head), max(0, size - len(head) - 4)
        payload = None
        chunked = "chunked" in http.get("transfer-encoding", "").lower()
        if fields.get("warc-type") == "revisit":
            size = int(http["content-length"]) if http.get("content-length", "").isdecimal() else None
        elif self.with_payload or chunked:
            parts = [body]
            while more := members.read():
                parts.append(more)
            payload = b"".join(parts)[:size]
            payload = unchunked(payload) if chunked else payload
            size = len(payload)
        digest = SHA1.fullmatch(fields.get("warc-payload-digest", ""))
        return (*(fields.get(h.lower()) for h in HEADERS.values()), digest and base64.b32decode(digest[1].upper()).hex(), size,
                payload if self.with_payload else None)


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator):
        store, folder = pafs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        name = uuid.uuid4().hex
        own = f"{folder}/.{name}"
        with store.open_output_stream(own, compression=None) as sink:
            for row in iterator:
                sink.write(gzip_member(record_bytes(row)))
        return Written(own, f"{folder}/{name}.warc.gz")

    def commit(self, messages):
        store, _ = pafs.FileSystem.from_uri(self.path)
        for m in messages:
            if m is not None:
                store.move(m.own, m.final)

    def abort(self, messages):
        store, _ = pafs.FileSystem.from_uri(self.path)
        for m in messages:
            if m is not None:
                store.delete_file(m.own)


def record_bytes(row) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    block = http + (row.payload or b"")
    fields = {h: quote(row[c], safe="!#$%&'()*+,/:;=?@[]~<>") for c, h in HEADERS.items() if row[c] is not None}
    fields |= {"WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/http;msgtype=response",
               "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row.payload_digest)).decode(),
               "Content-Length": str(len(block))}
    if row.record_type == "revisit":
        fields["WARC-Profile"] = SAME_PAYLOAD
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").mode("append").save(folder)``.

    Reads one record per gzip member. Headers are parsed first; conditions on
    the record's type, id, address or reference are tested on them, and the
    payloads of other records are skipped: by seeking where the member tells its
    length, as those written here do. ``option("payload", "false")`` skips all payloads.
    A payload is all that follows the HTTP header, with chunks joined, or the whole
    block of a record without one; revisits have none, and ``payload_bytes`` is
    null for those that do not tell its size.
    Tasks write under a name of their own, which the commit makes visible.
    """

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return RECORD

    def reader(self, schema):
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_records(pages: DataFrame) -> DataFrame:
    """WARC records of pages (``page_id``, ``url``, ``html``), each large payload stored once.

    Of pages with equal payloads of 1000 bytes or more, the one with the
    largest page_id is a response and the others revisit it. A null html is an
    empty payload. Rows that share a page_id are records of their own, each judged
    by its payload; those without page_id are responses without a record id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    large = pages.where(F.octet_length("payload") >= MIN_SHARED_BYTES).select("page_id", "payload_digest")
    kept = large.groupBy("payload_digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    # Joined on digests alone, so payloads are not moved to their copies.
    revisits = large.join(kept, "payload_digest").where("page_id < kept").distinct()
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    return pages.join(revisits, ["page_id", "payload_digest"], "left").select(
        record_id("page_id").alias("record_id"),
        F.when(F.col("kept").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"), record_id("kept").alias("refers_to"),
        "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("kept").isNull(), F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back, payload digests taken anew."""
    register(spark)
    path = run_folder(spark, "warc")
    archive_records(read_table(spark, root, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc")
    stored = records.load(path).where("record_type = 'response'").withColumns(
        {"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    revisits = records.option("payload", "false").load(path).where("record_type = 'revisit'")
    page = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1)
    return stored.unionByName(revisits).select(
        page("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").try_cast("long").alias("refers_to"))
