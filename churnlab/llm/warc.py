"""Web pages as WARC archives in which any record can be reached without reading the rest.

Records are grouped into frames of about a megabyte, each a Zstandard frame of its own.
An archive ends in two frames that decompressors skip: a list that maps each record's id
to its frame and its place there, and the seek table, which tells where frames start.
Any WARC reader that knows Zstandard reads such a file from front to back.

A task builds one archive at a time and hands it to Spark's text writer as one value.
The writer ends each value with a line separator of its choice, for which the last four
bytes of a seek table serve.  So archives go to any storage that Spark writes to, and
those of failed tasks are never seen.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.docs import NO_ID, slices, stored

#: Usual bytes of records in a frame, and of compressed frames in an archive.
FRAME, ARCHIVE = 1 << 20, 16 << 20
#: Numbers that the Zstandard formats fix: frames to skip, a seek table among them, and a seek table's end.
SKIPPED, SEEK_TABLE, SEEK_END = 0x184D2A50, 0x184D2A5E, b"\xb1\xea\x92\x8f"
#: The list of records in an archive.
PLACES = np.dtype([("id", "<i8"), ("frame", "<i4"), ("at", "<i4")])

#: A payload that is in one of this many groups, or fewer, with the most copies is joined without a shuffle.
HOT_GROUPS = 1000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: refers_to is null for responses, payload for revisits; a digest is the bare hexadecimal SHA-1.
RECORDS = "id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _uri(page_id: int) -> bytes:
    return b"<urn:page:%s>" % (b"" if page_id == NO_ID else b"%d" % page_id)


def _page_id(uri: bytes) -> int:
    return int(uri[len("<urn:page:") : -1] or NO_ID)


def record(page: dict, date: bytes) -> bytes:
    """A page's record: the response with its payload, or a revisit that names another page's."""
    payload, origin = page["body"], page["refers_to"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if origin is None else http
    url = re.sub(rb"[\x00-\x20\x7F]", lambda m: b"%%%02X" % m[0][0], (page["url"] or "").encode())
    head = [
        (b"WARC-Type", b"response" if origin is None else b"revisit"),
        (b"WARC-Record-ID", _uri(page["id"])),
        (b"WARC-Date", date),
        (b"WARC-Target-URI", url or b"about:blank"),
        (b"WARC-Payload-Digest", b"sha1:" + base64.b32encode(bytes.fromhex(page["digest"]))),
        (b"Content-Type", b"application/http;msgtype=response"),
        (b"Content-Length", b"%d" % len(block)),
    ]
    if origin is not None:
        head += [(b"WARC-Profile", REVISIT.encode()), (b"WARC-Refers-To", _uri(origin))]
    return b"WARC/1.1\r\n" + b"".join(b"%s: %s\r\n" % field for field in head) + b"\r\n" + block + b"\r\n\r\n"


def _fields(data: bytes, at: int) -> tuple[dict[bytes, bytes], int]:
    """The named fields of a header, which starts with a line of its own, and where the header ends."""
    end = data.index(b"\r\n\r\n", at)
    lines = (line.split(b":", 1) for line in data[at:end].split(b"\r\n")[1:])
    return {name.lower(): value.strip() for name, value in lines}, end + 4


def parsed(data: bytes, at: int = 0) -> tuple[tuple, int]:
    """The record at a place, as a row of RECORDS, and where the next one starts."""
    head, start = _fields(data, at)
    end = start + int(head[b"content-length"])
    http, body = _fields(data, start)
    origin = head.get(b"warc-refers-to")
    row = (
        _page_id(head[b"warc-record-id"]),
        head[b"warc-target-uri"].decode(),
        head[b"warc-type"].decode(),
        None if origin is None else _page_id(origin),
        base64.b32decode(head[b"warc-payload-digest"].removeprefix(b"sha1:")).hex(),
        int(http[b"content-length"]),
        data[body:end] if origin is None else None,
    )
    return row, end + 4


class Archive:
    """An archive that grows by records, in frames of at least ``frame`` bytes."""

    def __init__(self, frame: int = FRAME) -> None:
        self.frame = frame
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []  # of each frame: compressed, and as it was
        self.places: list[tuple[int, int, int]] = []
        self.open = bytearray()
        self.size = 0  # compressed, without the open frame
        self.compressor = zstandard.ZstdCompressor()

    def add(self, page_id: int, content: bytes) -> None:
        self.places.append((page_id, len(self.frames), len(self.open)))
        self.open += content
        if len(self.open) >= self.frame:
            self._end_frame()

    def _end_frame(self) -> None:
        self._keep(self.compressor.compress(bytes(self.open)), len(self.open))
        self.open = bytearray()

    def _keep(self, frame: bytes, size: int) -> None:
        self.frames.append(frame)
        self.sizes.append((len(frame), size))
        self.size += len(frame)

    def content(self) -> bytes:
        """The whole archive but for SEEK_END."""
        if self.open:
            self._end_frame()
        places = np.array(self.places, PLACES).tobytes()
        self._keep(struct.pack("<II", SKIPPED, len(places)) + places, 0)
        table = np.array(self.sizes, "<u4").tobytes() + struct.pack("<IB", len(self.sizes), 0)
        return b"".join([*self.frames, struct.pack("<II", SEEK_TABLE, len(table) + len(SEEK_END)), table])


def frames(archive: bytes) -> list[tuple[int, int]]:
    """Where each frame starts and ends, by the seek table; the last one lists the records."""
    count, checks = struct.unpack_from("<IB", archive, len(archive) - 9)
    width = 3 if checks & 128 else 2  # other writers may add a checksum to each entry
    table = np.frombuffer(archive, "<u4", count * width, len(archive) - 9 - 4 * count * width).reshape(count, width)
    ends = np.cumsum(table[:, 0], dtype=np.int64).tolist()
    return list(zip([0, *ends], ends))


def places(archive: bytes) -> np.ndarray:
    """Id, frame and place in the frame of each record."""
    start, end = frames(archive)[-1]
    return np.frombuffer(archive[start + 8 : end], PLACES)


def _linked(pages: DataFrame, least: int) -> DataFrame:
    """id, url, body, digest and refers_to: the page that holds the same payload, if another one does."""
    body = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    ids = F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID))
    rows = pages.select(ids.alias("id"), F.col("url").cast("string").alias("url"), body.alias("body"), F.sha1(body).alias("digest"))
    # A page without an id never stands for others that have one.
    known = F.max(F.when(F.col("id") != NO_ID, F.col("id")))
    shared = rows.where(F.length("body") >= least).groupBy("digest").agg(known.alias("response"), F.count(F.lit(1)).alias("n"))
    shared = stored(shared.where("n > 1 and response is not null"), "equal-payloads")
    # A payload with many copies goes to every task, so that its pages need not meet in one.
    many = F.col("n") * HOT_GROUPS > pages.count()
    hot = shared.where(many).select("digest", F.col("response").alias("hot"))
    cold = shared.where(~many).select(F.col("digest").alias("key"), "response")
    rows = rows.join(F.broadcast(hot), "digest", "left")
    alone = F.concat(F.lit("-"), F.monotonically_increasing_id())  # equals no digest, and spreads the rows
    rows = rows.withColumn("key", F.when(F.col("hot").isNull() & (F.length("body") >= least), F.col("digest")).otherwise(alone))
    response = F.coalesce("hot", "response")
    refers_to = F.when(response != F.col("id"), response)
    return rows.join(cold, "key", "left").select("id", "url", "body", "digest", refers_to.alias("refers_to"))


def write_archives(
    pages: DataFrame, path: str, least: int = 1000, date: datetime | None = None, frame: int = FRAME, archive: int = ARCHIVE
) -> None:
    """Writes a record for each row of ``pages`` (page_id, url, html) to archives in the new folder ``path``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the largest
    page_id is stored as the response and the others as revisits of it.  A missing html
    is an empty payload.  Repeated rows are written one by one; repeats of the response
    are responses as well.  Pages without an id only revisit others.  ``date`` is when
    the pages were fetched, by default now.  A frame ends once it holds ``frame`` bytes
    of records, an archive once its frames hold ``archive`` bytes.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ").encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = Archive(frame)
        for batch in slices(batches):
            for page in batch.to_pylist():
                made.add(page["id"], record(page, stamp))
                if made.size >= archive:
                    yield pa.record_batch([pa.array([made.content()])], ["archive"])
                    made = Archive(frame)
        if made.places:
            yield pa.record_batch([pa.array([made.content()])], ["archive"])

    archives = _linked(pages, least).mapInArrow(run, "archive binary").select(F.col("archive").cast("string"))
    one_each = {"maxRecordsPerFile": 1, "encoding": "ISO-8859-1", "lineSep": SEEK_END.decode("ISO-8859-1")}
    archives.write.options(**one_each).text(path)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    names = [field.split()[0] for field in RECORDS.split(", ")]
    return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def _all_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            archive = content.as_buffer()
            for start, end in frames(archive)[:-1]:
                data, at, rows = zstandard.decompress(archive[start:end]), 0, []
                while at < len(data):
                    row, at = parsed(data, at)
                    rows.append(row)
                yield _batch(rows)


def _chosen_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, chosen in zip(batch.column("content"), batch.column("chosen")):
            archive = content.as_buffer()
            bounds, opened = frames(archive), -1
            for place in sorted(chosen.as_py(), key=lambda p: (p["frame"], p["at"])):
                if place["frame"] != opened:
                    opened = place["frame"]
                    data = zstandard.decompress(archive[slice(*bounds[opened])])
                yield _batch([parsed(data, place["at"])[0]])


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def _with_page_id(records: DataFrame) -> DataFrame:
    return records.select(F.nullif("id", F.lit(NO_ID)).alias("page_id"), *[c for c in records.columns if c != "id"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder: page_id and the other columns of RECORDS."""
    return _with_page_id(_archives(spark, path).select("content").mapInArrow(_all_records, RECORDS))


def record_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each record is: path (of its archive), id, frame and at (its offset in the frame)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                found = places(content.as_buffer())
                columns = [pa.array([name] * len(found), pa.string()), *(pa.array(found[c]) for c in PLACES.names)]
                yield pa.record_batch(columns, ["path", *PLACES.names])

    return _archives(spark, path).mapInArrow(run, "path string, id long, frame int, at int")


def find_records(spark: SparkSession, path: str, wanted: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The records of the pages in ``wanted`` (page_id), as by ``read_archives``.

    Only frames that hold one of them are decompressed.  ``index`` may be a stored
    result of ``record_index``.
    """
    index = record_index(spark, path) if index is None else index
    ids = wanted.select(F.col("page_id").cast("long").alias("id")).distinct()
    chosen = index.join(ids, "id").groupBy("path").agg(F.collect_list(F.struct("frame", "at")).alias("chosen"))
    return _with_page_id(_archives(spark, path).join(chosen, "path").select("content", "chosen").mapInArrow(_chosen_records, RECORDS))
