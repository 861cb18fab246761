"""Zstandard-compressed WARC archives, written and read by Spark.

An archive (.warc.zst) starts with a skippable frame that holds the
compression dictionary, followed by one frame for each record, so a record can
be decoded on its own. Spark's text writer puts the frames into files on any
storage that Spark reaches: each frame is a row, and the line separator is an
empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.rows import read_rows, write_rows
from reviewlens.operators.skew import join_in_slices
from reviewlens.plans.workspace import fresh_folder
from reviewlens.sources.tables import read_table

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
ZSTD_MAGIC = 0xFD2FB528
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
#: Pages that the dictionary is trained on (on average), its size, and the payload that one archive holds.
DICTIONARY_PAGES = 500
DICTIONARY_BYTES = 64 << 10
ARCHIVE_BYTES = 32 << 20
LEVEL = 3
#: The decoder hands back what follows a frame, so it is fed an archive in slices of this size.
SLICE_BYTES = 64 << 10
RECORD_ID = "urn:page:{}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "1970-01-01T00:00:00Z"


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def build_record(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves the payload to the record it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode("ascii")
    block = http if refers_to is not None else http + payload
    header = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID.format(page_id)}>",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Date: {CAPTURED}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        header += [f"WARC-Refers-To: <{RECORD_ID.format(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(header).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not found or not lines[0].startswith(first):
        raise ValueError(f"not a {first.decode()} header: {lines[0][:40]!r}")
    return {name.strip().lower(): value.strip() for name, _, value in (line.decode("utf-8").partition(":") for line in lines[1:])}, rest


def parse_record(record: bytes) -> tuple:
    """page_id, type, payload length, payload digest, page referred to and payload (null for a revisit); raises ValueError if anything stated is untrue."""
    header, rest = _headers(record, b"WARC/")
    length = int(header["content-length"])
    block, end = rest[:length], rest[length:]
    if len(block) != length or end != b"\r\n\r\n":
        raise ValueError(f"{header['warc-record-id']}: stated length {length} is wrong")
    if header["warc-block-digest"] != "sha1:" + digest(block):
        raise ValueError(f"{header['warc-record-id']}: block digest is wrong")
    http, payload = _headers(block, b"HTTP/")
    size, stated = int(http["content-length"]), header["warc-payload-digest"].removeprefix("sha1:")
    page_id = int(header["warc-record-id"].strip("<>").rpartition(":")[2])
    if header["warc-type"] == "revisit":
        return page_id, "revisit", size, stated, int(header["warc-refers-to"].strip("<>").rpartition(":")[2]), None
    if size != len(payload) or stated != digest(payload):
        raise ValueError(f"{header['warc-record-id']}: payload length or digest is wrong")
    return page_id, header["warc-type"], size, stated, None, payload


def read_archive(data: bytes) -> Iterator[bytes]:
    """Records of one archive: the dictionary comes from the leading skippable frame, every other frame is one record."""
    view, at, decoder = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if at + 8 <= len(data) else (0, 0)
        if magic in SKIPPABLE_MAGICS:
            if at + 8 + size > len(data):
                raise ValueError("archive ends inside a frame")
            if magic == DICTIONARY_MAGIC and at == 0 and size:
                dictionary = bytes(view[8 : 8 + size])
                if dictionary[:4] == struct.pack("<I", ZSTD_MAGIC):
                    dictionary = decoder.decompress(dictionary)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + size
            continue
        if magic != ZSTD_MAGIC:
            raise ValueError(f"no frame at byte {at}")
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at == len(data):
                raise ValueError("archive ends inside a frame")
            parts.append(frame.decompress(view[at : at + SLICE_BYTES]))
            at = min(at + SLICE_BYTES, len(data))
        at -= len(frame.unused_data)
        yield b"".join(parts)


def train_dictionary(pages: DataFrame) -> bytes:
    """Compression dictionary from a bounded sample of pages; empty if there are too few to learn from."""
    size = pages.count()
    share = min(1.0, DICTIONARY_PAGES / max(1, size))
    picked = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share * 1_000_000).where("html is not null")
    samples = [row.html.encode("utf-8") for row in picked.select(F.substring("html", 1, DICTIONARY_BYTES).alias("html")).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to archives in the new folder ``folder``.

    Of pages with equal payloads the one with the largest id is the response
    and the others are revisits of it. A null payload is an empty one. Repeated
    rows each get their own record; other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha2(payload, 256)).alias("same"))
    copies = pages.groupBy("same").agg(F.max("page_id").alias("original"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    revisits = join_in_slices(pages.select("page_id", "same"), copies, "same", "page_id").where("page_id != original").distinct()
    archives = 1 + int(pages.agg(F.sum(F.length("payload"))).first()[0] or 0) // ARCHIVE_BYTES
    dictionary = train_dictionary(pages.select("page_id", F.col("payload").cast("string").alias("html")))

    def compress(rows: Iterator[tuple]) -> Iterator[tuple]:
        yield (struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary,)
        data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        encoder = zstandard.ZstdCompressor(level=LEVEL, dict_data=data)
        revisit = (None, None, None)
        for page_id, same, original, url, payload in rows:
            if original is not None:
                revisit = (page_id, same, original)
            else:
                refers_to = revisit[2] if revisit[:2] == (page_id, same) else None
                yield (encoder.compress(build_record(page_id, url, payload, refers_to)),)

    # What a page refers to travels just ahead of it, so payloads are shuffled once.
    frames = (
        pages.unionByName(revisits, allowMissingColumns=True)
        .repartition(archives, "page_id")
        .sortWithinPartitions("page_id", "same", F.asc_nulls_last("original"))
        .select("page_id", "same", "original", "url", "payload")
        .mapInArrow(lambda batches: write_rows(compress(read_rows(batches)), [("frame", pa.binary())]), "frame binary")
    )
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME.decode("ascii")).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in ``folder``: page_id, record_type, payload_bytes, payload_digest, refers_to and payload.

    A record whose headers, lengths or digests do not hold fails the job.
    """
    fields = [
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(
        lambda batches: write_rows((parse_record(record) for (data,) in read_rows(batches) for record in read_archive(data)), fields),
        "page_id bigint, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives in the shared folder and list the records read back."""
    folder = fresh_folder(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
