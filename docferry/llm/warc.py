"""Web archives of pages: WARC records, each compressed on its own with a dictionary that the archive carries.

Pages have much in common, so a dictionary built from some of an archive's records lets every record be compressed well
alone, and a reader can start at any of them. Each file starts with a skippable frame that holds the dictionary, as the
format for Zstandard-compressed WARC files has it. Pages with equal payloads are stored once; the others refer to it.

Records are separated by an empty skippable frame, which decoders pass over. It serves as the line separator of Spark's
own text files, so archives are written through Spark's commit protocol to any file system, and large files are split
among tasks when they are read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.llm.common import growing, share_code
from docferry.session import new_work_dir

# Magic numbers of skippable frames: the one that holds the dictionary, and the empty one between records.
DICTIONARY_FRAME = struct.pack("<I", 0x184D2A5D)
MARK = struct.pack("<II", 0x184D2A50, 0)
RECORD_URN = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Records that the dictionary is built from, the greatest payload among them, and its size.
SAMPLE_RECORDS = 1_000
SAMPLE_BYTES = 65_536
DICTIONARY_BYTES = 112_640
LEVEL = 3
# Equal payloads from which a group is looked up in every task rather than gathered in one.
LARGE_GROUP = 10_000


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(id: str | None, url: str | None, payload: bytes, refers_to: str | None, captured: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names the page that holds the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    name = f"<{RECORD_URN}{quote(id or '', safe='')}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name,
        "WARC-Date": captured,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else name[1:-1],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{RECORD_URN}{quote(refers_to, safe='')}>"}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{field}: {value}\r\n" for field, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def frames(compressor: zstandard.ZstdCompressor, data: bytes) -> bytes:
    """``data`` as one frame, or as several if one would hold the mark between records."""
    frame = compressor.compress(data)
    if MARK not in frame:
        return frame
    at = data.find(MARK)
    middle = at + len(MARK) // 2 if at >= 0 else len(data) // 2
    return frames(compressor, data[:middle]) + frames(compressor, data[middle:])


def train_dictionary(pages: DataFrame, captured: str) -> bytes:
    """A dictionary from a bounded sample of records, or an empty one if there are too few to learn from."""
    every = max(1, pages.count() // SAMPLE_RECORDS)
    some = pages.where((F.octet_length("payload") <= SAMPLE_BYTES) & (F.pmod(F.xxhash64("id"), F.lit(every)) == 0))
    samples = [record(p["id"], p["url"], bytes(p["payload"]), None, captured) for p in some.limit(SAMPLE_RECORDS).collect()]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def dictionary_frame(dictionary: bytes) -> bytes:
    """The skippable frame that a file starts with. Its dictionary is compressed."""
    packed = frames(zstandard.ZstdCompressor(level=19), dictionary)
    return DICTIONARY_FRAME + struct.pack("<I", len(packed)) + packed


def unpacked(data: bytes, dictionary: bytes) -> bytes:
    """The content of all frames of ``data``."""
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()
    out = []
    while data:
        one = decompressor.decompressobj()
        out.append(one.decompress(data))
        data = one.unused_data
    return b"".join(out)


def originals(pages: DataFrame, min_bytes: int, large_group: int) -> DataFrame:
    """Pages that repeat another's payload: their ``id`` and ``digest``, and ``refers_to``, the least id with that payload.

    Payloads that very many pages share are few, at most one for each ``large_group`` pages, and are sent to every task.
    """
    keys = pages.where(F.octet_length("payload") >= min_bytes).select("id", "order", F.unhex(F.sha1("payload")).alias("digest"))
    groups = keys.groupBy("digest").agg(
        F.min_by("id", "order").alias("refers_to"), F.min("order").alias("least"), F.count("*").alias("pages")
    ).where("pages > 1")
    large = groups.where(F.col("pages") >= large_group).drop("pages")
    small = groups.where(F.col("pages") < large_group).drop("pages")
    sent = keys.join(F.broadcast(large), "digest", "left")
    repeats = sent.where("least is not null").unionByName(
        sent.where("least is null").drop("refers_to", "least").join(growing(small), "digest")
    )
    return repeats.where(F.col("order") > F.col("least")).select("id", "digest", "refers_to").distinct()


def write_archive(pages: DataFrame, path: str | None = None, *, id: str = "page_id", url: str = "url", body: str = "html",
                  min_bytes: int = 0, captured: datetime | None = None, large_group: int = LARGE_GROUP) -> str:
    """Write a record for every page to files under ``path``, by default in a new work folder, and return it.

    Of equal payloads of at least ``min_bytes``, the page with the least id is a response record and the others revisit it;
    smaller ones are all responses. Null bodies are empty. Pages without an id are responses, and so are all rows that share
    the least id; a page without a URL takes its record id for one. ``captured`` is the date of all records, by default now.
    """
    spark = pages.sparkSession
    share_code(spark)
    captured = f"{captured or datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.select(
        F.col(f"`{id}`").cast("string").alias("id"), F.col(f"`{id}`").alias("order"), F.col(f"`{url}`").cast("string").alias("url"),
        F.coalesce(F.col(f"`{body}`").cast("binary"), F.lit(b"")).alias("payload"),
    )
    dictionary = train_dictionary(rows, captured)
    repeats = originals(rows, min_bytes, large_group)
    marked = rows.drop("order").withColumn("digest", F.unhex(F.sha1("payload"))).join(growing(repeats), ["id", "digest"], "left")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor, started = zstandard.ZstdCompressor(LEVEL, dict_data=shared), False
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("id", "url", "payload", "refers_to"))
            packed = [frames(compressor, record(*page, captured)) for page in zip(*columns)]
            if packed and not started:
                packed.insert(0, dictionary_frame(dictionary))
                started = True
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["frames"])

    path = path or new_work_dir(spark, "web-archive")
    packed = marked.select("id", "url", "payload", "refers_to").mapInArrow(pack, "frames binary")
    packed.select(F.col("frames").cast("string")).write.option("lineSep", MARK.decode()).text(path)
    return path


def parse(data: bytes) -> dict:
    """Fields of a record. Raises an error if a payload doesn't have the digest that its record states."""
    head, block = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    names = [fields.get(field, "").strip("<>").removeprefix(RECORD_URN) for field in ("WARC-Record-ID", "WARC-Refers-To")]
    return {
        "id": unquote(names[0]) or None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": unquote(names[1]) or None,
        "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


RECORD = {
    "id": "string", "url": "string", "record_type": "string", "refers_to": "string", "payload_bytes": "long",
    "payload_digest": "string", "payload": "binary",
}


def read_archive(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """The records of an archive that ``write_archive`` made, in no order.

    ``payload`` is null for revisits and left out unless ``payloads``; size and digest are always those of the full payload.
    An archive of no pages has no records.
    """
    share_code(spark)
    packed = spark.read.option("lineSep", MARK.decode()).text(path).select(F.col("value").cast("binary").alias("frames"))
    is_dictionary = F.substring("frames", 1, 4) == F.lit(DICTIONARY_FRAME)
    header = packed.where(is_dictionary).first()
    dictionary = unpacked(bytes(header["frames"])[8:], b"") if header else b""
    columns = {name: kind for name, kind in RECORD.items() if payloads or name != "payload"}

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [parse(unpacked(data, dictionary)) for data in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[name] for r in found], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                for name, kind in columns.items()
            ], list(columns))

    return packed.where(~is_dictionary).mapInArrow(unpack, ", ".join(f"{name} {kind}" for name, kind in columns.items()))
