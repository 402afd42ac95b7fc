"""Web archives (WARC 1.1) whose records are compressed one by one with a shared dictionary.

Each archive starts with a skippable Zstandard frame that holds a dictionary built from the
archive's own records, followed by one frame per record. A reader finds the dictionary in the
archive itself and can start at any record. Archives are rows (`archive`, `content`) of a table,
bounded in size, so that any store Spark can write to can hold them.

Pages with equal payloads of at least `MIN_REVISIT_BYTES` are stored once: the one with the largest
id is a response record, the others are revisit records without a body that name it.

Defined results: a null payload is empty; null ids and urls are written as missing header values;
repeated rows each get a record, and rows that share the winning id are all responses; an empty
table gives no archive. Other columns are not read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stage, table

MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 2000
BYTES_PER_ARCHIVE = 16 << 20
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20
DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame with a dictionary
RECORD_DATE = "2026-12-31T00:00:00Z"
LEVEL = 3
_HEAD = struct.Struct("<II")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def format_record(page_id: int | None, url: str | None, digest: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; with `refers_to` a revisit that leaves the payload out."""
    revisit = refers_to is not None
    body = b"" if revisit else payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>",
        f"WARC-Page-ID: {record_name(page_id)}",
        f"WARC-Date: {RECORD_DATE}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Payload-Length: {len(payload)}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.insert(4, "WARC-Target-URI: " + "".join(c for c in url if c not in "\r\n"))
    if revisit:
        head += [f"WARC-Profile: {_REVISIT_PROFILE}", f"WARC-Refers-To: {record_name(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the body of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError("not a whole WARC record")
    return fields, rest[:length]


def payload_facts(fields: dict[str, str], body: bytes) -> tuple[int, str]:
    """Length and SHA-1 of a record's payload, taken from the body and checked against the header.

    Revisit records have no body, so there the header alone tells them.
    """
    stated = int(fields["WARC-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        return stated
    found = len(body), hashlib.sha1(body).hexdigest()
    if found != stated:
        raise ValueError(f"the body of record {fields['WARC-Record-ID']} is damaged")
    return found


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on evenly spread records; if they are too few to train, their plain bytes."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    samples = [r[: DICTIONARY_BYTES * 4] for r in records[::step]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(records: list[bytes]) -> bytes:
    """The bytes of an archive: the dictionary's frame, then a frame per record."""
    dictionary = build_dictionary(records)
    raw = dictionary.as_bytes()
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=True)
    return b"".join([_HEAD.pack(DICTIONARY_FRAME, len(raw)), raw, *map(compressor.compress, records)])


def read_archive(content: bytes) -> Iterator[bytes]:
    """The records of an archive in order."""
    magic, size = _HEAD.unpack_from(content)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(content[_HEAD.size : _HEAD.size + size])
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    rest = memoryview(content)[_HEAD.size + size :]
    while len(rest):
        frame = decompressor.decompressobj()
        record = frame.decompress(rest)
        yield record
        rest = rest[len(rest) - len(frame.unused_data) :]


def with_revisits(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, `payload`, `digest` of every page, and `refers_to` for a revisit."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"))
    # The longer digest groups; SHA-1 is what the archive format records.
    long = F.octet_length("payload") >= MIN_REVISIT_BYTES
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Short payloads are in no group; a shorter key of their own spreads them over the join's tasks.
    rows = rows.withColumn("same", F.when(long, F.sha2("payload", 256)).otherwise(F.xxhash64("page_id", "url", "digest").cast("string")))
    keepers = rows.where(long).groupBy("same").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    return rows.join(keepers, "same", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))


def _archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def closed(records: list[bytes]) -> pa.RecordBatch:
        content = write_archive(records)
        name = hashlib.sha1(content).hexdigest() + ".warc.zst"
        return pa.RecordBatch.from_pydict({"archive": [name], "records": [len(records)], "content": [content]})

    records, size = [], 0
    for batch in batches:
        columns = [batch.column(c) for c in ("page_id", "url", "digest", "payload", "refers_to")]
        for i in range(batch.num_rows):
            records.append(format_record(*(c[i].as_py() for c in columns)))
            size += len(records[-1])
            if len(records) >= RECORDS_PER_ARCHIVE or size >= BYTES_PER_ARCHIVE:
                yield closed(records)
                records, size = [], 0
    if records:
        yield closed(records)


def write_archives(pages: DataFrame) -> DataFrame:
    """Archives (`archive`, `records`, `content`) of all pages (`page_id`, `url`, `html`)."""
    return with_revisits(pages).mapInArrow(_archives, "archive string, records bigint, content binary")


def _records(batches: Iterable[pa.RecordBatch], bodies: bool) -> Iterator[pa.RecordBatch]:
    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    names = ("archive", "page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "body")
    for batch in batches:
        for archive, content in zip(batch.column("archive").to_pylist(), batch.column("content").to_pylist()):
            rows, size = [], 0
            for record in read_archive(content):
                head, body = parse_record(record)
                length, digest = payload_facts(head, body)
                rows.append((archive, number(head["WARC-Page-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], length, digest, number(head.get("WARC-Refers-To")), body if bodies else None))
                size += len(body)
                if size >= BYTES_PER_ARCHIVE // 4:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))), RECORDS)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))), RECORDS)


RECORDS = pa.schema(
    {
        "archive": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "body": pa.binary(),
    }
)


def read_archives(archives: DataFrame, bodies: bool = True) -> DataFrame:
    """One row per record of the archives; `body` is null without `bodies`, which saves sending it on."""
    columns = "archive string, page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, body binary"
    return archives.select("archive", "content").mapInArrow(partial(_records, bodies=bodies), columns)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All `pages` written to archives and read back."""
    archives = stage(write_archives(table(spark, tables_dir, "pages")))
    return read_archives(archives, bodies=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


# What archived_pages returns for distinct page ids.
ARCHIVED_PAGES_SQL = """
WITH p AS (SELECT page_id, encode(coalesce(html, '')) AS payload FROM pages),
k AS (SELECT *, CASE WHEN octet_length(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) END AS keeper FROM p)
SELECT page_id, octet_length(payload)::BIGINT AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN keeper <> page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN keeper <> page_id THEN keeper END AS refers_to
FROM k
"""
