"""WARC archives: writing pages, and reading them back past damage.

One archive is written per partition, a gzip member per record. The reader
checks each record; where a check fails it looks for the next gzip member or,
in plain archives, the next version line, goes on from there, and reports the
bytes in between. Archives travel as rows (archive, part, data), so that they
lie in any store that Spark reads, and no row has to hold a whole archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.llm.tables import stored
from coop_analytics.llm.text import read_table

MEMBER, VERSION = b"\x1f\x8b\x08", re.compile(rb"WARC/1\.[01]\r\n")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "archive string, part long, data binary"
RECORDS = ("archive string, at long, length long, status string, record_id string, record_type string, url string, "
           "refers_to string, payload_digest string, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str | None, url: str | None, payload: bytes, payload_digest: str, refers_to: str | None) -> bytes:
    """One record as a gzip member. With ``refers_to`` it is a revisit and carries no payload."""
    body = b"" if refers_to is not None else payload
    lines = ["WARC/1.1", "WARC-Type: " + ("response" if refers_to is None else "revisit"), f"WARC-Record-ID: <{record_id or ''}>",
             f"WARC-Payload-Digest: sha1:{payload_digest}", f"WARC-Block-Digest: sha1:{digest(body)}",
             f"Content-Length: {len(body)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join([*lines, "", ""]).encode() + body + b"\r\n\r\n") + pack.flush()


def parse(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and length of the record that begins at ``at``; ValueError if a check fails."""
    end = data.find(b"\r\n\r\n", at)
    if not VERSION.match(data, at) or end < 0:
        raise ValueError("no header")
    pairs = (x.partition(":") for x in data[at:end].decode("utf-8", "replace").split("\r\n")[1:])
    headers = {k.strip().lower(): v.strip() for k, _, v in pairs}
    size = int(headers.get("content-length", "-1"))
    block = data[end + 4:end + 4 + size]
    if size < 0 or len(block) < size or data[end + 4 + size:end + 8 + size] != b"\r\n\r\n":
        raise ValueError("wrong length")
    if headers.get("warc-block-digest", want := "sha1:" + digest(block)) != want:
        raise ValueError("wrong digest")
    return headers, block, end + 8 + size - at


def inflate(data: bytes, at: int, step: int = 1 << 16) -> tuple[bytes, int]:
    """Content and length of the gzip member that begins at ``at``."""
    member, plain, end = zlib.decompressobj(31), [], at
    while not member.eof:
        if end >= len(data):
            raise ValueError("cut member")
        plain.append(member.decompress(data[end:end + step]))
        end += step
    return b"".join(plain), min(end, len(data)) - at - len(member.unused_data)


def salvage(data: bytes) -> Iterator[tuple[int, int, str, dict[str, str], bytes]]:
    """(offset, bytes, status, headers, block) of every record in ``data`` and of every gap between valid ones."""
    at, gap, why = 0, None, ""
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                plain, length = inflate(data, at)
                headers, block, used = parse(plain)
                if used != len(plain):
                    raise ValueError("wrong length")
            else:
                headers, block, length = parse(data, at)
        except (ValueError, zlib.error) as e:
            gap, why = (at, str(e)) if gap is None else (gap, why)
            line = VERSION.search(data, at + 1)
            later = [data.find(MEMBER, at + 1), line.start() if line else -1]
            at = min((x for x in later if x > 0), default=len(data))
            continue
        if gap is not None:
            yield gap, at - gap, why, {}, b""
            gap = None
        yield at, length, "valid", headers, block
        at += length
    if gap is not None:
        yield gap, len(data) - gap, why, {}, b""


def write_archives(records: DataFrame, name: str = "warc", part_bytes: int = 4 << 20) -> DataFrame:
    """Write (record_id, url, payload, payload_digest, refers_to) and return the archives' parts.

    A part ends after a whole record once it has ``part_bytes``.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        archive, part, held = f"{name}-{TaskContext.get().partitionId():05d}.warc.gz", 0, bytearray()
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("record_id", "url", "payload", "payload_digest", "refers_to"))):
                held += record(*row)
                if len(held) >= part_bytes:
                    yield pa.RecordBatch.from_pydict({"archive": [archive], "part": [part], "data": [bytes(held)]})
                    part, held = part + 1, bytearray()
        if held:
            yield pa.RecordBatch.from_pydict({"archive": [archive], "part": [part], "data": [bytes(held)]})

    return stored(records.mapInArrow(pack, ARCHIVES), name)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every valid record of ``archives`` and, with another status than 'valid', every damaged stretch of bytes.

    ``at`` counts from the start of the part. Damage never crosses into the next
    part. An empty or NULL part has no records.
    """

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        for batch in batches:
            for archive, data in zip(batch.column("archive").to_pylist(), batch.column("data")):
                rows, size = [], 0
                for at, length, status, h, block in salvage(data.as_py() or b""):
                    rows.append((archive, at, length, status, h.get("warc-record-id", "<>")[1:-1] or None, h.get("warc-type"),
                                 h.get("warc-target-uri"), h.get("warc-refers-to", "<>")[1:-1] or None,
                                 h.get("warc-payload-digest", "").removeprefix("sha1:") or None, block))
                    size += len(block)
                    if size > 8 << 20:
                        yield _batch(names, rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(names, rows)

    return archives.select("archive", "data").mapInArrow(unpack, RECORDS)


def _batch(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"at": pa.int64(), "length": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, zip(*rows))], names=names)


def to_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """WARC records of ``pages``: of equal payloads the largest id responds, the others revisit it.

    A NULL payload is empty. Repeated ids with the same payload all respond. A page without
    an id revisits one that has an id, and responds if there is none.
    """
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), body.alias("payload"), F.sha1(body).alias("sha1"))
    last = rows.groupBy("sha1").agg(F.max("id").alias("last"))
    sha = F.unhex("sha1")
    return rows.join(last, "sha1").select(
        F.col("id").cast("string").alias("record_id"), "url", "payload", base32(sha).alias("payload_digest"),
        F.when(F.coalesce(F.col("id") < F.col("last"), F.lit(True)), F.col("last").cast("string")).alias("refers_to"))


def base32(data: Column) -> Column:
    """Upper-case base 32 of 20 bytes: four groups of 5 bytes, 8 characters each."""
    groups = [F.conv(F.hex(F.substring(data, 5 * i + 1, 5)), 16, 32) for i in range(4)]
    digits = F.concat(*(F.lpad(g, 8, "0") for g in groups))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read them back, and list their records; a revisit's size is its response's.

    Damaged stretches would stay in the written index, with their place and length.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = read_archives(write_archives(to_records(pages))).select(
        "archive", "at", "length", "status", F.col("record_id").cast("long").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
    found = stored(found, "warc-index").where("status = 'valid'")
    sizes = found.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("size"))
    return found.join(sizes, "payload_digest", "left").select(
        "page_id", F.coalesce("size", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
