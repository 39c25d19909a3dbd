"""Web archives: a committed writer and a reader that salvages damaged files.

The writer stores pages as WARC records, one gzip member each, and repeated
payloads as revisits.  The reader checks every record.  After a failed check it
searches for the next member or version line that starts a valid record, goes on
from there and reports the bytes in between as a gap.  Of a damaged member, the
records before the damage are kept.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MEMBER, VERSION, END = b"\x1f\x8b\x08", b"WARC/1.", b"\r\n\r\n"
RECORD = ("file string, offset long, length long, problem string, type string, record_id string, uri string, "
          "refers_to string, payload_digest string, payload_length long, payload binary")
_ARROW = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(k, pa.string()))
                    for n, k in (c.split() for c in RECORD.split(", "))])


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record: a response with its payload, or a revisit that points to an earlier one."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": " ".join((uri or "").split()), "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}", "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "X-Payload-Length": len(payload), "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items())]).encode() + END + block + END


def gzip_member(record: bytes) -> bytes:
    """A member that ends in a zero byte; a record of 16 MiB or more gets an empty member after it for that."""
    member = gzip.compress(record, 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url",
                  payload_col: str = "html", least_revisit: int = 0, records_per_file: int = 2000) -> None:
    """Write a record per row to gzip archives in the folder ``path``.

    Of equal payloads of at least ``least_revisit`` bytes, the row with the largest
    id is a response and the others revisit it; rows that repeat that id are
    responses too.  A null payload is empty.  Spark's text writer commits the
    files: a member's last byte, always zero, is its line separator.
    """
    payload = F.coalesce(pages[payload_col], F.lit(""))
    rows = pages.select(pages[id_col].alias("id"), pages[uri_col].alias("uri"), payload.alias("payload"),
                        F.unhex(F.sha1(payload.cast("binary"))).alias("digest"))
    copies = (rows.where(F.octet_length("payload") >= least_revisit).groupBy("digest")
              .agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marked = rows.join(copies, "digest", "left").select(
        F.col("id").cast("string"), "uri", "payload",
        F.when(~F.col("id").eqNullSafe(F.col("response")), F.col("response")).cast("string").alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                refers_to = row["refers_to"] and f"urn:page:{row['refers_to']}"
                member = gzip_member(record_bytes(f"urn:page:{row['id'] or ''}", row["uri"], row["payload"].encode(),
                                                  refers_to))
                yield pa.RecordBatch.from_pydict({"member": pa.array([member[:-1]], pa.binary())})

    members = marked.mapInArrow(run, "member binary").select(F.col("member").cast("string").alias("value"))
    (members.write.option("lineSep", "\0").option("compression", "none")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """The checked record at ``start`` and the place after it; ValueError says which check failed."""
    head = data.find(END, start)
    if not data.startswith(VERSION, start) or head < 0:
        raise ValueError("no record header")
    version, *lines = data[start:head].decode("utf-8", "replace").split("\r\n")
    names = [x.partition(":")[0].strip().lower() for x in lines]
    once = [n for n in names if n != "warc-concurrent-to"]
    if len(version) != 8 or any(":" not in x for x in lines) or len(set(once)) < len(once):
        raise ValueError("two headers run into each other")
    fields = {n: x.partition(":")[2].strip() for n, x in zip(names, lines)}
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    stop = head + 4 + int(fields["content-length"])
    block = data[head + 4:stop]
    if data[stop:stop + 4] != END:
        raise ValueError("no end after the content length")
    payload = block.partition(END)[2] if fields.get("content-type", "").startswith("application/http") else block
    revisit = fields.get("warc-type") == "revisit"
    for name, part in (("warc-block-digest", block), ("warc-payload-digest", None if revisit else payload)):
        method, _, digest = fields.get(name, "").partition(":")
        if part is not None and method == "sha1" and digest != sha1_base32(part):
            raise ValueError(f"wrong {name[5:].replace('-', ' ')}")
    length = fields.get("x-payload-length", "")
    return {"type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>"),
            "uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit
            else sha1_base32(payload),
            "payload_length": (int(length) if length.isdigit() else None) if revisit else len(payload),
            "payload": None if revisit else payload}, stop + 4


def text_before_damage(data: bytes, start: int) -> bytes:
    """What the broken gzip member at ``start`` holds before the byte that cannot be decompressed."""
    member, parts, step = zlib.decompressobj(31), [], 1 << 16
    while start < len(data):
        before = member.copy()
        try:
            parts.append(member.decompress(data[start:start + step]))
            start += step
        except zlib.error:
            if step == 1:
                break
            member, step = before, step // 16
    return b"".join(parts)


def parse_at(data: bytes, start: int) -> tuple[list[dict], int, str | None]:
    """The records of the gzip member or plain record at ``start``, the place after them, and why a member's rest is lost."""
    if not data.startswith(MEMBER, start):
        record, stop = parse_record(data, start)
        return [record], stop, None
    member, problem = zlib.decompressobj(31), "gzip member without end"
    try:
        text = member.decompress(memoryview(data)[start:])
    except zlib.error:
        text, problem = text_before_damage(data, start), "broken gzip member"
    if member.eof:
        return list(salvage(text)), len(data) - len(member.unused_data), None
    found = list(salvage(text))
    while found and found[-1].get("problem"):
        found.pop()
    if not found:
        raise ValueError(problem)
    member = zlib.decompressobj(31)  # one byte less, or it would read on into the damage
    member.decompress(memoryview(data)[start:], found[-1]["offset"] + found[-1]["length"] - 1)
    return found, len(data) - len(member.unconsumed_tail), problem


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive, and a row with a ``problem`` for each gap between them."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            records, stop, lost = parse_at(data, at)
        except ValueError as failed:
            if gap is None:
                gap, problem = at, str(failed)
            after = [x for x in (data.find(MEMBER, at + 1), data.find(VERSION, at + 1)) if x >= 0]
            at = min(after, default=len(data))
            continue
        if gap is not None:
            if at > gap:
                yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for record in records:
            yield record | {"offset": at, "length": stop - at}
        at = stop
        if lost and at < len(data):
            gap, problem = at, lost
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record and gap of the archives under ``path``.

    Gaps have a ``problem`` and the place and length of the skipped bytes, and
    nothing else; records have no ``problem``.  A gap inside a gzip member is
    placed at the member.  Empty files have neither.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for found in salvage(data.as_py()):
                    rows.append({"file": name} | found)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(run, RECORD)
