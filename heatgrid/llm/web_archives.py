"""Convert legacy ARC archives to WARC.

An ARC file starts with a version record that names the fields of its record
headers: version 1 has URL, address, date, type and length; version 2 adds the
result code, checksum, location, offset and file name. Each header line declares the
length of the content that follows. The converter derives what WARC asks for beyond
that: record ids, ISO timestamps, record types and digests. A payload that an earlier
capture had becomes a revisit of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.llm.files import write_file
from heatgrid.session import stored

# Fields of an ARC record header, by version.
ARC_FIELDS = {
    "1": ("url", "address", "date", "type", "length"),
    "2": ("url", "address", "date", "type", "result", "checksum", "location", "offset", "file", "length"),
}
ARCHIVE_BYTES = 32 << 20
CAPTURE = "archive string, error string, url string, date string, record_id string, digest string, payload_bytes long, block binary"
RECORD = ("record_id string, record_type string, url string, date string, payload_digest string, payload_bytes long, "
          "refers_to string, refers_to_url string, payload binary")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with its closing blank line, and payload; without a header all is payload."""
    if block.startswith(b"HTTP/"):
        ends = [(block.find(mark) + len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if mark in block]
        if ends:
            return block[:min(ends)], block[min(ends):]
    return b"", block


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of every record of an ARC file, compressed or not, without the version record.

    Raises ``ValueError`` when the version is unknown, a header has the wrong
    number of fields, or the file ends within a record.
    """
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    file, fields = io.BytesIO(data), ARC_FIELDS["1"]
    while line := file.readline():
        if not line.strip():
            continue
        # A type may hold blanks ("text/html; charset=x"), which the other fields can't.
        parts = line.decode("utf-8", "replace").strip().split(" ")
        after = len(fields) - fields.index("type") - 1
        version = parts[0].startswith("filedesc:")
        if version:
            parts = [*parts[:3], " ".join(parts[3:-1]), parts[-1]]
        elif len(parts) >= len(fields):
            parts = [*parts[:3], " ".join(parts[3:len(parts) - after]), *parts[len(parts) - after:]]
        if not parts[-1].isdigit() or not version and len(parts) != len(fields):
            raise ValueError(f"not an ARC record header: {line[:200]!r}")
        content = file.read(int(parts[-1]))
        if len(content) < int(parts[-1]):
            raise ValueError(f"archive ends within the record of {parts[0]}")
        if version:
            number = content.split(b" ", 1)[0].decode("ascii", "replace")
            if number not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {number!r}")
            fields = ARC_FIELDS[number]
        else:
            yield dict(zip(fields, parts)), content


def warc_date(date: str) -> str:
    """ISO timestamp of an ARC date of 8 to 14 digits; missing parts are the earliest possible."""
    d = date + "00000101000000"[len(date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(headers: dict[str, str], block: bytes) -> bytes:
    """One compressed WARC record."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 3, mtime=0)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a WARC file, compressed or not."""
    with (gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers = {}
            while (line := file.readline()).strip():
                name, _, value = line.decode().partition(":")
                headers[name] = value.strip()
            yield headers, file.read(int(headers["Content-Length"]))


def captures(archives: DataFrame, content: str = "content") -> DataFrame:
    """Every record of ARC files given as binary values, with WARC id, date and payload digest.

    ``archive`` is the digest of the file. A damaged file has a further row that
    holds only its ``error``, after the records before the damage.
    """
    columns = [c.split()[0] for c in CAPTURE.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch[content].dropna():
                rows, archive = [], sha1_base32(bytes(data))
                try:
                    for place, (fields, block) in enumerate(arc_records(bytes(data))):
                        _, payload = split_http(block)
                        date = warc_date(fields["date"])
                        # The place tells apart captures that are otherwise the same.
                        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{fields['url']} {date} {archive} {place}")
                        rows.append((archive, None, fields["url"], date, f"<urn:uuid:{name}>", sha1_base32(payload),
                                     len(payload), gzip.compress(block, 3, mtime=0)))
                except (ValueError, OSError, EOFError, zlib.error) as error:
                    rows.append((archive, str(error), None, None, None, None, None, None))
                yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})

    return archives.select(content).mapInPandas(parse, CAPTURE)


def convert_archives(archives: DataFrame, folder: str, content: str = "content") -> DataFrame:
    """Write the records of ARC files as compressed WARC files below ``folder``.

    Of all captures with one payload the earliest, then the one with the
    smallest URL and id, is a ``response``; the others are ``revisit`` records
    that keep the HTTP header and name it. Null files are passed over. Returns
    (archive, error) of damaged files, of which only the records before the
    damage are converted. A file given twice has its records written twice,
    under the same ids. A task that is repeated replaces its files.
    """
    found = captures(archives, content)
    heads = stored(found.drop("block"), "archive-heads")
    damaged = heads.filter(F.col("error").isNotNull()).select("archive", "error")
    found, heads = (rows.filter(F.col("error").isNull()).drop("archive", "error") for rows in (found, heads))
    first = heads.groupBy("digest").agg(F.min(F.struct("date", "url", "record_id")).alias("first"))
    revisits = heads.join(first, "digest").filter(F.col("record_id") != F.col("first.record_id")).select(
        "record_id", "first").dropDuplicates(["record_id"])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def flush() -> pd.DataFrame:
            path = f"{folder}/part-{task:05d}-{number:05d}.warc.gz"
            write_file(path, b"".join(held))
            return pd.DataFrame({"path": [path], "records": [len(held)]})

        for batch in batches:
            for row in batch.itertuples():
                block = gzip.decompress(row.block)
                http, payload = split_http(block)
                headers = {
                    "WARC-Type": "response", "WARC-Record-ID": row.record_id, "WARC-Date": row.date,
                    "WARC-Target-URI": row.url, "WARC-Payload-Digest": f"sha1:{row.digest}",
                    "X-Payload-Length": str(len(payload)),
                    "Content-Type": "application/http; msgtype=response" if http else "application/octet-stream"}
                if row.first_id:
                    headers |= {
                        "WARC-Type": "revisit", "WARC-Refers-To": row.first_id, "WARC-Refers-To-Target-URI": row.first_url,
                        "WARC-Refers-To-Date": row.first_date,
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                    block = http
                held.append(warc_record(headers | {"WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}, block))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    number, held, size = number + 1, [], 0
        if held:
            yield flush()

    rows = found.join(revisits, "record_id", "left").select(
        "record_id", "url", "date", "digest", "block", F.col("first.record_id").alias("first_id"),
        F.col("first.url").alias("first_url"), F.col("first.date").alias("first_date"))
    stored(rows.mapInPandas(write, "path string, records long"), "archive-files")
    return damaged


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the WARC files below ``folder``; a revisit has no payload of its own."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows = []
                for h, block in warc_records(bytes(data)):
                    kind = h["WARC-Type"]
                    rows.append((
                        h["WARC-Record-ID"], kind, h.get("WARC-Target-URI"), h["WARC-Date"],
                        h.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None, int(h.get("X-Payload-Length", 0)),
                        h.get("WARC-Refers-To"), h.get("WARC-Refers-To-Target-URI"),
                        None if kind == "revisit" else split_http(block)[1]))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])

    files = spark.read.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary").load(folder)
    return files.select("content").mapInPandas(parse, RECORD)
