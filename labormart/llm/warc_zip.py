"""Web archives packaged in ZIP files, written and read in ranges.

A package holds one stored (not compressed) member with WARC records, each
its own gzip member, and one with their index.  A reader finds both through the
central directory, ZIP64 fields included, and fetches records by range without
unpacking anything.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
BLOCK_BYTES = 8 << 20
END, END64, LOCATOR64, ENTRY = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02"


def _record(page: int | None, url: str | None, payload: bytes, digest: str, response: int | None) -> bytes:
    """A response, or a revisit of the page ``response`` without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if response is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if response is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if response is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{response}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, package_bytes: int = 32 << 20) -> DataFrame:
    """Write a record per row of ``pages (page_id, url, html)`` to packages under
    ``folder``, a shared path; returns their ``path``.

    Of pages with equal payloads of at least 1000 bytes, that with the largest
    ``page_id`` becomes the response and the others revisit it; pages that share this
    id are all responses.  NULL payloads are empty.  A task that runs again writes
    new files, and only the paths of finished tasks are returned.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    copies = (rows.where(F.octet_length("payload") >= 1000).groupBy("digest")
              .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1 and response is not null"))
    refers = F.when(F.col("page_id").eqNullSafe(F.col("response")), None).otherwise(F.col("response"))
    rows = rows.join(copies.select("digest", "response"), "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("response"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root)
        data, index = io.BytesIO(), []

        def close() -> pa.RecordBatch:
            path = f"{root}/{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                for name, content in ((RECORDS, data.getbuffer()), (INDEX, "\n".join(index).encode())):
                    with package.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
                        member.write(content)
            data.seek(0), data.truncate(), index.clear()
            return pa.record_batch({"path": [path]})

        for batch in batches:
            for page, url, payload, digest, response in zip(*(c.to_pylist() for c in batch.columns)):
                start = data.tell()
                data.write(gzip.compress(_record(page, url, payload, digest, response), 3, mtime=0))
                index.append(json.dumps({"offset": start, "length": data.tell() - start}))
                if data.tell() >= package_bytes:
                    yield close()
        if index:
            yield close()

    return rows.mapInArrow(run, "path string")


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and size of the data of each stored member of a ZIP file."""
    def at(offset: int, size: int) -> bytes:
        file.seek(offset)
        return file.read(size)

    size = file.size()
    tail_start = max(0, size - 65557)
    tail = at(tail_start, size - tail_start)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == LOCATOR64:
        record = at(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        if record[:4] != END64:
            raise ValueError("the ZIP64 end record is missing")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, found, here = at(start, length), {}, 0
    for _ in range(count):
        if directory[here:here + 4] != ENTRY:
            raise ValueError("the central directory is broken")
        method, = struct.unpack_from("<H", directory, here + 10)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, here + 20)
        offset, = struct.unpack_from("<I", directory, here + 42)
        name = directory[here + 46:here + 46 + n_name].decode()
        extra = directory[here + 46 + n_name:here + 46 + n_name + n_extra]
        while len(extra) >= 4:
            field, width = struct.unpack_from("<HH", extra)
            if field == 1:  # 64-bit values, only of those that don't fit their own field
                values = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                plain, packed, offset = (next(values) if v == 0xFFFFFFFF else v for v in (plain, packed, offset))
            extra = extra[4 + width:]
        if method == 0:
            n_name_here, n_extra_here = struct.unpack_from("<HH", at(offset + 26, 4))
            found[name] = (offset + 30 + n_name_here + n_extra_here, packed)
        here += 46 + n_name + n_extra + n_comment
    return found


def _parsed(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page_of = lambda name: int(n) if (n := fields.get(name, "<urn:page:>")[10:-1]) else None
    http, _, body = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response":
        return page_of("WARC-Record-ID"), len(body), hashlib.sha1(body).hexdigest(), "response", None
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return page_of("WARC-Record-ID"), length, fields["WARC-Payload-Digest"].removeprefix("sha1:"), "revisit", page_of("WARC-Refers-To")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """One row per record of the packages at ``path``: the page, length and
    SHA-1 digest of its whole payload, the record's type, and for a revisit the
    page it refers to.  ``folder`` names the store they lie in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with store.open_input_file(path) as file:
                parts = members(file)
                start, length = parts[INDEX]
                file.seek(start)
                places = [json.loads(line) for line in file.read(length).splitlines()]
                start, _ = parts[RECORDS]
                while places:
                    first, n = places[0]["offset"], 1
                    while n < len(places) and places[n]["offset"] + places[n]["length"] - first <= BLOCK_BYTES:
                        n += 1
                    file.seek(start + first)
                    block = memoryview(file.read(places[n - 1]["offset"] + places[n - 1]["length"] - first))
                    found = [_parsed(gzip.decompress(block[p["offset"] - first:p["offset"] - first + p["length"]])) for p in places[:n]]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), TYPES.values())], names=list(TYPES))
                    places = places[n:]

    return packages.select("path").mapInArrow(run, RESULT)


TYPES = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
RESULT = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
