"""Web archives packed in ZIP files: write them, and read single records by byte range.

A package holds one WARC file, each record compressed on its own, and an
index of where each record lies.  Both members are stored, not compressed
again, so a record's place in the package is known.  Reading takes a
package's directory at its end (ZIP64 too), then the index, then only the
ranges of the records.  Nothing is unpacked to disk.

Packages lie in any store that both the executors' file systems and pyarrow
know: local or mounted folders, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from zipfile import ZIP_STORED, ZipFile, ZipInfo

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.llm.text import read
from surveylens.session import shared_dir, stored
from surveylens.sources.storage import make_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 256 << 20
BLOCK_BYTES = 4 << 20
LEAST_SHARED = 1000
RECORD = ("record_type string, record_id string, url string, refers_to string, payload binary, "
          "payload_bytes long, payload_digest string")
_EPOCH = (1980, 1, 1, 0, 0, 0)


def _store(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path if re.match(r"\w+:", path) else f"file://{path}")


# Writing


def warc_record(record_id: str, url: str | None, payload: bytes, digest: str, size: int, refers_to: str | None,
                date: str) -> bytes:
    """One record: a response, or a revisit without payload if ``refers_to`` names an earlier record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:record:{record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def write_package(out: BinaryIO, records: Iterator[bytes], most_bytes: int = PACKAGE_BYTES) -> int:
    """Write records to one package until it is full; returns how many."""
    places, at = [], 0
    with ZipFile(out, "w", ZIP_STORED, allowZip64=True) as package:
        with package.open(ZipInfo(DATA, _EPOCH), "w", force_zip64=True) as member:
            for record in records:
                packed = _gzip(record)
                member.write(packed)
                places.append((at, len(packed)))
                at += len(packed)
                if at >= most_bytes:
                    break
        package.writestr(ZipInfo(INDEX, _EPOCH), "".join(json.dumps({"offset": o, "length": n}) + "\n" for o, n in places))
    return len(places)


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED) -> DataFrame:
    """Rows (record_id, url, html) with payload_bytes, payload_digest and refers_to.

    Of equal payloads of ``least_bytes`` or more, the one with the largest id stands for the
    others, which refer to it.  Rows with that id or, where all ids are null, any id refer to none.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sized = pages.select("record_id", "url", "html", F.octet_length(payload).cast("long").alias("payload_bytes"),
                         F.sha1(payload).alias("payload_digest"))
    shared = (sized.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
              .agg(F.max("record_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    other = ~F.col("record_id").eqNullSafe(F.col("first_id"))
    return (sized.join(shared, "payload_digest", "left")
            .withColumn("refers_to", F.when(other, F.col("first_id"))).drop("first_id"))


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z",
                   package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write every row of (record_id, url, html) as a record; returns (path, records) of the packages.

    Each task writes packages under new names, and only those of tasks that ended well are
    returned, so a task that is repeated after a loss adds no record twice.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for i in range(0, b.num_rows, 256) for r in b.slice(i, 256).to_pylist())
        text = lambda x: None if x is None else str(x)
        records = (warc_record(text(r["record_id"]) or "", r["url"], (r["html"] or "").encode(), r["payload_digest"],
                               r["payload_bytes"], text(r["refers_to"]), date) for r in rows)
        for first in records:
            path = f"{folder}/{uuid.uuid4()}.wacz"
            store, name = _store(path)
            with store.open_output_stream(name) as out:
                # Unlike a generator, chain leaves the other records open when a full package stops reading.
                n = write_package(out, chain([first], records), package_bytes)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    make_dir(pages.sparkSession, folder)
    return stored(with_revisits(pages).mapInArrow(write, "path string, records long"))


# Reading


def read_directory(file: BinaryIO) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file lie: {name: (offset of the data, length)}."""
    size = file.seek(0, 2)
    tail_at = max(0, size - (1 << 16) - 22)
    file.seek(tail_at)
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        # ZIP64: a locator before the end record leads to a record with eight-byte numbers.
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        record = file.read(56)
        if record[:4] != b"PK\x06\x06":
            raise ValueError("broken ZIP64 end of central directory")
        length, start = struct.unpack_from("<QQ", record, 40)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        at += 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # the numbers that don't fit in four bytes, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            extra = extra[4 + n:]
        if method == ZIP_STORED:
            file.seek(header + 26)
            n_name, n_extra = struct.unpack("<HH", file.read(4))
            members[name] = header + 30 + n_name + n_extra, packed
    return members


def record_blocks(file: BinaryIO) -> Iterator[tuple[int, list[int]]]:
    """Neighbouring records in blocks: (offset in the package, length of each record)."""
    members = read_directory(file)
    if DATA not in members or INDEX not in members:
        raise ValueError(f"a package needs {DATA} and {INDEX}, both stored; it has {sorted(members)}")
    start, _ = members[DATA]
    file.seek(members[INDEX][0])
    at, lengths = start, []
    for line in file.read(members[INDEX][1]).splitlines():
        place = json.loads(line)
        if lengths and (sum(lengths) >= BLOCK_BYTES or start + place["offset"] != at + sum(lengths)):
            yield at, lengths
            lengths = []
        if not lengths:
            at = start + place["offset"]
        lengths.append(place["length"])
    if lengths:
        yield at, lengths


def parse_record(data: bytes) -> dict:
    """A WARC record of an HTTP response or revisit as a row of ``RECORD``."""
    def fields(block: bytes) -> dict[str, str]:
        return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in block.decode("utf-8", "replace").split("\r\n")[1:])}

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    is_revisit = warc["warc-type"] == "revisit"
    name = lambda key: warc[key].removeprefix("<urn:record:").removesuffix(">") if key in warc else None
    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    return {"record_type": warc["warc-type"], "record_id": name("warc-record-id") or None, "url": warc.get("warc-target-uri"),
            "refers_to": name("warc-refers-to"), "payload": None if is_revisit else payload,
            "payload_bytes": int(fields(http)["content-length"]) if is_revisit else len(payload), "payload_digest": digest}


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of the packages named in ``path``, as rows of ``RECORD``.

    A revisit has no payload but the size and SHA-1 (lower-case hex) of the one it refers to.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            store, name = _store(path)
            with store.open_input_file(name) as file:
                for at, lengths in record_blocks(file):
                    yield pa.RecordBatch.from_pydict(
                        {"path": [path], "at": [at], "lengths": pa.array([lengths], pa.list_(pa.int64()))})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            store, name = _store(row["path"])
            with store.open_input_file(name) as file:
                file.seek(row["at"])
                records = [parse_record(zlib.decompress(file.read(n), wbits=31)) for n in row["lengths"]]
            yield pa.RecordBatch.from_pylist(records, schema=_ARROW)

    tasks = packages.sparkSession.sparkContext.defaultParallelism
    located = packages.select("path").repartition("path").mapInArrow(locate, "path string, at long, lengths array<long>")
    return located.repartition(max(tasks, int(located.sparkSession.conf.get("spark.sql.shuffle.partitions")))).mapInArrow(fetch, RECORD)


_ARROW = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page, then list the records found in the archives."""
    pages = read(spark, folder, "pages").select(F.col("page_id").alias("record_id"), "url", "html")
    packages = write_archives(pages, f"{shared_dir(spark)}/archives-{uuid.uuid4()}")
    found = read_archives(packages)
    # The digest of what was read, where there is a payload, not the one that the record states.
    digest = F.coalesce(F.sha1("payload"), F.col("payload_digest"))
    return found.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
                        "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url")
