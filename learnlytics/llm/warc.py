"""Write pages as WARC archives, and read archives back.

Records are sorted by page id over all tasks, and every record is compressed
as a gzip member of its own. Running totals of the compressed sizes then say
which file a record belongs to, so the same pages give the same files, byte
for byte, however Spark splits the work.

Tasks write under temporary names. Only when all have succeeded do the files
named in the surviving tasks' reports get their final names, and the manifest
is written last. A lost executor or a repeated task so leaves no trace, and
readers take the manifest's word for what belongs to the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.packing import with_offsets
from learnlytics.session import ship_package, stage_table

LEAST_FILE, MOST_FILE = 1_000_000, 1_000_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(lines: list[tuple[str, object]], first: str) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in lines if v is not None), "\r\n"]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with its digests. A revisit has the HTTP headers alone, which still tell the payload's length."""
    http = _headers([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))], "HTTP/1.1 200 OK")
    revisit = refers_to is not None
    block = http if revisit else http + payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    safe = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    head = _headers([
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", name(page_id)), ("WARC-Date", date),
        ("WARC-Target-URI", safe), ("WARC-Payload-Digest", f"sha1:{base32_sha1(payload)}"),
        ("WARC-Block-Digest", f"sha1:{base32_sha1(block)}"), ("WARC-Refers-To", name(refers_to) if revisit else None),
        ("WARC-Profile", PROFILE if revisit else None), ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block))], "WARC/1.1")
    return head + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   revisit_bytes: int = 0, file_bytes: int | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page below ``folder`` and return the manifest:
    ``file``, ``records``, ``bytes`` and ``digest`` (SHA-1, base32).

    Of pages with equal payloads of ``revisit_bytes`` or more, the one with the
    largest id is stored and the others refer to it; rows repeating that id are
    stored too. A null html is an empty payload; a null id sorts first and is
    never referred to. Files roll at ``file_bytes`` of compressed records, by
    default a 64th of the total between 1 MB and 1 GB. ``folder`` must be
    reachable from all executors; it may be any location that pyarrow opens.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"),
                        F.encode(F.coalesce(F.col(f"`{html}`"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha1", F.when(F.length("payload") >= revisit_bytes, F.sha1("payload")))
    ids = stage_table(rows.select("page_id", "sha1"), "digests")
    stored = ids.filter("sha1 is not null").groupBy("sha1").agg(F.max("page_id").alias("top"), F.count("*").alias("n")).filter("n > 1")
    revisits = ids.join(stored, "sha1").filter(~F.col("page_id").eqNullSafe(F.col("top")) & F.col("top").isNotNull())
    # a note of what a page refers to travels by page id, too, and arrives just before the page; payloads are shuffled only once
    notes = revisits.select("page_id", "sha1", F.col("top").alias("refers_to")).distinct()
    ordered = rows.unionByName(notes, allowMissingColumns=True).repartitionByRange("page_id")
    ordered = ordered.sortWithinPartitions("page_id", "sha1", F.col("refers_to").desc_nulls_last(), "url", "payload")

    def with_references(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """Pages in lists of up to 200, as arguments of ``record``."""
        noted = refers_to = None
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                found = []
                for r in whole.slice(at, 200).to_pylist():
                    key = r["page_id"], r["sha1"]
                    if r["refers_to"] is not None:
                        noted, refers_to = key, r["refers_to"]
                    else:
                        found.append((r["page_id"], r["url"], r["payload"], refers_to if key == noted else None))
                if found:
                    yield found

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), 0
        for pages in with_references(batches):
            members = [gzip.compress(record(*page, date), 6, mtime=0) for page in pages]
            sizes = np.array([len(m) for m in members], np.int64)
            before = seen + np.cumsum(sizes) - sizes
            seen += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary()), pa.array([part] * len(members), pa.int32()), pa.array(before)],
                                             ["member", "part", "before"])

    members = stage_table(ordered.mapInArrow(compress, "member binary, part int, before long"), "members")
    total = members.agg(F.sum(F.length("member"))).first()[0] or 0
    roll = file_bytes or min(MOST_FILE, max(LEAST_FILE, total // 64))
    placed = with_offsets(members, F.length("member")).select(F.floor(F.col("at") / roll).alias("file"), "at", "member")
    files = placed.repartition(int(total // roll) + 1, "file").sortWithinPartitions("file", "at").select("file", "member")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        reports, now, out = [], None, None
        for batch in batches:
            for number, member in zip(batch.column("file").to_pylist(), batch.column("member")):
                if number != now:
                    if out:
                        out.close()
                    now, temporary = number, f"pages-{number:08d}.warc.gz.{uuid.uuid4().hex}.tmp"
                    out, digest = store.open_output_stream(f"{root}/{temporary}", compression=None), hashlib.sha1()
                    reports.append({"file": temporary[:temporary.index(".warc.gz") + 8], "temporary": temporary, "records": 0, "bytes": 0, "digest": digest})
                data = member.as_buffer()
                out.write(data)
                digest.update(data)
                reports[-1]["records"] += 1
                reports[-1]["bytes"] += data.size
        if out:
            out.close()
        for r in reports:
            r["digest"] = base64.b32encode(r["digest"].digest()).decode()
        yield from pa.Table.from_pylist(reports, pa.schema(
            [("file", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("digest", pa.string())])).to_batches()

    written = stage_table(files.mapInArrow(write, "file string, temporary string, records long, bytes long, digest string"), "written")

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, temporary in zip(batch.column("file").to_pylist(), batch.column("temporary").to_pylist()):
                # a repeated task finds its file already moved
                if store.get_file_info(f"{root}/{temporary}").type != pyarrow.fs.FileType.NotFound:
                    store.move(f"{root}/{temporary}", f"{root}/{name}")
            yield batch.select(["file", "records", "bytes", "digest"])

    manifest = written.mapInArrow(publish, "file string, records long, bytes long, digest string")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[dict]:
    """The records of one open archive, with their payloads checked against their digests."""
    with gzip.GzipFile(fileobj=stream) as lines:
        while lines.readline():
            head = _read_headers(lines)
            block = lines.read(int(head["content-length"]))
            lines.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
            digest = head["warc-payload-digest"].removeprefix("sha1:")
            if head["warc-type"] == "response" and (len(payload) != size or base32_sha1(payload) != digest):
                raise ValueError(f"damaged record {head['warc-record-id']}")
            number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", head.get(name, ""))) else None
            yield {"page_id": number("warc-record-id"), "url": head.get("warc-target-uri"), "record_type": head["warc-type"],
                   "payload": payload if head["warc-type"] == "response" else None, "payload_bytes": size,
                   "payload_digest": digest, "refers_to": number("warc-refers-to")}


def _read_headers(lines) -> dict[str, str]:
    out = {}
    while (line := lines.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in the manifest of ``folder``: ``page_id``,
    ``url``, ``record_type``, ``payload`` (null for revisits, and for all unless
    ``payloads``), ``payload_bytes``, ``payload_digest`` and ``refers_to``."""
    ship_package(spark)
    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for row in read_records(stream):
                        rows.append(row if payloads else row | {"payload": None})
                        if len(rows) == 200:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")
