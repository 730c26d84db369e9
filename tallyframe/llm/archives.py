"""Web archives (WARC) without repeated payloads.

Pages are first written as they come, one ``response`` record each. Then the
headers of all records are read and sent to tasks by payload digest; of records
with equal payloads one stays a response and the others become ``revisit``
records, which name it and carry no payload. Each archive is then written anew,
by the task that reads it, so payloads never move between tasks.

Archives are gzip files with a member for each record, in the shared folder.
Every attempt of a task writes files of its own, and only files named in the
finished result count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.shared_arrays import file_system, new_folder

ARCHIVE_BYTES = 1 << 30      # an archive that has grown to this size is closed
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADERS = ("archive string, number long, type string, id long, uri string, payload_digest string, "
           "payload_bytes long, refers_to long")
_IN_URI = "%/:?#[]@!$&'()*+,;=~"


def _name(record: int | None) -> str:
    return f"<urn:record:{'none' if record is None else record}>"


def _number(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:record:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    """A record as its own gzip member; headers without a value are left out."""
    lines = ["WARC/1.1", *[f"{name}: {value}" for name, value in headers.items() if value is not None], f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def response(record: int | None, uri: str | None, payload: bytes, date: str) -> bytes:
    """A response record around a payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record({"WARC-Type": "response", "WARC-Record-ID": _name(record), "WARC-Date": date,
                    "WARC-Target-URI": None if uri is None else quote(uri, safe=_IN_URI),
                    "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                    "Content-Type": "application/http;msgtype=response"}, http + payload)


def _write(folder: str, records: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    """Write records to new archives and name these."""
    system, path = file_system(folder)
    system.create_dir(path)
    names, out = [], None
    for record in records:
        if out is None:
            names.append(f"{uuid.uuid4().hex}.warc.gz")
            out = system.open_output_stream(f"{path}/{names[-1]}", compression=None)
        out.write(record)
        if out.tell() >= ARCHIVE_BYTES:
            out.close()
            out = None
    if out is not None:
        out.close()
    yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}" for name in names], pa.string())], names=["archive"])


def read_records(archive: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record, one record in memory at a time."""
    system, path = file_system(archive)
    with system.open_input_stream(path, compression=None) as source, io.BufferedReader(gzip.GzipFile(fileobj=source), 1 << 20) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers = {}
            while line := stream.readline().strip():
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            yield headers, stream.read(int(headers["content-length"]))


def write_archives(pages: DataFrame, key: str = "page_id", uri: str = "url", payload: str = "html") -> DataFrame:
    """Write a response record for every row; returns the archives' addresses, ``archive``.

    A null payload is empty. Repeated rows give repeated records.
    """
    folder, date = new_folder(pages.sparkSession, "archives"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _write(folder, (response(record.as_py(), address.as_py(), (text.as_py() or "").encode(), date)
                                   for batch in batches for record, address, text in zip(*batch.columns)))

    rows = pages.select(F.col(key).cast("long"), F.col(uri).cast("string"), F.col(payload).cast("string"))
    return rows.mapInArrow(run, "archive string").checkpoint()


def read_headers(archives: DataFrame) -> DataFrame:
    """A row for every response and revisit record: where it is, what it holds and what it refers to.

    A revisit record has the digest and the length of the payload that it stands for.
    """
    def described(archive: str) -> Iterator[tuple]:
        for number, (headers, block) in enumerate(read_records(archive)):
            if headers["warc-type"] in ("response", "revisit"):
                size = re.search(rb"\ncontent-length: *(\d+)", block.partition(b"\r\n\r\n")[0], re.I)
                yield (archive, number, headers["warc-type"], _number(headers["warc-record-id"]), headers.get("warc-target-uri"),
                       headers["warc-payload-digest"].removeprefix("sha1:"), int(size[1]) if size else None, _number(headers.get("warc-refers-to")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        for archive in (name for batch in batches for name in batch.column(0).to_pylist()):
            found = described(archive)
            while rows := [row for _, row in zip(range(10_000), found)]:
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), types)],
                                                 names=[field.split()[0] for field in HEADERS.split(", ")])

    return archives.select("archive").mapInArrow(run, HEADERS)


def _with_originals(headers: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``original``, the record among those of equal payload that keeps it; null if there is no other.

    A payload that more than a thousandth of all records share is looked up in
    every task: there are fewer than a thousand of these. The others are few
    enough each to be sent to a task by digest.
    """
    mates = (headers.where((F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes)).groupBy("payload_digest")
             .agg(F.max(F.struct("id", "archive", "number", "uri")).alias("original"), F.count("*").alias("copies"))
             .where("copies > 1").checkpoint())
    common = F.col("copies") * 1000 > headers.count()
    often, seldom = F.broadcast(mates.where(common)), mates.where(~common)
    return (headers.join(often, "payload_digest")
            .unionByName(headers.join(often, "payload_digest", "left_anti").join(seldom, "payload_digest", "left")).drop("copies"))


def deduplicate(archives: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write archives anew, with revisit records for repeated payloads; returns their addresses.

    Of responses with equal payloads of at least ``least_bytes`` that with the
    largest id keeps its payload. Other records are copied as they are.
    """
    folder, date = new_folder(archives.sparkSession, "archives"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    found = _with_originals(read_headers(archives).checkpoint(), least_bytes)
    itself = (F.col("original.archive") == F.col("archive")) & (F.col("original.number") == F.col("number"))
    revisit = (F.col("type") == "response") & F.col("original").isNotNull() & ~itself
    plan = found.select("archive", "number", revisit.alias("revisit"), F.when(revisit, F.col("original.id")).alias("refers_to"),
                        F.when(revisit, F.col("original.uri")).alias("refers_to_uri"))

    def run(plan: pa.Table) -> pa.Table:
        again = plan.filter(plan["revisit"])
        refers = dict(zip(again["number"].to_pylist(), zip(again["refers_to"].to_pylist(), again["refers_to_uri"].to_pylist())))

        def records() -> Iterator[bytes]:
            for number, (old, block) in enumerate(read_records(plan["archive"][0].as_py())):
                headers = {name: value for name, value in old.items() if name != "content-length"}
                if number in refers:
                    record, uri = refers[number]
                    headers |= {"warc-type": "revisit", "warc-profile": SAME_PAYLOAD, "warc-refers-to": _name(record),
                                "warc-refers-to-target-uri": uri, "warc-refers-to-date": old["warc-date"], "warc-date": date}
                    block = block.partition(b"\r\n\r\n")[0] + b"\r\n\r\n"
                yield _record(headers, block)

        return pa.Table.from_batches(_write(folder, records()))

    return plan.groupBy("archive").applyInArrow(run, "archive string").checkpoint()
