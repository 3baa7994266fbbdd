"""Write crawled pages to web archives packaged as ZIP files, and read them back by ranges.

A package stores `archive/data.warc.gz`, one gzip member per WARC record, and
`indexes/index.jsonl`, one line per record with its offset and length.  Both
are stored, not compressed again, so a reader finds them through the ZIP
directory and then reads single records without extracting anything.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerodrift.llm.common import stored
from aerodrift.session import scratch_folder

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Payloads below this size are stored each time.
LEAST_SHARED = 100
#: Records that one task reads back.
RECORDS_PER_TASK = 4_000
EMPTY_ZIP64 = 0xFFFFFFFF


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One gzipped WARC record: a response with its payload, or a revisit of page `first` without it."""
    revisit = first is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%:/?#[]@!$&'()*+,;=-._~"),
        "WARC-Payload-Digest": f"sha256:{digest}", "Page-ID": page_id,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Refers-To-Page-ID": first,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields of one gzipped record; a response's payload is checked against its digest."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b": ")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record of page {fields.get('Page-ID')} is damaged")
    number = lambda name: int(fields[name]) if name in fields else None
    return {"page_id": number("Page-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": kind,
            "refers_to": number("Refers-To-Page-ID"), "payload": payload if kind == "response" else None}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) to packages in folder, a shared path or URI; returns their paths.

    Of pages with equal payloads of at least LEAST_SHARED bytes, the one with
    the smallest page_id is stored and the others revisit it.  Every task writes
    one package under a new name, so a repeated task leaves no damaged file in
    the returned list.  Null html is an empty payload; other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    repeated = stored(hashed.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
                      .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    other = ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = hashed.join(repeated, "digest", "left").withColumn("first", F.when(other, F.col("first")))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path, index, at = f"{base}/{uuid.uuid4().hex}.wacz", [], 0
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                for batch in batches:
                    columns = (batch[c].astype(object).where(batch[c].notna(), None)
                               for c in ("page_id", "url", "html", "digest", "first"))
                    for page_id, url, text, digest, first in zip(*columns):
                        ids = [None if i is None else int(i) for i in (page_id, first)]
                        data = record(ids[0], url, text.encode(), digest, ids[1], date)
                        records.write(data)
                        index.append((at, len(data)))
                        at += len(data)
            with package.open(INDEX, "w", force_zip64=True) as lines:
                for offset, length in index:
                    lines.write(json.dumps({"offset": offset, "length": length}).encode() + b"\n")
        yield pd.DataFrame({"path": [path], "records": [len(index)]})

    return stored(rows.mapInPandas(write, "path string, records long").where("records > 0"))


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Name -> (offset, length) of a ZIP file's stored members, from its (ZIP64) central directory."""
    size = file.size()
    tail_at = max(0, size - 66_000)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, _, start = struct.unpack("<HII", tail[end + 10:end + 20])
    locator = tail.rfind(b"PK\x06\x07", 0, end)
    if locator >= 0 and (start == EMPTY_ZIP64 or count == 0xFFFF):
        file.seek(struct.unpack("<Q", tail[locator + 8:locator + 16])[0])
        count, _, start = struct.unpack("<QQQ", file.read(56)[32:56])
    file.seek(start)
    directory, at, members = file.read(tail_at + end - start), 0, {}
    for _ in range(count):
        method, packed, full, names, extras, remarks, offset = struct.unpack(
            "<H8xIIHHH8xI", directory[at + 10:at + 46])
        name = directory[at + 46:at + 46 + names].decode()
        extra, wide = directory[at + 46 + names:at + 46 + names + extras], b""
        while len(extra) >= 4:
            tag, length = struct.unpack("<HH", extra[:4])
            wide = extra[4:4 + length] if tag == 1 else wide
            extra = extra[4 + length:]
        # ZIP64 fields stand in this order, each only where the short one is full.
        values = []
        for value in (full, packed, offset):
            if value == EMPTY_ZIP64:
                value, wide = struct.unpack("<Q", wide[:8])[0], wide[8:]
            values.append(value)
        if method == 0:
            file.seek(values[2] + 26)
            local_names, local_extras = struct.unpack("<HH", file.read(4))
            members[name] = (values[2] + 30 + local_names + local_extras, values[0])
        at += 46 + names + extras + remarks
    return members


def read_archives(archives: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """The records of archives (path) below folder: page_id, payload_bytes, payload_digest, record_type, refers_to.

    payloads=True adds the responses' payloads.  Indexes are read first; their
    record ranges are then spread over all tasks.
    """
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch["path"]):
            with store.open_input_file(path) as file:
                members = stored_members(file)
                (records, _), (start, length) = members[RECORDS], members[INDEX]
                file.seek(start)
                found = pd.DataFrame(map(json.loads, file.read(length).splitlines()))
            yield found.assign(path=path, offset=found["offset"] + records)[["path", "offset", "length"]]

    fields = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * payloads

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, part in batch.groupby("path"):
                with store.open_input_file(path) as file:
                    rows = []
                    for offset, length in zip(part["offset"].tolist(), part["length"].tolist()):
                        file.seek(offset)
                        found = parse_record(file.read(length))
                        rows.append([found[f] for f in fields])
                yield pd.DataFrame(rows, columns=fields).astype({"page_id": "Int64", "refers_to": "Int64"})

    kinds = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    listed = stored(archives.select("path").repartition("path")
                    .mapInPandas(ranges, "path string, offset long, length long"))
    # Ranges are small and records are not, so the number of tasks follows the records.
    tasks = 1 + listed.count() // RECORDS_PER_TASK
    return (listed.repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset")
            .mapInPandas(read, kinds + ", payload binary" * payloads))


def round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to new packages in the shared scratch folder and read all records back."""
    folder = scratch_folder(pages.sparkSession)
    return read_archives(write_archives(pages, folder), folder)
