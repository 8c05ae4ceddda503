"""WARC archives with a two-level capture index: index blocks, and a directory of the blocks.

Captures are sorted by their URL with the host reversed.  Every task writes one
archive of gzip members, one file of compressed index blocks, and one directory
row per block.  A lookup searches the directory, then one block, then reads the
capture's own bytes.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklex.llm.storage import stored
from ranklex.sources.workspace import work_dir

CAPTURES_PER_BLOCK = 200
LEAST_REVISIT_BYTES = 100
DIRECTORY = "first_key string, last_key string, archive string, index_file string, offset long, length long"
RECORD = "url string, payload binary, payload_bytes long, payload_digest string, record_type string"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top domain down, then port, path and query; '' for null."""
    address = re.sub(r"^[a-z][a-z0-9+.-]*://", "", (url or "").strip(), flags=re.IGNORECASE)
    host, rest = re.match(r"([^/?#]*)(.*)", address, re.DOTALL).groups()
    name, _, port = host.rpartition("@")[2].lower().partition(":")
    return ",".join(reversed(name.split("."))) + (f":{port}" if port else "") + ")" + rest if url else ""


def make_record(url: str | None, payload: bytes | None, size: int, record_id: str, first_id: str | None, digest: str, date: str) -> bytes:
    """One WARC record; with ``first_id``, a revisit of that capture, which leaves the payload of ``size`` bytes out."""
    body = HTTP + b"Content-Length: %d\r\n\r\n" % size + (payload or b"")
    headers = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": f"<urn:capture:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if first_id is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if first_id is None else f"<urn:capture:{first_id}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def read_record(data: bytes) -> dict:
    """The fields of one WARC record; ``payload_bytes`` is the full payload's length, also for a revisit.

    Length and digest of a response are those of the payload read; a payload that
    differs from what its headers say raises an error.  A revisit has only its headers.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(headers["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if headers["WARC-Type"] == "response":
        read = len(payload), hashlib.sha256(payload).hexdigest()
        if read != (size, digest):
            raise ValueError(f"damaged payload in record {headers['WARC-Record-ID']}: {read} read, {(size, digest)} in its headers")
    name = lambda field: headers[field].removeprefix("<urn:capture:").removesuffix(">") if field in headers else None
    return {
        "id": name("WARC-Record-ID"),
        "url": headers.get("WARC-Target-URI"),
        "payload": payload if headers["WARC-Type"] == "response" else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": headers["WARC-Type"],
        "refers_to": name("WARC-Refers-To"),
    }


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if re.match(r"\w+:/", uri) else f"file://{uri}")


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _opened(folder)
        name, waiting, blocks, offset, index_offset = uuid.uuid4().hex, [], [], 0, 0
        archive, index_file = f"{name}.warc.gz", f"{name}.index.gz"
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        row = next(rows, None)
        if row is None:
            return
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{archive}", compression=None) as records, store.open_output_stream(f"{path}/{index_file}", compression=None) as index:
            while row is not None:
                member = gzip.compress(make_record(row["url"], row["payload"], row["size"], row["id"], row["first_id"], row["digest"], date), 6, mtime=0)
                records.write(member)
                waiting.append([row["key"], row["id"], offset, len(member)])
                offset += len(member)
                row = next(rows, None)
                if row is None or len(waiting) == CAPTURES_PER_BLOCK:
                    block = gzip.compress("\n".join(map(json.dumps, waiting)).encode(), 6, mtime=0)
                    index.write(block)
                    blocks.append([waiting[0][0], waiting[-1][0], archive, index_file, index_offset, len(block)])
                    index_offset += len(block)
                    waiting = []
        names = [field.split()[0] for field in DIRECTORY.split(", ")]
        yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*blocks)))))

    return write


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = "2025-01-01T00:00:00Z") -> tuple[str, DataFrame]:
    """Write every page as a WARC record; returns the archives' folder and the block directory.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest
    id is a response and the others are revisits that name it; shorter payloads
    are always responses.  Rows that share the smallest id are all responses.  A
    null html is an empty payload, and a null id or url is left out of the record.
    An empty table gives no archive.  A task that runs twice writes files of new
    names, and only the files of the attempt that counts are in the directory.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = F.octet_length("payload") >= LEAST_REVISIT_BYTES
    first = rows.where(large).groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    again = large & F.col("first").isNotNull() & ~F.col("page").eqNullSafe(F.col("first"))
    rows = rows.join(stored(first, "first-captures"), "digest", "left")
    key = F.udf(url_key, "string", useArrow=True)
    rows = rows.select(
        key("url").alias("key"), F.coalesce(F.col("page").cast("string"), F.lit("")).alias("id"), "url", "digest",
        F.when(again, F.col("first").cast("string")).alias("first_id"), F.when(~again, F.col("payload")).alias("payload"),
        F.octet_length("payload").cast("long").alias("size"),
    )
    folder = work_dir(pages.sparkSession, "archives")
    rows = rows.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return folder, stored(rows.mapInArrow(_write(folder, date), DIRECTORY), "capture-directory")


def _block(store: fs.FileSystem, folder: str, entry: dict) -> list[list]:
    """The (key, id, offset, length) rows of one index block, by a range read."""
    with store.open_input_file(f"{folder}/{entry['index_file']}") as index:
        return [json.loads(line) for line in gzip.decompress(index.read_at(entry["length"], entry["offset"])).decode().split("\n")]


def _read(folder: str):
    names = ["id", *[field.split()[0] for field in RECORD.split(", ")], "refers_to"]
    types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _opened(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with store.open_input_file(f"{path}/{entry['archive']}") as archive:
                for rows in _in_parts(_block(store, path, entry)):
                    records = [read_record(gzip.decompress(archive.read_at(length, offset))) for _, _, offset, length in rows]
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in records], t) for n, t in zip(names, types)], names)

    return read


def _in_parts(rows: list[list], limit: int = 4 << 20) -> Iterator[list[list]]:
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += row[3]
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part


def read_archives(folder: str, directory: DataFrame) -> DataFrame:
    """Every record: id, url (percent-encoded), payload (null for a revisit), payload_bytes, payload_digest, record_type, refers_to."""
    blocks = directory.repartition(directory.count() // 4 + 1)
    return blocks.mapInArrow(_read(folder), f"id string, {RECORD}, refers_to string")


def find_captures(folder: str, directory: DataFrame, url: str) -> list[dict]:
    """All captures of one URL.  Only the index blocks and records that can hold it are read."""
    key = url_key(url)
    store, path = _opened(folder)
    found = []
    for entry in directory.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).toLocalIterator():
        rows = _block(store, path, entry.asDict())
        keys = [row[0] for row in rows]
        with store.open_input_file(f"{path}/{entry['archive']}") as archive:
            for _, _, offset, length in rows[bisect.bisect_left(keys, key) : bisect.bisect_right(keys, key)]:
                found.append(read_record(gzip.decompress(archive.read_at(length, offset))))
    return found
