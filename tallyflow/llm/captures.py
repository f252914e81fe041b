"""Web archives with an index: write pages as WARC records, and look captures up by URL.

Archives hold one gzip member per record, so a record can be read on its own.
Equal payloads are stored once; later ones are ``revisit`` records.  The index
has two levels, so that it can be larger than any memory:

- Lines of (reversed-host URL key, capture id, archive, offset, length), sorted
  over all files and compressed in blocks of a few thousand lines.
- A sparse directory at the end of each index file: the first key, offset and
  length of each block.

A lookup finds the index file among the files' first keys and the block in the
directory by binary search, then reads that block and the record's bytes only.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.components import stored
from tallyflow.llm.texts import Shared, read_table
from tallyflow.session import new_work_dir

#: Shorter payloads are always stored whole: a reference would save nothing.
MIN_REVISIT_BYTES = 100
LINES_PER_BLOCK = 3000


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that a site's captures sort together: ``com,example,www)/path?query``."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return (url or "").lower()
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.removeprefix("www.").split("."))) + (f":{port}" if port else "") + ")" + path.lower()


def _open_folder(folder: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder, written as ``/path``, ``file:/path`` or any full URI."""
    return FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", folder))


def record(page: dict, date: str) -> bytes:
    """One WARC record as a gzip member."""
    payload = page["payload"]
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] is not None else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page['page_id']))}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((page["url"] or "").split()),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "X-Capture-ID": json.dumps(page["page_id"]),
    }
    if page["refers_to"] is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page['refers_to']))}>"
        fields["X-Refers-To-Capture-ID"] = json.dumps(page["refers_to"])
        fields["X-Payload-Length"] = str(len(payload))
        payload = b""
    fields |= {"Content-Type": "text/html", "Content-Length": str(len(payload))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + payload + b"\r\n\r\n") + packer.flush()


def read_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the payload."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def _with_references(pages: DataFrame) -> DataFrame:
    """Adds payload, its digest, and for repeated payloads the smallest page id that has it."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    long = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
    first = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return rows.join(first, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))


_ENTRY = "key string, capture string, archive string, offset long, length long"


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to archives in ``folder``, one per task, and return their index entries.

    A repeated task writes a new file; only the files that entries name count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        files.create_dir(root, recursive=True)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            entries = []
            for page in batch.to_pylist():
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                member = record(page, date)
                out.write(member)
                entries.append({"key": url_key(page["url"]), "capture": json.dumps(page["page_id"]), "archive": name, "offset": offset, "length": len(member)})
                offset += len(member)
            if entries:
                yield pa.RecordBatch.from_pylist(entries)
        if out:
            out.close()

    return stored(_with_references(pages).mapInArrow(write, _ENTRY), "captures")


def write_index(entries: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK) -> list[tuple[str, str, str]]:
    """Write sorted index files. Returns each file's first key and capture, and its name, in order: one per partition."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        files.create_dir(root, recursive=True)
        name, out, directory, waiting = f"{uuid.uuid4().hex}.idx", None, [], []

        def flush() -> None:
            block = zlib.compress("\n".join(json.dumps(line) for line in waiting).encode())
            directory.append([*waiting[0][:2], out.tell(), len(block)])
            out.write(block)
            waiting.clear()

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                waiting.append(line)
                if len(waiting) == lines_per_block:
                    flush()
        if out:
            if waiting:
                flush()
            footer = zlib.compress(json.dumps(directory).encode())
            out.write(footer + len(footer).to_bytes(8, "little"))
            out.close()
            yield pa.RecordBatch.from_pylist([{"key": directory[0][0], "capture": directory[0][1], "name": name}])

    sorted_entries = entries.repartitionByRange("key", "capture").sortWithinPartitions("key", "capture")
    return sorted(tuple(r) for r in sorted_entries.mapInArrow(write, "key string, capture string, name string").collect())


class CaptureIndex:
    """Looks captures up in the index files and reads their records."""

    def __init__(self, archives: str, index: str, first_keys: list[tuple[str, str, str]]):
        self.archives, self.index = archives, index
        self.firsts = [(key, capture) for key, capture, _ in first_keys]
        self.names = [name for _, _, name in first_keys]
        self._block: tuple[object, list] = (None, [])
        self._directory: tuple[object, list] = (None, [])

    def _read(self, folder: str, name: str, offset: int, length: int) -> bytes:
        files, root = _open_folder(folder)
        with files.open_input_file(f"{root}/{name}") as source:
            return source.read_at(length, offset)

    def _blocks(self, name: str) -> list:
        if self._directory[0] != name:
            files, root = _open_folder(self.index)
            with files.open_input_file(f"{root}/{name}") as source:
                end = source.size() - 8
                size = int.from_bytes(source.read_at(8, end), "little")
                self._directory = name, json.loads(zlib.decompress(source.read_at(size, end - size)))
        return self._directory[1]

    def _lines(self, name: str, offset: int, length: int) -> list:
        if self._block[0] != (name, offset):
            text = zlib.decompress(self._read(self.index, name, offset, length)).decode()
            self._block = (name, offset), [json.loads(line) for line in text.split("\n")]
        return self._block[1]

    def find(self, key: str, capture: str = "") -> Iterator[list]:
        """Index lines of a URL key, all its captures or one. Captures that stand in several lines give them all."""
        low, high = (key, capture), (key, capture or "\U0010ffff")
        for number in range(max(bisect_left(self.firsts, low) - 1, 0), bisect_right(self.firsts, high)):
            blocks = self._blocks(self.names[number])
            starts = [(b[0], b[1]) for b in blocks]
            for _, _, offset, length in blocks[max(bisect_left(starts, low) - 1, 0) : bisect_right(starts, high)]:
                lines = self._lines(self.names[number], offset, length)
                at = bisect_left(lines, low, key=lambda line: (line[0], line[1]))
                while at < len(lines) and (lines[at][0], lines[at][1]) <= high:
                    yield lines[at]
                    at += 1

    def read(self, line: list) -> tuple[dict[str, str], bytes]:
        return read_record(self._read(self.archives, *line[2:]))


def look_up(captures: DataFrame, index: CaptureIndex) -> DataFrame:
    """Read the records of ``key``, ``capture`` rows through the index, checking stored payloads against their digests.

    Rows are sorted first, so each task reads neighbouring blocks once.
    """
    shared = Shared(captures.sparkSession, index)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, capture in zip(*(c.to_pylist() for c in batch.columns)):
                for line in shared.value.find(key, capture):
                    fields, payload = shared.value.read(line)
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    revisit = fields["WARC-Type"] == "revisit"
                    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record in {line[2]} at {line[3]}")
                    size = int(fields["X-Payload-Length"]) if revisit else len(payload)
                    found.append((capture, size, digest, fields["WARC-Type"], fields.get("X-Refers-To-Capture-ID")))
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found), types)), names)

    names = ["capture", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    # Keys are small but each costs a read, so tasks are not merged by size.
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = captures.select("key", "capture").distinct().repartitionByRange(tasks, "key", "capture").sortWithinPartitions("key", "capture")
    return rows.mapInArrow(read, "capture string, payload_bytes long, payload_digest string, record_type string, refers_to string")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html``, index the archives, and read every capture back through the index.

    One row per page row.  A null html is an empty payload, a null URL an empty key.
    """
    folder = new_work_dir(pages.sparkSession, "warc")
    entries = write_archives(pages, f"{folder}/archives")
    index = CaptureIndex(f"{folder}/archives", f"{folder}/index", write_index(entries, f"{folder}/index"))
    kind = pages.schema["page_id"].dataType.simpleString()
    read = look_up(entries, index)
    return read.select(
        F.from_json(F.concat(F.lit('{"v":'), "capture", F.lit("}")), f"v {kind}")["v"].alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.from_json(F.concat(F.lit('{"v":'), "refers_to", F.lit("}")), f"v {kind}")["v"].alias("refers_to"),
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives hold of every page."""
    return archive_pages(read_table(spark, tables_dir, "pages"))
