"""Write web pages as WARC archives, the same bytes on every run, and read archives back.

Pages are sorted by id into ranges of about equal size, a task each. A task
writes one compressed member per record and starts a new file when one is
full. Files get their final name only when they are complete, and only files
that the manifest lists belong to the archive, so lost and repeated tasks leave
no trace in it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab.llm.tables import Workspace, text_or_empty

#: Compressed size at which a file is full.
FILE_BYTES = 1 << 30
#: Payload bytes of one task: a 200th of all, within these bounds.
TASK_BYTES = (4 << 20, 1 << 30)
#: Equal payloads of at least this size are stored once.
REVISIT_BYTES = 1000
#: What a record has besides its payload, about.
HEADER_BYTES = 600
#: The date in all headers, unless another is given. It isn't the clock's, so that reruns write equal files.
DATE = "1970-01-01T00:00:00Z"

NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard namespace for names that are URLs
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
READ_AT_ONCE = 16 << 20


def range_starts(sizes: DataFrame, most: int) -> list[int]:
    """First keys of consecutive key ranges, without the first range; each has at most ``most`` bytes if it has several keys.

    ``sizes`` has ``key`` and ``bytes``. Bytes are summed by the keys' leading
    bits, and only heavy prefixes are split further, so a few passes over two
    narrow columns find the same ranges on every run, without sampling.
    """
    low, high = sizes.agg(F.min("key"), F.max("key")).first()
    if low is None:
        return []
    shift = max(0, (high - low).bit_length() - 12)
    found, rows = {}, sizes
    while True:
        prefix = F.shiftright("key", shift)
        heavy = []
        for p, n in rows.groupBy(prefix.alias("p")).agg(F.sum("bytes")).collect():
            if n > most and shift:
                heavy.append((p,))
            else:
                found[p << shift] = n
        if not heavy:
            break
        # At most one row for each ``most`` bytes of input.
        rows = rows.join(F.broadcast(sizes.sparkSession.createDataFrame(heavy, "p long")), prefix == F.col("p"), "left_semi")
        shift = max(0, shift - 4)
    starts, held = [], 0
    for start in sorted(found):
        if held and held + found[start] > most:
            starts.append(start)
            held = 0
        held += found[start]
    return starts


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(*parts) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, '/'.join(map(str, parts)))}>"


def _member(fields: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that readers can start at it."""
    fields |= {"WARC-Block-Digest": _sha1(block), "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_record(key: int | None, url: str | None, payload: bytes, digest: bytes, repeat: int, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """A response, or a revisit that has only the headers and names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(key, digest.hex(), repeat),
        "WARC-Date": date,
        # Blanks and control characters would end the header or part it.
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": _sha1(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": key,
    }
    if revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _name(refers_to, digest.hex(), 0),
            "Refers-To-Page-ID": refers_to,
        }
    return _member(fields, http if revisit else http + payload)


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The folder's file system, which tasks reach without Spark."""
    uri = re.sub("^file:/+", "file:///", re.sub("^s3[an]:", "s3:", folder))
    return fs.FileSystem.from_uri(uri)


class ArchiveFile:
    """A file under a temporary name until it is complete."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str, date: str):
        self.store, self.name, self.path = store, name, f"{folder}/{name}"
        self.hidden = f"{folder}/.{name}.{uuid.uuid4().hex}"
        self.out = store.open_output_stream(self.hidden, compression=None)
        self.hash, self.bytes, self.records = hashlib.sha256(), 0, 0
        info = b"format: WARC File Format 1.1\r\nconformsTo: http://iipc.github.io/warc-specifications/specifications/warc-format/warc-1.1/\r\n"
        self.add(_member({"WARC-Type": "warcinfo", "WARC-Record-ID": _name(name), "WARC-Date": date, "WARC-Filename": name,
                          "Content-Type": "application/warc-fields"}, info))

    def add(self, member: bytes) -> None:
        self.out.write(member)
        self.hash.update(member)
        self.bytes += len(member)
        self.records += 1

    def publish(self) -> tuple[str, int, int, str]:
        """Give the file its name. If another run of the task was faster, its equal file stays."""
        self.out.close()
        if self.store.get_file_info(self.path).type == fs.FileType.NotFound:
            self.store.move(self.hidden, self.path)
        else:
            self.store.delete_file(self.hidden)
        return self.name, self.records - 1, self.bytes, self.hash.hexdigest()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", date: str = DATE,
                   file_bytes: int = FILE_BYTES, task_bytes: int | None = None) -> None:
    """Write a record per page in order of ``key`` to ``folder``, which must be new, and list the files in its manifest.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    largest key holds the payload and the others refer to it. Null texts are
    empty payloads, null URLs ``about:blank``. Pages without key come last and
    refer to one with a key if there is any. Of repeated rows the first is
    written as any page, the others refer to it if they are long enough. The
    folder must be on storage that the tasks reach by its address. An empty
    table gives an empty manifest.
    """
    spark, work = pages.sparkSession, Workspace(pages.sparkSession, "archives")
    payload = text_or_empty(html)
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    sizes = work.keep(rows.select("page_id", "digest", (F.octet_length("payload") + HEADER_BYTES).alias("bytes")))
    total, without_key = sizes.agg(*(F.coalesce(F.sum(n), F.lit(0)) for n in ("bytes", F.when(F.col("page_id").isNull(), F.col("bytes"))))).first()
    if task_bytes is None:
        task_bytes = min(max(total // 200, TASK_BYTES[0]), TASK_BYTES[1])
    starts = np.array(range_starts(sizes.filter("page_id is not null").select(F.col("page_id").alias("key"), "bytes"), task_bytes), np.int64)
    ranges, more = len(starts) + 1, without_key // task_bytes + 1

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, keys.to_numpy(), "right").astype(np.int32))

    # Pages without key are spread by payload, behind the others.
    task = F.when(F.col("page_id").isNull(), ranges + F.pmod(F.xxhash64("digest"), F.lit(more))).otherwise(range_of(F.coalesce("page_id", F.lit(0))))
    groups = sizes.filter(F.col("bytes") >= REVISIT_BYTES + HEADER_BYTES).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    # What a page refers to travels as a small row ahead of the page, so the payloads are shuffled only once.
    ahead = sizes.join(groups.filter("n > 1"), "digest").filter(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "refers_to")
    both = ahead.unionByName(rows.withColumns({"payload": F.col("payload").cast("binary"), "refers_to": F.lit(None).cast("long")}))
    order = [F.asc_nulls_last("page_id"), "digest", F.asc_nulls_first("payload"), "url"]
    dealt = both.withColumn("task", task.cast("int")).repartitionById(ranges + more, "task").sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _storage(folder)
        done, file, last, repeat, refers_to = [], None, None, 0, None
        for k, page_url, payload, digest, other, task in chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches):
            if (k, digest) != last:
                last, repeat, refers_to = (k, digest), -1, None
            if payload is None:
                refers_to = other
                continue
            repeat += 1
            revisit = refers_to is not None or (repeat > 0 and len(payload) >= REVISIT_BYTES)
            if file is None:
                store.create_dir(path, recursive=True)
                file = ArchiveFile(store, path, f"pages-{task:06d}-{len(done):04d}.warc.gz", date)
            file.add(page_record(k, page_url, payload, digest, repeat, refers_to if refers_to is not None else k, revisit, date))
            if file.bytes >= file_bytes:
                done.append(file.publish())
                file = None
        if file:
            done.append(file.publish())
        names = [column.split()[0] for column in MANIFEST.split(", ")]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], pa.schema(
            [("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))

    dealt.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def members(stream, size: int = 1 << 20) -> Iterator[bytes]:
    """The gzip members of a file, one after the other."""
    unpacker, parts = zlib.decompressobj(31), []
    while chunk := stream.read(size):
        while chunk:
            parts.append(unpacker.decompress(chunk))
            chunk = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("an archive ends within a record")


def parse_record(data: bytes) -> dict | None:
    """The columns of ``RECORDS``, or None for a record that isn't a page; raises an error if the content doesn't match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    if _sha1(block) != fields["WARC-Block-Digest"]:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None
    http, _, payload = block.partition(b"\r\n\r\n")
    whole = fields["WARC-Type"] == "response"
    number = {name: int(fields[name]) if name in fields else None for name in ("Page-ID", "Refers-To-Page-ID")}
    return {
        "page_id": number["Page-ID"], "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": number["Refers-To-Page-ID"],
        "payload_bytes": len(payload) if whole else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(), "payload": payload if whole else None,
    }


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The pages of all files in the manifest, see ``RECORDS``; revisits have no payload of their own."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(RECORDS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _storage(folder)
        for name in chain.from_iterable(b.column(0).to_pylist() for b in batches):
            rows, held = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for row in filter(None, map(parse_record, members(stream))):
                    if not with_payload:
                        row["payload"] = None
                    rows.append(row)
                    held += 500 + len(row["payload"] or b"")
                    if held >= READ_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORDS)


def archive_digests(pages: DataFrame) -> DataFrame:
    """Write the pages to archives below the session's checkpoint folder and return what reading these back gives, without payloads."""
    folder = f"{Workspace(pages.sparkSession, 'page_archives').folder}/warc"
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages and list their records as read back."""
    return archive_digests(spark.read.parquet(f"{folder}/pages.parquet"))
