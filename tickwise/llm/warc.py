"""Web archives: WARC files with a two-level capture index, and reading pages back through it."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import checkpointed, scratch_path

#: Captures in a compressed index block; the directory has one entry for each block.
BLOCK_CAPTURES = 3_000
#: Most shards of an index, whose first keys are broadcast.
SHARDS = 1_000
#: Captures in a shard before another one is opened.
SHARD_CAPTURES = 1_000_000
FILE_SYSTEMS = {"s3a": "s3", "s3n": "s3"}
CAPTURE = "page_id long, url_key string, file string, offset long, length long"


@lru_cache(maxsize=8)
def _store(root: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a folder that Spark names, and the folder's path in it."""
    scheme, _, path = root.partition(":")
    if not path:
        scheme, path = "file", root
    return fs.FileSystem.from_uri(f"{FILE_SYSTEMS.get(scheme, scheme)}://{path.removeprefix('//')}")


def _read(root: str, file: str, offset: int, length: int) -> bytes:
    store, path = _store(root)
    with store.open_input_file(f"{path}/{file}") as f:
        return f.read_at(length, offset)


@lru_cache(maxsize=16)
def _directory(root: str, shard: str) -> tuple[list, list[str], list[str]]:
    """A shard's blocks, and their first and last keys."""
    store, path = _store(root)
    with store.open_input_file(f"{path}/{shard}.dir") as f:
        blocks = json.loads(f.read())
    return blocks, [b[0] for b in blocks], [b[1] for b in blocks]


def url_key(url: Column) -> Column:
    """Sort key of a URL: host parts in reverse, then the path, without scheme, port and fragment.

    ``http://www.a.example/x?q#f`` gives ``example,a,www)/x?q``; a URL that isn't one stays as it
    is, null gives ``-``.
    """
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]*([^#]*)", 1)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))
    return F.coalesce(F.when(host != "", key), url, F.lit("-"))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with a response, or a revisit that leaves the payload to another record."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
        *(["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> dict:
    """Fields of a record as it stands in the archive; payload fields come from the payload itself."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def number(name: str) -> int | None:
        return int(fields[name][len("<urn:page:"):-1]) if name in fields else None

    found = {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": None}
    if found["record_type"] == "revisit":
        size = next(int(x[16:]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
        return found | {"payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")}
    return found | {"payload_bytes": len(payload), "payload_digest": payload_digest(payload), "payload": payload}


def write_archives(pages: DataFrame, root: str, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write every page as a record to WARC files below ``root`` and return where each one lies.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the smallest
    page_id is stored in full and the others as revisits of it. A task writes files under new
    names, and only files of tasks that succeeded are named in the result, so lost executors
    leave at most unused files behind.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), url_key(F.col("url")).alias("url_key"), payload.alias("payload"))
    same = rows.where(F.length("payload") >= min_revisit_bytes).select("page_id", F.sha1("payload").alias("digest"))
    copied = same.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = same.join(copied, "digest").where("page_id != first").select("page_id", F.col("first").alias("refers_to")).distinct()
    rows = rows.join(revisits, "page_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(root)
        file, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for b in batches:
                places = []
                for page_id, url, data, refers_to in zip(*(b.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))):
                    record = warc_record(page_id, url, date, data, payload_digest(data), refers_to)
                    out = out or store.open_output_stream(f"{path}/{file}", compression=None)
                    out.write(record)
                    places.append((at, len(record)))
                    at += len(record)
                offsets, lengths = zip(*places) if places else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [b.column("page_id"), b.column("url_key"), pa.array([file] * b.num_rows, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    ["page_id", "url_key", "file", "offset", "length"],
                )
        finally:
            if out:
                out.close()

    _make(root)
    return checkpointed(rows.mapInArrow(run, CAPTURE))


def _make(root: str) -> None:
    store, path = _store(root)
    store.create_dir(path, recursive=True)


def write_index(captures: DataFrame, root: str) -> DataFrame:
    """Write the captures, sorted by URL key, as shards of compressed blocks with sparse directories.

    A shard ``x.cdx.gz`` is a row of gzip members of BLOCK_CAPTURES lines; ``x.dir`` holds each
    block's first and last key, offset and length. Returns a row per shard: ``shard``, ``first_key``
    and ``last_key``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(root)
        shard, blocks, lines, at = uuid.uuid4().hex, [], [], 0
        with store.open_output_stream(f"{path}/{shard}.cdx.gz", compression=None) as out:
            def close_block() -> None:
                nonlocal at
                block = gzip.compress("\n".join(json.dumps(x) for x in lines).encode(), 6, mtime=0)
                out.write(block)
                blocks.append((lines[0][0], lines[-1][0], at, len(block)))
                at += len(block)
                lines.clear()

            for b in batches:
                for row in zip(*(b.column(c).to_pylist() for c in ("url_key", "page_id", "file", "offset", "length"))):
                    lines.append(row)
                    if len(lines) == BLOCK_CAPTURES:
                        close_block()
            if lines:
                close_block()
        with store.open_output_stream(f"{path}/{shard}.dir", compression=None) as out:
            out.write(json.dumps(blocks).encode())
        if blocks:
            yield pa.RecordBatch.from_pydict({"shard": [shard], "first_key": [blocks[0][0]], "last_key": [blocks[-1][1]]})

    shards = min(SHARDS, max(1, -(-captures.count() // SHARD_CAPTURES)))
    ordered = captures.repartitionByRange(shards, "url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return checkpointed(ordered.mapInArrow(run, "shard string, first_key string, last_key string"))


def look_up(urls: DataFrame, shards: DataFrame, root: str) -> DataFrame:
    """Find all captures of each distinct ``url_key`` in ``urls``.

    A key is searched among the shards' first keys, then in the sparse directories of those that
    may hold it; only the blocks found are read. A key with very many captures lies in many
    blocks, which different tasks read. Returns the captures, as ``write_archives`` does.
    """
    limits = sorted((r["first_key"], r["last_key"], r["shard"]) for r in shards.collect())
    firsts, lasts = [x[0] for x in limits], [x[1] for x in limits]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for key in b.column(0).to_pylist():
                for _, _, shard in limits[bisect_left(lasts, key):bisect_right(firsts, key)]:
                    blocks, first, last = _directory(root, shard)
                    found += [(shard, at, size, key) for _, _, at, size in blocks[bisect_left(last, key):bisect_right(first, key)]]
            yield pa.RecordBatch.from_pylist([dict(zip(("shard", "at", "size", "url_key"), x)) for x in found], pa.schema([("shard", pa.string()), ("at", pa.int64()), ("size", pa.int64()), ("url_key", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for shard, at, size, keys in zip(*(b.column(c).to_pylist() for c in ("shard", "at", "size", "keys"))):
                wanted, lines = set(keys), gzip.decompress(_read(root, f"{shard}.cdx.gz", at, size)).decode().split("\n")
                rows = [r for r in map(json.loads, lines) if r[0] in wanted]
                key, page_id, file, offset, length = map(list, zip(*rows)) if rows else ([],) * 5
                yield pa.RecordBatch.from_arrays([pa.array(page_id, pa.int64()), pa.array(key, pa.string()), pa.array(file, pa.string()), pa.array(offset, pa.int64()), pa.array(length, pa.int64())], ["page_id", "url_key", "file", "offset", "length"])

    blocks = urls.select("url_key").distinct().mapInArrow(find, "shard string, at long, size long, url_key string")
    blocks = blocks.groupBy("shard", "at", "size").agg(F.collect_list("url_key").alias("keys"))  # BLOCK_CAPTURES keys at most
    return blocks.mapInArrow(read, CAPTURE)


def read_records(captures: DataFrame, root: str, payload: bool = False) -> DataFrame:
    """Read records by range and parse them: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and, if asked for, ``payload`` (null for revisits)."""
    types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    types |= {"payload": pa.binary()} if payload else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(root)
        name, f = None, None
        for b in batches:
            rows = []
            for file, offset, length in zip(*(b.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    name, f = file, store.open_input_file(f"{path}/{file}")
                rows.append({c: v for c, v in parse_record(f.read_at(length, offset)).items() if c in types})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(types.items())))

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * payload
    near = captures.withColumn("stretch", F.expr("offset div 16000000")).repartition("file", "stretch")
    return near.sortWithinPartitions("file", "offset").mapInArrow(run, schema)


def archive_round_trip(pages: DataFrame, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive all pages, index the archives, and read every page back through the index.

    ``pages``: ``page_id`` (an integer), ``url`` and ``html``. Returns what the archives hold for
    each page: ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``record_type``
    (response or revisit) and ``refers_to`` (the response's page_id of a revisit). A null html is
    an empty payload, a null url has the key ``-``. Repeated rows are stored and returned
    repeatedly. The files stay in the shared folder of ``spark.checkpoint.dir``.
    """
    root = scratch_path(pages.sparkSession, "warc")
    captures = write_archives(pages, root, date, min_revisit_bytes)
    shards = write_index(captures, root)
    return read_records(look_up(pages.select(url_key(F.col("url")).alias("url_key")), shards, root), root)
