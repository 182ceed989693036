"""Write, scan and validate WARC files with one gzip member per record.

Tasks access the files through pyarrow, so a folder can be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    substr,
    xxhash64,
)

from citeloom.llm.documents import n_parts
from citeloom.sources import files
from citeloom.sources.scratch import materialize

# The magic bytes of a gzip member, and the zlib wbits value that selects the gzip format.
_MEMBER_START = re.compile(b"\x1f\x8b\x08")
_GZIP = 31

# Files are read in chunks that overlap enough to detect a record starting at the very end of a chunk.
_CHUNK_BYTES = 4 << 20
_PROBE_BYTES = 2048

_MAX_HEADER_BYTES = 1 << 20


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve the Spark path ``folder`` to a fully qualified URI that tasks can open with pyarrow."""
    hadoop_fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return re.sub(
        "^s3[an]:", "s3:", hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def write_warc(
    pages: DataFrame, folder: str, date: str, file_bytes: int = 32 << 20, level: int = 1
) -> DataFrame:
    """Archive ``(page_id, url, html)`` rows in a new folder, and return the index ``(page_id, file, offset, length)``.

    Every row, including duplicates, becomes a resource record dated ``date``. Null HTML is written as empty,
    and a null URL as 'about:blank'. Files hold about ``file_bytes`` of pages, compressed at gzip
    ``level``. Each file is written atomically, and task retries are idempotent.
    """
    spark = pages.sparkSession
    if files.child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    hadoop_fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)
    uri = resolve_folder_uri(spark, folder)
    normalized = pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "ifnull(url, 'about:blank') AS url",
        "binary(ifnull(html, '')) AS html",
    )
    n_files = n_parts(
        normalized,
        normalized.agg(F.sum(F.length("html") + F.length("url"))).first()[0] or 0,
        file_bytes,
    )

    def write_file(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        arrow_fs, root = FileSystem.from_uri(uri)
        file_name = f"pages-{key[0].as_py():06}.warc.gz"
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        table = table.sort_by(
            [(column, "ascending") for column in ("page_id", "url", "html")]
        )
        offsets, lengths = [], []
        with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
            for url, html in zip(table["url"].to_pylist(), table["html"].to_pylist()):
                offsets.append(stream.tell())
                record = _build_resource_record(
                    f"{date}/{file_name}/{offsets[-1]}/{url}", url, date, html
                )
                lengths.append(stream.write(zlib.compress(record, level, _GZIP)))
        arrow_fs.move(temp_path, f"{root}/{file_name}")
        index = {
            "page_id": table["page_id"],
            "file": [file_name] * len(table),
            "offset": offsets,
            "length": lengths,
        }
        return pa.table(index)

    pages_by_file = normalized.withColumn(
        "number", pmod(xxhash64("page_id", "url"), lit(n_files))
    ).groupBy("number")
    schema = "page_id bigint, file string, offset bigint, length bigint"
    return materialize(
        pages_by_file.applyInArrow(lambda key, table: write_file(key, table), schema)
    )


def _block_digest(block: bytes) -> str:
    return f"sha256:{hashlib.sha256(block).hexdigest()}"


def _build_resource_record(record_key: str, url: str, date: str, block: bytes) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%:/?#[]@!$&'()*+,;="),
        "WARC-Block-Digest": _block_digest(block),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def hash_records(
    spark: SparkSession, folder: str, split_bytes: int = 64 << 20
) -> DataFrame:
    """Return ``(file, offset, length, digest)`` with the SHA-256 of the stored bytes of every record under ``folder``.

    Each record extends to the start of the next, so the scan needs no index, recovers after corruption,
    and can split one file across tasks. Every byte belongs to exactly one row: anything before the
    first record, including an empty file or a whole file in another format, is a row at offset 0.
    """
    uri, (hadoop_fs, hadoop_path) = resolve_folder_uri(
        spark, folder
    ), files.resolve_hadoop_path(spark, folder)
    listing = spark.read.format("binaryFile").load(
        str(folder), recursiveFileLookup=True
    )
    relative_path = substr(
        "path", lit(len(hadoop_fs.makeQualified(hadoop_path).toString()) + 2)
    ).alias("file")
    split_starts = sequence(
        lit(0), greatest(col("length") - 1, lit(0)), lit(split_bytes)
    )
    n_tasks = n_parts(
        listing, listing.agg(F.sum("length")).first()[0] or 0, split_bytes
    )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(uri)
        for split in (split for batch in batches for split in batch.to_pylist()):
            with arrow_fs.open_input_file(f"{root}/{split['file']}") as file:
                records = [
                    (split["file"], *row)
                    for row in _hash_split(file, split["start"], split_bytes)
                ]
            if records:
                yield pa.record_batch(
                    list(map(pa.array, zip(*records))),
                    ["file", "offset", "length", "digest"],
                )

    splits = listing.select(
        relative_path, explode(split_starts).alias("start")
    ).repartition(n_tasks)
    return splits.mapInArrow(
        scan_splits, "file string, offset bigint, length bigint, digest binary"
    )


def _is_record_start(data: bytes) -> bool:
    try:
        return zlib.decompressobj(_GZIP).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def _hash_split(
    file: pa.NativeFile, start: int, split_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, length and digest of each record that starts in a split; the last may end far beyond it."""
    end = start + split_bytes
    offset = 0
    hasher = hashlib.sha256() if start == 0 else None
    for chunk_start in range(start, file.size(), _CHUNK_BYTES):
        if hasher is None and chunk_start >= end:
            return
        data, hash_pos = file.read_at(_CHUNK_BYTES + _PROBE_BYTES, chunk_start), 0
        for pos in (match.start() for match in _MEMBER_START.finditer(data)):
            if (
                pos < _CHUNK_BYTES
                and chunk_start + pos > 0
                and _is_record_start(data[pos : pos + _PROBE_BYTES])
            ):
                if hasher:
                    hasher.update(data[hash_pos:pos])
                    yield offset, chunk_start + pos - offset, hasher.digest()
                if chunk_start + pos >= end:
                    return
                offset = chunk_start + pos
                hasher = hashlib.sha256()
                hash_pos = pos
        if hasher:
            hasher.update(data[hash_pos:_CHUNK_BYTES])
    if hasher:
        yield offset, file.size() - offset, hasher.digest()


class InspectionResult(NamedTuple):
    """A record's ``state``: 'intact', 'trailing_bytes' (valid, followed by extra bytes) or 'damaged', and its URL if valid."""

    state: str
    url: str | None


def inspect_record(file: pa.NativeFile, offset: int, length: int) -> InspectionResult:
    """Validate one stored record against its gzip CRC by decompressing it in chunks."""
    decompressor = zlib.decompressobj(_GZIP)
    head = b""
    end = offset + length
    try:
        while not decompressor.eof and (decompressor.unconsumed_tail or offset < end):
            data = decompressor.unconsumed_tail
            if not data:
                data, offset = (
                    file.read_at(min(_CHUNK_BYTES, end - offset), offset),
                    offset + _CHUNK_BYTES,
                )
            head += decompressor.decompress(data, _CHUNK_BYTES)[
                : _MAX_HEADER_BYTES - len(head)
            ]
    except zlib.error:
        return InspectionResult("damaged", None)
    if not (decompressor.eof and head.startswith(b"WARC/")):
        return InspectionResult("damaged", None)
    url_match = re.search(
        rb"(?im)^WARC-Target-URI: *(\S+)", head.partition(b"\r\n\r\n")[0]
    )
    state = "trailing_bytes" if decompressor.unused_data or offset < end else "intact"
    return InspectionResult(state, url_match and url_match[1].decode(errors="replace"))
