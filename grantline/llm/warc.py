"""Read and write WARC 1.1 files in which each record is a separate gzip member (ISO 28500).

Tasks stream whole files, so they hold only one record in memory at a time, or only its headers if the content is
not requested. Files are accessed through Arrow's file systems.
"""

import hashlib
import io
import itertools
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantline.sources.folders import Folder, ScratchSpace

WARC_SUFFIX = ".warc.gz"
FILE_BYTES = 2**30

_PAGE_COLUMNS = ("page_id", "url", "html")
_HEADER_BYTES = 256
_EXTENT_SCHEMA = "file string, offset long, length long, sha256 binary, record_id string, record_type string, url string"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**13
_BATCH_BYTES = 2**23


@dataclass(frozen=True)
class Extent:
    """A byte range of a compressed file: either one record or a corrupt region, which has no headers."""

    offset: int
    length: int
    sha256: bytes
    headers: dict[str, str]
    content: bytes | None


def serialise_record(headers: dict[str, str], content: bytes) -> bytes:
    """Serialise one record as a gzip member, adding ``Content-Length`` and the content digest to its headers."""
    digest = f"sha256:{hashlib.sha256(content).hexdigest()}"
    fields = headers | {
        "WARC-Block-Digest": digest,
        "Content-Length": str(len(content)),
    }
    header_bytes = "\r\n".join(
        ["WARC/1.1", *[f"{name}: {value}" for name, value in fields.items()]]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + content + _BLANK_LINE, level=1, wbits=_GZIP_WBITS
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    file_bytes: int = FILE_BYTES,
) -> str:
    """Publish ``pages`` (``page_id``, ``url``, ``html``) as a new version in ``output_dir`` and return its path.

    Every row, including duplicates, becomes a ``resource`` record with a unique id. Null HTML is written as empty
    content, and a null URL as ``about:blank``. Each file holds about ``file_bytes`` before compression. The output
    is deterministic, so task retries are idempotent.
    """
    folder = Folder(pages.sparkSession, output_dir)
    with ScratchSpace() as scratch, folder.new_version() as staging:
        staging.create()
        path = staging.absolute_path()
        date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        partitioned_pages = (
            _assign_pages_to_files(pages, file_bytes, scratch)
            .repartition("file")
            .sortWithinPartitions("file", *_PAGE_COLUMNS)
        )
        scratch.store(
            partitioned_pages.mapInArrow(
                lambda batches: _write_files(batches, path, date), "file string"
            )
        )
    return folder.current_version().path


def _assign_pages_to_files(
    pages: DataFrame, file_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the pages with their ``file`` number and ``n_copies``, the number of copies to write to that file.

    Duplicate rows whose combined size exceeds ``file_bytes`` are counted and distributed round-robin across files.
    """
    pages = pages.select(
        "page_id",
        "url",
        F.col("html").cast("binary"),
        F.xxhash64(*_PAGE_COLUMNS).alias("hash"),
    )
    n_bytes = F.sum(F.coalesce(F.length("html"), F.lit(0)) + _HEADER_BYTES).alias(
        "n_bytes"
    )
    sizes = scratch.store(pages.groupBy("hash").agg(n_bytes))
    n_files = math.ceil((sizes.agg(F.sum("n_bytes")).first()[0] or 1) / file_bytes)
    counted_pages = pages.withColumn("count", F.lit(1))
    # Safe to broadcast: there are fewer skewed hashes than output files.
    skewed_hashes = F.broadcast(sizes.where(F.col("n_bytes") > file_bytes))
    if not skewed_hashes.isEmpty():
        skewed_pages = (
            pages.join(skewed_hashes, "hash", "left_semi")
            .groupBy(*pages.columns)
            .count()
        )
        counted_pages = counted_pages.join(
            skewed_hashes, "hash", "left_anti"
        ).unionByName(skewed_pages)
    return counted_pages.selectExpr(
        "*", f"explode(sequence(0, least(count, {n_files}) - 1)) AS turn"
    ).selectExpr(
        *_PAGE_COLUMNS,
        f"pmod(hash % {n_files} + turn, {n_files}) AS file",
        f"(count - turn - 1) div {n_files} + 1 AS n_copies",
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], output_dir: str, date: str
) -> Iterator[pa.RecordBatch]:
    fs, output_dir = resolve_file_system(output_dir)
    pages = (page for batch in batches for page in batch.to_pylist())
    for file_number, file_pages in itertools.groupby(pages, lambda page: page["file"]):
        file_name = f"pages-{file_number:06d}{WARC_SUFFIX}"
        temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as output:
            for record_index, page in enumerate(
                page for page in file_pages for _ in range(page["n_copies"])
            ):
                url = quote(page["url"] or "about:blank", safe="!#$%&'()*+,/:;=?@[]")
                headers = {
                    "WARC-Type": "resource",
                    "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {file_number} {record_index}').urn}>",
                    "WARC-Date": date,
                    "WARC-Target-URI": url,
                    "Content-Type": "text/html; charset=utf-8",
                }
                output.write(serialise_record(headers, page["html"] or b""))
        fs.move(temp_path, f"{output_dir}/{file_name}")
        yield pa.record_batch({"file": [file_name]})


def list_warc_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List WARC files recursively, with their full ``path`` and their path relative to ``archive_dir`` as ``file``."""
    files_df = spark.read.load(
        archive_dir,
        "binaryFile",
        pathGlobFilter=f"*{WARC_SUFFIX}",
        recursiveFileLookup=True,
    )
    relative_path = F.substr(
        "path", F.lit(len(Folder(spark, archive_dir).absolute_path()) + 2)
    )
    return files_df.select("path", relative_path.alias("file"))


def read_warc(
    spark: SparkSession, archive_dir: str, with_content: bool = True
) -> DataFrame:
    """Read the WARC files in a directory, returning one row per record and one per corrupt region.

    The ``offset`` and ``length`` ranges cover every byte of each ``file``, and ``sha256`` is the digest of the
    compressed bytes. ``record_id``, ``record_type``, ``url`` and the binary ``content`` are null for corrupt regions.
    """
    schema = StructType.fromDDL(_EXTENT_SCHEMA + ", content binary" * with_content)
    arrow_schema = to_arrow_schema(schema)

    def iter_file_rows(path: str, file_name: str) -> Iterator[dict]:
        fs, path = resolve_file_system(path)
        with io.BufferedReader(fs.open_input_file(path), 2**20) as stream:
            for extent in iter_extents(stream, with_content):
                get_header = extent.headers.get
                record_fields = {
                    "record_id": get_header("warc-record-id"),
                    "record_type": get_header("warc-type"),
                }
                yield vars(extent) | record_fields | {
                    "url": get_header("warc-target-uri"),
                    "file": file_name,
                }

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_info in (
            file_info for batch in batches for file_info in batch.to_pylist()
        ):
            rows, n_bytes = [], 0
            for row in iter_file_rows(file_info["path"], file_info["file"]):
                rows.append(row)
                n_bytes += len(row["content"] or b"") + 1_024
                if n_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return list_warc_files(spark, archive_dir).mapInArrow(read_files, schema)


def resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    )


def iter_extents(stream: BinaryIO, with_content: bool = True) -> Iterator[Extent]:
    """Split a file into records. After a corrupt region, resume at the next gzip member that is a valid record."""
    offset, size = 0, stream.seek(0, io.SEEK_END)
    while offset < size:
        extent = _read_record_at(stream, offset, with_content)
        if not extent:
            end = next(
                (
                    start
                    for start in _iter_member_offsets(stream, offset + 1)
                    if _read_record_at(stream, start)
                ),
                size,
            )
            digest = hashlib.sha256()
            for position in range(stream.seek(offset), end, _READ_BYTES):
                digest.update(stream.read(min(_READ_BYTES, end - position)))
            extent = Extent(offset, end - offset, digest.digest(), {}, None)
        yield extent
        offset += extent.length


def _iter_member_offsets(stream: BinaryIO, offset: int) -> Iterator[int]:
    while stream.seek(offset) >= 0 and len(chunk := stream.read(_READ_BYTES)) >= len(
        _GZIP_MAGIC
    ):
        magic_index = chunk.find(_GZIP_MAGIC)
        if magic_index >= 0:
            yield offset + magic_index
        offset += 1 + (
            magic_index if magic_index >= 0 else len(chunk) - len(_GZIP_MAGIC)
        )


def _read_record_at(
    stream: BinaryIO, offset: int, with_content: bool = False
) -> Extent | None:
    """Read the record at ``offset``, or return None if its gzip checksum, framing or declared length is invalid."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    digest = hashlib.sha256()
    decompressed = bytearray()
    length = 0
    n_dropped = 0
    stream.seek(offset)
    while not decompressor.eof:
        if not (compressed := stream.read(_READ_BYTES)):
            return None
        try:
            decompressed += decompressor.decompress(compressed)
        except zlib.error:
            return None
        n_consumed = len(compressed) - len(decompressor.unused_data)
        digest.update(compressed[:n_consumed])
        length += n_consumed
        if not with_content and (header_end := decompressed.find(_BLANK_LINE)) >= 0:
            n_buffered = len(decompressed)
            del decompressed[header_end + len(_BLANK_LINE) : -len(_BLANK_LINE)]
            n_dropped += n_buffered - len(decompressed)

    header_bytes, _, body = bytes(decompressed).partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content = body[: -len(_BLANK_LINE)]
    is_complete = body.endswith(_BLANK_LINE) and headers.get("content-length") == str(
        len(content) + n_dropped
    )
    if not (version.startswith("WARC/") and is_complete):
        return None
    return Extent(
        offset, length, digest.digest(), headers, content if with_content else None
    )
