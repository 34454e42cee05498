"""Read and write WARC archives (ISO 28500) as a DataFrame of payload chunks.

Each record has one row per payload chunk, or a single row if its payload is empty:

=================  ====================================================================
``record_id``      The WARC-Record-ID
``chunk_number``   Zero-based chunk index
``headers``        The remaining WARC headers, excluding Content-Length
``http_head``      The HTTP status line and headers, or empty for non-HTTP records
``stored_bytes``   The length of the payload stored in the record
``data``           The bytes of this chunk
=================  ====================================================================

Reads and writes are both streamed. They buffer a few chunks at a time and verify digests
incrementally, so a record can be far larger than a row or a task's memory. Tasks open files with
PyArrow, which supports mounted file systems, HDFS and the common object stores.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gravida.llm.execution import salted_join, map_batches
from gravida.llm.expressions import indices, let
from gravida.session import shuffle_width
from gravida.sources.files import Folder
from gravida.sources.scratch import stored

CHUNK_BYTES = 2**16
BATCH_BYTES = 2**21
MAX_HEAD_BYTES = 2**20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_COLUMNS = [
    "record_id",
    "chunk_number",
    "headers",
    "http_head",
    "stored_bytes",
    "data",
]

_READ_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "stored_bytes": pa.int64(),
        "data": pa.binary(),
        "running_sha256": pa.string(),
        "is_last": pa.bool_(),
        "path": pa.string(),
    }
)

_HTTP_HEAD_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"
_NEWLINE_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})
_END_OF_RECORD = b"\r\n\r\n"


def build_page_records(
    pages: DataFrame,
    *,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Build one chunked WARC record per page (``page_id``, ``url``, ``html``).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record, and the others become revisit records that refer to it and have no
    payload. Null html becomes an empty payload, a null URL becomes ``about:blank``, and null ids
    sort last. Duplicate rows map to the same record.
    """
    page_id = F.col("page_id").cast("long")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = pages.select(
        page_id,
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    record_id = F.format_string(
        "<urn:page:%s:%016x>", page_id, F.xxhash64("url", "digest")
    )
    keyed_df = hashed_df.withColumn("record_id", record_id)
    stored_payload = F.when(F.col("origin").isNull(), F.col("payload")).otherwise(
        F.lit(b"")
    )
    records_df = keyed_df.join(
        _find_revisits(keyed_df, min_revisit_bytes), "record_id", "left"
    ).select(
        "record_id",
        _build_page_headers(captured_at or datetime.now(UTC)).alias("headers"),
        F.format_string(_HTTP_HEAD_TEMPLATE, F.length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.length(stored_payload).cast("long").alias("stored_bytes"),
        stored_payload.alias("kept"),
    )

    def split_into_chunks(data: Column) -> Column:
        chunk_numbers = indices(
            F.greatest(F.ceil(F.length(data) / chunk_bytes), F.lit(1)).cast("int")
        )
        return F.transform(
            chunk_numbers, lambda n: F.substring(data, n * chunk_bytes + 1, chunk_bytes)
        )

    chunk = F.posexplode(let(F.col("kept"), split_into_chunks)).alias(
        "chunk_number", "data"
    )
    return records_df.select("*", chunk).select(CHUNK_COLUMNS)


def page_id_from_record_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``build_page_records``."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def write_archives(
    chunks_df: DataFrame,
    folder: str,
    *,
    file_bytes: int = 10**9,
    compression_level: int = 1,
) -> DataFrame:
    """Write chunks as WARC files to a new folder, and return each file's ``path`` and ``records``.

    Each record is a separate gzip member, and files roll over once they exceed ``file_bytes``.
    Duplicate chunks are written once; a missing chunk or digest mismatch raises an error. Files are
    renamed into place only when complete, and a retried task writes the same names, so executor
    loss does not duplicate output.
    """
    output_folder = Folder(chunks_df.sparkSession, folder)
    if output_folder.names("*"):
        raise FileExistsError(f"{folder} is not empty")
    partitioned_df = chunks_df.select(CHUNK_COLUMNS).repartition("record_id")
    sorted_df = partitioned_df.sortWithinPartitions("record_id", "chunk_number")
    write_partition = partial(
        _write_files,
        folder=output_folder.full_path(),
        limit=file_bytes,
        level=compression_level,
    )
    files_df = stored(
        map_batches(sorted_df, write_partition, "path string, records long")
    )
    output_folder.add_text("_SUCCESS", "")
    return files_df


def read_archives(
    spark: SparkSession, folder: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a folder as a DataFrame of chunks.

    Each row also has ``running_sha256`` (the payload hash up to and including this chunk),
    ``is_last`` and the source file's ``path``. A truncated record or a payload digest mismatch
    raises an error.
    """
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path")
    read_partition = partial(_read_files, chunk_bytes=chunk_bytes)
    return map_batches(
        files_df.repartition(shuffle_width(spark)),
        read_partition,
        from_arrow_schema(_READ_SCHEMA),
    )


def write_record(chunks: Iterable[dict], sink: BinaryIO, level: int) -> None:
    """Write one record to a stream as a gzip member. The chunks must be in order."""
    chunks = (
        next(duplicates)
        for _, duplicates in groupby(chunks, itemgetter("chunk_number"))
    )
    first_chunk = next(chunks)
    content_length = len(first_chunk["http_head"]) + first_chunk["stored_bytes"]
    headers = [
        *first_chunk["headers"],
        ("WARC-Record-ID", first_chunk["record_id"]),
        ("Content-Length", content_length),
    ]
    lines = [f"{name}: {value}".translate(_NEWLINE_ESCAPES) for name, value in headers]
    header_bytes = (
        "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + first_chunk["http_head"]
    )
    compressor = zlib.compressobj(level, wbits=31)
    validator = _PayloadValidator(first_chunk)
    sink.write(compressor.compress(header_bytes))
    for chunk in chain([first_chunk], chunks):
        validator.add(chunk["data"])
        sink.write(compressor.compress(chunk["data"]))
    validator.finish()
    sink.write(compressor.compress(_END_OF_RECORD) + compressor.flush())


def read_records(source: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of each record in an uncompressed WARC stream."""
    while line := source.readline(MAX_HEAD_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, not {line[:40]!r}")
        record = _read_record_headers(source)
        validator = _PayloadValidator(record)
        payload_size = record["stored_bytes"]
        for chunk_number, start in enumerate(
            range(0, max(payload_size, 1), chunk_bytes)
        ):
            data = source.read(read_size := min(chunk_bytes, payload_size - start))
            validator.add(data)
            if (is_last := start + read_size == payload_size) or len(data) < read_size:
                validator.finish()
            yield record | {
                "chunk_number": chunk_number,
                "data": data,
                "running_sha256": validator.sha256.hexdigest(),
                "is_last": is_last,
            }


class _PayloadValidator:
    """Hashes a payload incrementally and validates it against the declared length and digest."""

    def __init__(self, record: dict):
        headers = {name.lower(): value for name, value in record["headers"]}
        algorithm, _, self._declared = headers.get("warc-payload-digest", "").partition(
            ":"
        )
        self._record = record
        self._bytes = 0
        self.sha256 = hashlib.sha256()
        # Revisit and segmented records store only part, or none, of the payload the digest covers.
        partial_payload = (
            headers.get("warc-type") == "revisit" or "warc-segment-number" in headers
        )
        if partial_payload or algorithm.lower() not in (
            "md5",
            "sha1",
            "sha256",
            "sha512",
        ):
            self._checked = None
        else:
            self._checked = (
                self.sha256 if algorithm == "sha256" else hashlib.new(algorithm)
            )

    def add(self, data: bytes) -> None:
        self._bytes += len(data)
        for hasher in {self.sha256, self._checked} - {None}:
            hasher.update(data)

    def finish(self) -> None:
        record_id = self._record["record_id"]
        expected_size = self._record["stored_bytes"]
        if self._bytes != expected_size:
            raise ValueError(
                f"Record {record_id} has {self._bytes} of {expected_size} bytes"
            )
        if self._checked and self._declared.lower() != self._checked.hexdigest():
            base32_digest = base64.b32encode(self._checked.digest()).decode()
            if self._declared.upper().rstrip("=") != base32_digest.rstrip("="):
                raise ValueError(f"Record {record_id} does not match its digest")


def _build_page_headers(captured_at: datetime) -> Column:
    is_revisit = F.col("origin").isNotNull()
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.col("origin"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    headers = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    return F.map_filter(headers, lambda _, value: value.isNotNull())


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each revisit's ``record_id`` to its ``origin`` record id, without shuffling payloads."""
    candidates_df = pages.where(F.length("payload") >= min_bytes)
    digests_df = stored(candidates_df.select("digest", "page_id", "record_id"))
    origin_id = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record_id"))[
        "record_id"
    ]
    groups_df = digests_df.groupBy("digest").agg(
        origin_id.alias("origin"), F.count("*").alias("size")
    )
    duplicates_df = salted_join(
        digests_df, stored(groups_df.where(F.col("size") > 1)), "digest"
    )
    revisits_df = duplicates_df.where(F.col("record_id") != F.col("origin"))
    return revisits_df.select("record_id", "origin").distinct()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path, which is not URL-encoded, to a PyArrow file system and path."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, limit: int, level: int
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)
    rows = (row for batch in batches for row in batch.to_pylist())
    records = groupby(rows, itemgetter("record_id"))
    for file_index, first_record in enumerate(records):
        file_name = (
            f"part-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc.gz"
        )
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        record_count = 0
        with filesystem.open_output_stream(temp_path, buffer_size=BATCH_BYTES) as sink:
            for _, chunks in chain([first_record], records):
                write_record(chunks, sink, level)
                record_count += 1
                if sink.tell() > limit:
                    break
        filesystem.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch(
            {"path": [f"{folder}/{file_name}"], "records": [record_count]}
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for location in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, path = _resolve_filesystem(location)
        with filesystem.open_input_stream(path, compression=None) as file:
            is_compressed = path.endswith(".gz")
            source = (
                gzip.GzipFile(fileobj=file)
                if is_compressed
                else io.BufferedReader(file)
            )
            rows, buffered_bytes = [], 0
            for chunk in read_records(source, chunk_bytes):
                rows.append(chunk | {"path": location})
                buffered_bytes += sum(
                    map(
                        len,
                        chain([chunk["data"], chunk["http_head"]], *chunk["headers"]),
                    )
                )
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)


def _read_header_lines(source: BinaryIO) -> Iterator[str]:
    """Yield header lines up to the next blank line.

    The total size is capped because a corrupt record may have no blank line.
    """
    remaining_bytes = MAX_HEAD_BYTES
    while (line := source.readline(remaining_bytes + 1)).strip(b"\r\n"):
        if (remaining_bytes := remaining_bytes - len(line)) <= 0:
            raise ValueError(
                f"The fields of a record do not end within {MAX_HEAD_BYTES} bytes"
            )
        yield line.decode(errors="replace")


def _read_record_headers(source: BinaryIO) -> dict:
    """Read a record's WARC and HTTP headers. Values of repeated WARC fields are comma-joined."""
    fields: dict[str, str] = {}
    name = ""
    for line in _read_header_lines(source):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    names_by_lowercase = {name.lower(): name for name in fields}
    if not {"warc-record-id", "content-length"} <= names_by_lowercase.keys():
        raise ValueError("A record lacks its id or its length")
    record_id = fields.pop(names_by_lowercase["warc-record-id"])
    content_length = int(fields.pop(names_by_lowercase["content-length"]))
    if content_length < 0:
        raise ValueError(f"Record {record_id} has a negative length")
    http_head = bytearray()
    if fields.get(names_by_lowercase.get("content-type"), "").startswith(
        "application/http"
    ):
        while line := source.readline(
            min(content_length, MAX_HEAD_BYTES) - len(http_head)
        ):
            http_head += line
            if line in (b"\r\n", b"\n"):
                break
            if len(http_head) == MAX_HEAD_BYTES < content_length:
                raise ValueError(
                    f"The HTTP head of {record_id} exceeds {MAX_HEAD_BYTES} bytes"
                )
    return {
        "record_id": record_id,
        "headers": list(fields.items()),
        "http_head": bytes(http_head),
        "stored_bytes": content_length - len(http_head),
    }
