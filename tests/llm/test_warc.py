import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from gravida.llm.queries import archive_round_trip
from gravida.llm.warc import (
    CHUNK_COLUMNS,
    build_page_records,
    read_archives,
    read_records,
    write_archives,
    write_record,
)
from tests.llm.corpus import generate_text, sort_rows, write_data_folder

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string(), "data": pa.int8()}
)


def make_pages_table(*rows):
    return pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )


def make_warc_record(payload, *headers):
    """Build a synthetic WARC record as a third-party writer might format it."""
    lines = [
        "WARC/1.0",
        "warc-record-id: <urn:x>",
        f"content-length: {len(payload)}",
        *headers,
    ]
    return "\r\n".join([*lines, "", ""]).encode() + payload + b"\r\n\r\n"


def test_deduplicates_identical_payloads(spark, tmp_path):
    shared_html = "é" * 50
    short_html = "x" * 99
    long_html = generate_text(1, 30_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
    rows = [
        (5, "http://a.example/", shared_html, "revisit", -3),
        (-3, None, shared_html, "response", None),
        (None, "http://b.example/", shared_html, "revisit", -3),
        (6, "http://c.example/\r\nWARC-Type: revisit", short_html, "response", None),
        (7, "", short_html, "response", None),
        (8, "u", None, "response", None),
        (9, "u", "", "response", None),
        (10, "u", warc_like_html, "response", None),
        (11, "u", long_html, "response", None),
        (100, "u", long_html, "revisit", 11),
    ]
    data_dir = write_data_folder(
        tmp_path, pages=make_pages_table(*[row[:3] for row in rows + rows[-2:]])
    )
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_page_id,
            3 if page_id == 11 else 1,
        )
        for page_id, _, html, record_type, original_page_id in rows
        for payload in [(html or "").encode()]
    ]
    assert sort_rows(
        map(tuple, archive_round_trip(spark, data_dir).collect())
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        archive_round_trip(
            spark, write_data_folder(tmp_path, pages=make_pages_table())
        ).count()
        == 0
    )


def test_chunks_round_trip_with_running_digests(spark, tmp_path):
    texts = [generate_text(n, n) for n in range(40)]
    archive_dir = str(tmp_path / "new folder")
    pages_df = spark.createDataFrame(
        make_pages_table(
            *[(n, "http://a.example/", text) for n, text in enumerate(texts)]
        )
    )
    chunks_df = build_page_records(
        pages_df, chunk_bytes=50, captured_at=datetime(2024, 5, 6, tzinfo=UTC)
    )
    files = write_archives(chunks_df, archive_dir, file_bytes=700).collect()
    assert (
        sum(file.records for file in files) == 40
        and max(file.records for file in files) <= 3
    )

    loaded_df = read_archives(spark, archive_dir, chunk_bytes=50)
    assert sorted(loaded_df.select(CHUNK_COLUMNS).collect()) == sorted(
        chunks_df.collect()
    )
    for chunk in loaded_df.collect():
        text = texts[int(chunk.record_id.split(":")[2])]
        prefix = text[: 50 * (chunk.chunk_number + 1)]
        assert chunk.running_sha256 == hashlib.sha256(prefix.encode()).hexdigest()
        assert chunk.is_last == (prefix == text)
    contents = gzip.decompress(
        next((tmp_path / "new folder").glob("*.warc.gz")).read_bytes()
    )
    assert contents.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n"
    )
    with pytest.raises(FileExistsError):
        write_archives(chunks_df, archive_dir)


def test_streams_large_record_with_bounded_memory():
    size, archive = 2**26, io.BytesIO()
    metadata = {
        "record_id": "<urn:x>",
        "headers": [],
        "http_head": b"",
        "stored_bytes": size,
    }
    tracemalloc.start()
    write_record(
        (metadata | {"chunk_number": n, "data": bytes(2**16)} for n in range(2**10)),
        archive,
        1,
    )
    archive.seek(0)
    (last_chunk,) = [
        c for c in read_records(gzip.GzipFile(fileobj=archive), 2**16) if c["is_last"]
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        last_chunk["running_sha256"] == hashlib.sha256(bytes(size)).hexdigest()
        and peak_bytes < size / 16
    )


def test_reference_parser_reads_all_archived_pages(spark, tmp_path):
    def parse_records(data):
        while data:
            header_block, _, data = data.partition(b"\r\n\r\n")
            version, *lines = header_block.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            size = int(headers["Content-Length"])
            assert (version, data[size : size + 4]) == ("WARC/1.1", b"\r\n\r\n")
            yield headers, data[:size].partition(b"\r\n\r\n")[2]
            data = data[size + 4 :]

    texts = [generate_text(n % 7, 3 ** (n % 7)) + "é" for n in range(40)]
    pages_df = spark.createDataFrame(
        make_pages_table(*[(n, f"page:{n}", text) for n, text in enumerate(texts)])
    )
    write_archives(
        build_page_records(pages_df, chunk_bytes=64), str(tmp_path / "archives")
    )
    contents = (
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("archives/*.warc.gz")
    )
    records = {
        record[0]["WARC-Record-ID"]: record
        for record in parse_records(b"".join(contents))
    }

    assert len(records) == len(texts)
    for headers, body in records.values():
        page_id = int(headers["WARC-Target-URI"].removeprefix("page:"))
        payload = texts[page_id].encode()
        original_page_id = texts.index(texts[page_id])
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        )
        if len(payload) >= 100 and original_page_id != page_id:
            original_headers, _ = records[headers["WARC-Refers-To"]]
            assert (headers["WARC-Type"], body) == ("revisit", b"")
            assert original_headers["WARC-Target-URI"] == f"page:{original_page_id}"
        else:
            assert (headers["WARC-Type"], body) == ("response", payload)


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    data = make_warc_record(
        b"hello",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Note: one",
        " two",
        "Note: three",
    )
    first_chunk, second_chunk = read_records(io.BytesIO(data), 3)
    assert (first_chunk["data"], second_chunk["data"]) == (b"hel", b"lo")
    assert dict(first_chunk["headers"])["Note"] == "one two, three"


# These archives are intentionally malformed.
@pytest.mark.parametrize(
    ("data", "complaint"),
    [
        (make_warc_record(b"hello")[:-6], "3 of 5 bytes"),
        (make_warc_record(b"hello", "WARC-Payload-Digest: sha256:00"), "digest"),
        (b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n", "lacks"),
        (make_warc_record(b"hello").replace(b": 5", b": -5"), "negative length"),
        pytest.param(b"WARC/1.1\r\n" + b"x" * 2**21, "do not end", id="endless line"),
        pytest.param(
            make_warc_record(b"", *[f"F{n}: 0" for n in range(2**17)]),
            "do not end",
            id="fields",
        ),
        pytest.param(
            make_warc_record(bytes(2**21), "Content-Type: application/http"),
            "exceeds",
            id="head",
        ),
        (b"<html>", "Expected a WARC record"),
    ],
)
def test_rejects_malformed_archives(data, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(read_records(io.BytesIO(data), 2))
