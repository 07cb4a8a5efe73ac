"""Test WARC round trips and compatibility with other tools' output. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows, sample_data_dir
from tillhouse.llm.captures import archive_pages, assemble_captures, resolve_revisits
from tillhouse.llm.queries import warc_round_trip
from tillhouse.llm.warc_files import read_records
from tillhouse.operators import lookups

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})

EDGE_CASE_PAGES = [
    (1, "http://a.example/1", None),
    (2, None, ""),
    (3, "http://a.example/x y\r\nWARC-Type: revisit", "<p>é😀\x00</p>"),
    (3, "http://a.example/x y\r\nWARC-Type: revisit", "<p>é😀\x00</p>"),
    (None, "", "<p>é😀\x00</p>"),
    (None, None, "no id"),
    (
        4,
        "http://é.example",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n\r",
    ),
    (4, "http://b.example/?q=1#top", "same id, other payload"),
]


def make_pages(rows) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(PAGES.names, row)) for row in rows], PAGES)


def make_warc_record(
    record_type: str, record_id: str, block: bytes, *extra_headers: str
) -> bytes:
    headers = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *extra_headers,
    ]
    return (
        "\r\n".join([*headers, f"Content-Length: {len(block)}"]).encode()
        + b"\r\n\r\n"
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize("kind", ["sample and odd", "empty"])
def test_deduplicates_payloads_keeping_highest_page_id(spark, stored, kind):
    sample = collect_sorted_rows(
        pq.read_table(f"{sample_data_dir('sf0.001')}/pages.parquet")
    )
    rows = (
        []
        if kind == "empty"
        else [*sample, *EDGE_CASE_PAGES, *((100 + n, None, "hot") for n in range(50))]
    )
    ids_by_payload = defaultdict(list)
    expected = Counter()
    for page_id, _, html in rows:
        ids_by_payload[(html or "").encode()].append(page_id)
    for payload, ids in ids_by_payload.items():
        *duplicate_ids, max_id = sorted(
            ids, key=lambda page_id: (page_id is not None, page_id)
        )
        size_and_digest = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        expected[(max_id, *size_and_digest, "response", None)] += 1
        expected.update(
            (duplicate_id, *size_and_digest, "revisit", max_id)
            for duplicate_id in duplicate_ids
        )
    assert (
        Counter(
            collect_sorted_rows(
                warc_round_trip(
                    spark, {"pages": with_conflicting_columns(stored(make_pages(rows)))}
                )
            )
        )
        == expected
    )


def test_round_trip_preserves_payload_bytes_requests_and_metadata(
    spark, stored, output, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_FILTERED_KEYS", 0)
    rng = random.Random(0)
    htmls = ["".join(rng.choices("\r\nx", k=n % 13 * (n % 50))) for n in range(600)]
    htmls += ["x" * (17 << 20)] + ["same page"] * 3
    archive_pages(
        stored(
            make_pages(
                (n, f"http://a.example/{n}", html) for n, html in enumerate(htmls)
            )
        ),
        output,
        9,
    )
    captures = resolve_revisits(
        assemble_captures(read_records(spark, output)), "target_uri"
    ).collect()
    assert len({row.record_id for row in captures}) == len(captures) == len(htmls)
    for row in captures:
        [request], [metadata] = row.requests, row.metadata
        page_id = int(metadata.fields["page-id"])
        assert (
            row.payload == htmls[page_id].encode()
            and row.stated_digest == f"sha1:{row.payload_digest}"
        )
        assert (request.start_line, request.fields) == (
            f"GET /{page_id} HTTP/1.1",
            {"host": "a.example"},
        )
    assert [
        row.original.target_uri for row in captures if row.record_type == "revisit"
    ] == ["http://a.example/603"] * 2


def test_writes_each_record_as_separate_gzip_member(stored, output):
    archive_pages(stored(make_pages(EDGE_CASE_PAGES)), output)
    members = []
    for remaining in map(Path.read_bytes, Path(output).glob("[!.]*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == 3 * len(EDGE_CASE_PAGES)
    for header, _, block in (member.partition(b"\r\n\r\n") for member in members):
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )


def test_resolves_links_in_both_directions_across_files_despite_corrupt_records(
    spark, tmp_path
):
    content_type = "Content-Type: application/http"
    first_file_records = [
        make_warc_record("warcinfo", "info", b"software: none"),
        make_warc_record(
            "request",
            "ask",
            b"GET / HTTP/1.1\r\nAccept: a,\r\n b\r\nACCEPT: c\r\n\r\n",
            content_type,
        ),
        b"stray bytes",
        make_warc_record("response", "short", b"0123456789").replace(
            b"Length: 10", b"Length: 4"
        ),
        make_warc_record("resource", "alone", b"plain"),
        make_warc_record("response", "long", b"body").replace(
            b"Length: 4", b"Length: 4000"
        ),
        make_warc_record(
            "metadata",
            "note-2",
            b"later",
            "WARC-Concurrent-To: <ask>",
            "WARC-Concurrent-To: <answer>",
        ),
    ]
    second_file_records = [
        make_warc_record(
            "metadata", "note-1", b"early", "WARC-Concurrent-To: <answer>"
        ),
        make_warc_record(
            "response",
            "answer",
            b"HTTP/1.1 200 OK\r\n\r\nhello",
            content_type,
            "WARC-Concurrent-To: <ask>",
        ),
    ]
    (tmp_path / "1.warc.gz").write_bytes(gzip.compress(b"".join(first_file_records)))
    (tmp_path / "2.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_file_records))
    )
    records_df = read_records(spark, str(tmp_path))
    assert sorted(row.problem for row in records_df.collect() if row.problem) == [
        "cut off",
        "not a record",
    ]
    resource, response = assemble_captures(records_df).orderBy("record_id").collect()
    assert (resource.payload, resource.requests, resource.metadata) == (
        b"plain",
        [],
        [],
    )
    assert (response.payload, response.requests[0].fields) == (
        b"hello",
        {"accept": "a, b, c"},
    )
    assert [record.payload for record in response.metadata] == [b"early", b"later"]


def test_decodes_chunked_bodies_and_resolves_digest_only_revisits(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    content_type = "Content-Type: application/http"
    digest = "WARC-Payload-Digest: sha1:SAME"
    truncated_body = b"5\r\nhello\r\nff\r\n wor"
    records = [
        make_warc_record(
            "response",
            "chunked",
            http_header + b"5;x=1\r\nhello\r\nA\r\n\r\n\r\n world\r\n0\r\n\r\n",
            content_type,
            digest,
        ),
        make_warc_record(
            "response", "joined", http_header + b"<p>plain</p>", content_type
        ),
        make_warc_record(
            "response", "unfinished", http_header + truncated_body, content_type
        ),
        make_warc_record("revisit", "again", http_header, content_type, digest),
        make_warc_record("revisit", "lost", http_header, content_type),
    ]
    (tmp_path / "1.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    captures_df = resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(
        captures_df.select("record_id", "refers_to", "payload")
    ) == [
        ("<again>", "<chunked>", b"hello\r\n\r\n world"),
        ("<chunked>", None, b"hello\r\n\r\n world"),
        ("<joined>", None, b"<p>plain</p>"),
        ("<lost>", None, None),
        ("<unfinished>", None, truncated_body),
    ]


def test_truncated_file_raises_unless_salvage_is_enabled(spark, tmp_path):
    members = [
        gzip.compress(
            make_warc_record("resource", str(n), random.Random(n).randbytes(3000))
        )
        for n in range(100)
    ]
    (tmp_path / "1.warc.gz").write_bytes(b"".join(members)[:-1000])
    with pytest.raises(Exception, match="1.warc.gz"):
        read_records(spark, str(tmp_path)).collect()
    salvaged = read_records(spark, str(tmp_path), salvage=True).collect()
    assert Counter(row.problem for row in salvaged) == {None: 99, "cut off": 1}
