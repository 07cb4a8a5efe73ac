"""Web pages as WARC transactions: request, response or revisit, and metadata records linked by record id."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import skew_join_aggregate, text_or_empty, temp_column_name
from tillhouse.llm.warc_files import (
    format_header_lines,
    build_warc_record,
    write_records,
)
from tillhouse.llm.workspace import Workspace
from tillhouse.operators.lookups import split_by_keys
from tillhouse.operators.ordering import top_n_per_group

# Standard WARC profile URI for a revisit whose payload is identical to that of an earlier response.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_UNKNOWN_URI = "about:blank"


def archive_pages(
    pages: DataFrame,
    output_folder: str,
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one transaction per (``page_id``, ``url``, ``html``) row to a new folder of WARC files.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the highest page id, then URL, becomes the only response and the rest become revisits.
    Nulls sort lowest. The metadata record stores the ``page-id`` if not null, and a null URL becomes ``about:blank``.

    Only potentially duplicate payloads are shuffled, with at most one copy of each per task.
    """
    payload = text_or_empty("html").cast("binary")
    page_payloads = pages.select(
        "page_id",
        _escape_uri_whitespace(F.col("url")).alias("uri"),
        payload.alias("payload"),
    )
    page_payloads = page_payloads.withColumns(
        {"sha1": F.sha1("payload"), "bytes": F.octet_length("payload")}
    )
    small_pages = page_payloads.filter(F.col("bytes") < min_revisit_bytes)
    large_pages = page_payloads.filter(F.col("bytes") >= min_revisit_bytes)
    with Workspace(pages.sparkSession) as scratch:
        digest_index = scratch.stage(
            large_pages.drop("payload").withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        original_row = F.max(F.struct("page_id", "uri", "row")).alias("first")
        digest_counts = digest_index.groupBy("sha1").agg(
            original_row, F.count("*").alias("n")
        )
        duplicate_digests, n_duplicate_digests = scratch.stage_counted(
            digest_counts.filter("n > 1").drop("n")
        )
        duplicate_candidates, unique_pages = split_by_keys(
            large_pages, duplicate_digests, ["sha1"], n_duplicate_digests
        )
        originals = top_n_per_group(
            duplicate_candidates,
            ["sha1"],
            [F.desc("page_id"), F.desc("uri")],
            1,
            "rank",
        )
        revisits = digest_index.join(duplicate_digests, "sha1").filter(
            "row != first.row"
        )
        # Revisit targets are identified by payload hash alone; all other captures also need a row id.
        captures = (
            small_pages.withColumn("row", F.monotonically_increasing_id())
            if min_revisit_bytes > 0
            else small_pages.limit(0)
        )
        for subset in (unique_pages, originals.drop("rank"), revisits):
            captures = captures.unionByName(subset, allowMissingColumns=True)
        write_records(
            captures, _build_capture_records(output_folder, captured_at), output_folder
        )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of :func:`read_records` into one nested row per response, revisit or resource record.

    Each row has that record's columns plus ``requests`` and ``metadata`` arrays of its concurrent records. References
    are followed in both directions and across files. The arrays are sorted by record id and empty if nothing matches.
    Duplicate records with the same id, e.g. from a file read twice, are attached only once.
    Orphaned and corrupt records are dropped.
    """
    records = Workspace(records.sparkSession).stage(records)
    captures = records.filter(
        F.col("record_type").isin("response", "revisit", "resource")
    )
    detail = F.struct(
        "record_id",
        "date",
        "start_line",
        F.map_entries("fields").alias("fields"),
        "payload",
    )
    auxiliary_records = records.filter(
        F.col("record_type").isin("request", "metadata")
    ).withColumn("detail", detail)
    inbound_refs = auxiliary_records.select(
        F.explode("concurrent_to").alias("capture_id"), "record_type", "detail"
    )
    outbound_refs = captures.select(
        F.col("record_id").alias("capture_id"),
        F.explode("concurrent_to").alias("record_id"),
    )
    linked_records = inbound_refs.union(
        outbound_refs.distinct()
        .join(auxiliary_records, "record_id")
        .select(*inbound_refs.columns)
    )

    def collect_records(record_type: str) -> Column:
        details = F.sort_array(
            F.collect_set(F.when(F.col("record_type") == record_type, F.col("detail")))
        )
        return F.transform(
            details,
            lambda record: record.withField(
                "fields", F.map_from_entries(record["fields"])
            ),
        )

    records_by_capture = linked_records.groupBy(F.col("capture_id").alias("record_id"))
    records_by_capture = records_by_capture.agg(
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
    nested_captures = captures.drop("concurrent_to", "problem").join(
        records_by_capture, "record_id", "left"
    )
    return nested_captures.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )


def resolve_revisits(captures: DataFrame, *extra_columns: str) -> DataFrame:
    """Join each revisit to its response, copying the payload columns and nesting ``extra_columns`` in ``original``.

    If the input has a ``stated_digest`` column, a revisit with no explicit reference resolves to the lowest record id
    among responses with the same digest. The copied values are null when the response is missing, and ``original``
    is null for captures that are not revisits.
    """
    captures = Workspace(captures.sparkSession).stage(captures.drop("original"))
    is_revisit = F.col("record_type") == "revisit"
    payload_columns = [
        name
        for name in ("payload_bytes", "payload_digest", "payload")
        if name in captures.columns
    ]
    original = F.struct("record_id", *extra_columns).alias("original")
    responses = captures.filter(~is_revisit).select(
        F.col("record_id").alias("refers_to"), *payload_columns, original
    )
    responses = responses.dropDuplicates(["refers_to"])
    revisits = captures.filter(is_revisit).drop(*payload_columns)
    if "stated_digest" in captures.columns:
        revisits = _link_revisits_by_digest(revisits, captures.filter(~is_revisit))
    revisits = skew_join_aggregate(revisits, responses, "refers_to", "left")
    return captures.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def extract_page_id(metadata: Column) -> Column:
    """Extract the page id that :func:`archive_pages` wrote to a capture's metadata."""
    return F.get(metadata, 0)["fields"]["page-id"].try_cast("long")


def _link_revisits_by_digest(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    response_id_column = temp_column_name()
    digest_lookup = responses.groupBy("stated_digest").agg(
        F.min("record_id").alias(response_id_column)
    )
    joined = skew_join_aggregate(revisits, digest_lookup, "stated_digest", "left")
    return joined.withColumn(
        "refers_to", F.coalesce("refers_to", response_id_column)
    ).drop(response_id_column)


def _build_capture_records(archive_path: str, captured_at: str) -> Column:
    """Build a capture's three WARC records. A row is a revisit if ``first``, its payload's original row, is set."""
    is_revisit = F.col("first").isNotNull()
    uri = F.col("uri")

    def build_record(
        record_type: Column, role: str, headers: dict[str, Column], block: Column
    ) -> Column:
        base_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(archive_path, role, F.col("row")),
        }
        return build_warc_record(
            {
                **base_headers,
                "WARC-Date": F.lit(captured_at),
                "WARC-Target-URI": uri,
                **headers,
            },
            block,
        )

    concurrent_header = {
        "WARC-Concurrent-To": _record_id(archive_path, "capture", F.col("row"))
    }
    host, path = (
        F.regexp_extract(uri, r"^[^:/?#]+://([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    request = F.concat(
        F.lit("GET /"),
        path,
        F.lit(" HTTP/1.1\r\n"),
        format_header_lines({"Host": host}),
        F.lit("\r\n"),
    )
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("bytes").cast("string"),
    }
    response_head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"), format_header_lines(http_headers), F.lit("\r\n")
    ).cast("binary")
    capture_headers = {
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id(archive_path, "capture", F.lit(None))
        ),
        "WARC-Refers-To-Target-URI": F.col("first.uri"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    request_headers = {
        **concurrent_header,
        "Content-Type": F.lit("application/http; msgtype=request"),
    }
    metadata_headers = {
        **concurrent_header,
        "Content-Type": F.lit("application/warc-fields"),
    }
    metadata = format_header_lines({"page-id": F.col("page_id").cast("string")})
    capture_type = F.when(is_revisit, "revisit").otherwise("response")
    return F.array(
        build_record(F.lit("request"), "request", request_headers, request),
        build_record(
            capture_type,
            "capture",
            capture_headers,
            F.concat(response_head, F.coalesce("payload", F.lit(b""))),
        ),
        build_record(F.lit("metadata"), "metadata", metadata_headers, metadata),
    )


def _record_id(archive_path: str, role: str, row_id: Column) -> Column:
    """Derive a UUID from the record's archive path, role, payload hash and optional row id."""
    hex_digest = F.md5(
        F.concat_ws(
            " ", F.lit(archive_path), F.lit(role), "sha1", row_id.cast("string")
        )
    )
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32, 40 bits at a time."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    conv_alphabet = (string.digits + string.ascii_uppercase)[:32]
    return F.translate(
        F.concat(*groups), conv_alphabet, string.ascii_uppercase + "234567"
    )


def _escape_uri_whitespace(url: Column) -> Column:
    """Percent-encode whitespace in a URL that would break a header line."""
    uri = F.coalesce(F.nullif(url, F.lit("")), F.lit(_UNKNOWN_URI))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri
