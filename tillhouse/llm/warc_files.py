"""Read and write WARC files (ISO 28500) on any file system that Spark supports.

I/O uses Spark's built-in text writer and reader, so an output file is committed only after its task succeeds. An input
file of any size is streamed by a single task, which holds at most one batch and one record in memory.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import flatten_strings, run_starts
from tillhouse.llm.frames import map_slices, iter_slices
from tillhouse.sources import folders

WARC_RECORD_SCHEMA = """
    file string, offset long, record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, stated_digest string, start_line string,
    fields map<string, string>, payload_bytes long, payload_digest string, payload binary, problem string
"""

_BLANK_LINE = b"\r\n\r\n"
_VERSION = b"WARC/1."
_HEADER_FIELD_PATTERN = re.compile(r"^([^\s:]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


def format_header_lines(fields: Mapping[str, Column]) -> Column:
    """Format fields as ``Name: value`` lines, skipping nulls. Values must not contain line breaks."""
    return F.concat_ws(
        "",
        *[
            F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
            for name, value in fields.items()
        ],
    )


def build_warc_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize header fields and a content block as a binary WARC record, adding ``Content-Length``."""
    lines = format_header_lines(
        {**fields, "Content-Length": F.octet_length(block).cast("string")}
    )
    header = F.concat(F.lit("WARC/1.1\r\n"), lines, F.lit("\r\n"))
    return F.concat(header.cast("binary"), block.cast("binary"), F.lit(_BLANK_LINE))


def write_records(df: DataFrame, records: Column, folder: str, level: int = 1) -> None:
    """Write each row's array of records to a new folder of ``.warc.gz`` files, compressing each record separately."""

    def compress(batch: pa.RecordBatch) -> dict:
        return {
            "member": [
                _compress_record(record, level)
                for record in batch["record"].to_pylist()
            ]
        }

    gzip_members = map_slices(
        df.select(F.explode(records).alias("record")),
        compress,
        "member binary",
        by="record",
    )
    gzip_members.select(F.col("member").cast("string")).write.text(
        folder, compression="none", lineSep="\0"
    )
    fs, output_path = folders.hadoop_path(df.sparkSession, folder)
    for name in folders.list_child_names(df.sparkSession, folder):
        if name.endswith(".txt"):
            if not fs.rename(
                output_path.suffix(f"/{name}"),
                output_path.suffix(f"/{name[:-3]}warc.gz"),
            ):
                raise OSError(f"could not name {folder}/{name} as an archive")


def read_records(
    spark: SparkSession, path: str, payloads: bool = True, salvage: bool = False
) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path`` into one ``WARC_RECORD_SCHEMA`` row per record.

    For an HTTP message, ``start_line`` and ``fields`` hold the start line and headers, and the payload is the body with
    any chunked encoding decoded. ``fields`` is also populated for ``application/warc-fields`` blocks. Field names are
    lowercased and repeated fields are comma-joined. ``payload_digest`` is the computed base32 SHA-1, and ``offset`` is in
    uncompressed bytes. If ``payloads`` is false, ``payload`` is null.

    Corrupt data produces a row with only ``file``, ``offset`` and ``problem``, and parsing resumes at the next record.
    A corrupt gzip stream, such as a truncated download, fails the read. With ``salvage``, the records before the error
    are returned instead. This also suppresses storage errors, which are reliably reported only in the executor log.
    """
    schema = to_arrow_schema(StructType.fromDDL(WARC_RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _RecordParser("", payloads)
        for batch in (
            full_batch[batch_slice]
            for full_batch in batches
            for batch_slice in iter_slices(full_batch["piece"])
        ):
            data, offsets = flatten_strings(batch["piece"])
            records = []
            file_indices = batch["file"].dictionary_encode().indices.to_numpy()
            for start, end in pairwise([*run_starts(file_indices), len(batch)]):
                if (file := batch["file"][start].as_py()) != parser.file:
                    records += parser.close()
                    parser = _RecordParser(file, payloads)
                records += parser.feed(data[offsets[start] : offsets[end]].data)
            yield pa.RecordBatch.from_pylist(records, schema)
        yield pa.RecordBatch.from_pylist(parser.close(), schema)

    # Gzip files are not splittable, so one task reads all of a file's blank-line-delimited segments in order.
    reader = spark.read.option("ignoreCorruptFiles", salvage)
    segments = reader.text(
        path, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    segment = F.concat(F.col("value").cast("binary"), F.lit(_BLANK_LINE))
    return segments.select(
        F.col("_metadata.file_path").alias("file"), segment.alias("piece")
    ).mapInArrow(parse_batches, WARC_RECORD_SCHEMA)


def _compress_record(record: bytes, level: int) -> bytes:
    """Gzip a record, omitting the trailing zero byte that the text writer adds back as its line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If the record is so large that this byte
    is nonzero, an empty member is appended to provide the trailing zero.
    """
    compressor = zlib.compressobj(
        level, wbits=31, memLevel=8 if len(record) > 2048 else 4
    )
    member = compressor.compress(record) + compressor.flush()
    return member + _compress_record(b"", level) if member[-1] else member[:-1]


class _RecordParser:
    """Incremental record parser for a single WARC file. Each input segment must end with a blank line."""

    def __init__(self, file: str, payloads: bool):
        self.file, self._payloads = file, payloads
        self._waiting = bytearray()
        self._offset = 0
        self._lost = False

    def feed(self, data: memoryview) -> Iterator[dict]:
        self._waiting += data
        while (header_end := self._waiting.find(_BLANK_LINE)) >= 0:
            start = self._waiting.find(_VERSION, 0, header_end)
            if start:
                bytes_to_skip = start if start > 0 else header_end + len(_BLANK_LINE)
                yield from (
                    self._problem("not a record")
                    if self._waiting[:bytes_to_skip].strip()
                    else ()
                )
                self._drop(bytes_to_skip)
                continue
            header = _parse_header_fields(self._waiting[:header_end])
            block_start = header_end + len(_BLANK_LINE)
            if not re.fullmatch(
                r"[0-9]{1,10}", length := header.get("content-length", "")
            ):
                yield from self._problem("no length")
                self._drop(block_start)
                continue
            block_end = block_start + int(length)
            if len(self._waiting) < block_end + len(_BLANK_LINE):
                return
            if self._waiting.startswith(_BLANK_LINE, block_end):
                yield self._record(header, bytes(self._waiting[block_start:block_end]))
                self._drop(block_end + len(_BLANK_LINE))
            else:
                yield from self._problem("wrong length")
                self._drop(block_start)

    def close(self) -> list[dict]:
        """Flush the buffer at end of file, reporting any truncated record and recovering records buffered after it."""
        records = []
        while self._waiting:
            records += self._problem("cut off")
            self._drop(len(_VERSION))
            records += self.feed(memoryview(b""))
        return records

    def _drop(self, num_bytes: int) -> None:
        del self._waiting[:num_bytes]
        self._offset += num_bytes

    def _problem(self, reason: str) -> list[dict]:
        """Return an error row only for the first error since the last valid record."""
        already_reported, self._lost = self._lost, True
        return (
            []
            if already_reported
            else [{"file": self.file, "offset": self._offset, "problem": reason}]
        )

    def _record(self, header: dict[str, str], block: bytes) -> dict:
        self._lost = False
        content_type = header.get("content-type", "")
        start_line = None
        fields = None
        if content_type.startswith("application/http"):
            http_header, _, block = block.partition(_BLANK_LINE)
            first_line, _, http_header = http_header.partition(b"\r\n")
            start_line = first_line.decode(errors="replace")
            fields = _parse_header_fields(http_header)
            if fields.get("transfer-encoding", "").lower().endswith("chunked"):
                block = _decode_chunked_body(block)
        elif content_type.startswith("application/warc-fields"):
            fields = _parse_header_fields(block)
        return {
            "file": self.file,
            "offset": self._offset,
            "record_id": header.get("warc-record-id"),
            "record_type": header.get("warc-type"),
            "target_uri": header.get("warc-target-uri"),
            "date": header.get("warc-date"),
            "concurrent_to": (
                header["warc-concurrent-to"].split(", ")
                if "warc-concurrent-to" in header
                else []
            ),
            "refers_to": header.get("warc-refers-to"),
            "stated_digest": header.get("warc-payload-digest"),
            "start_line": start_line,
            "fields": fields,
            "payload_bytes": len(block),
            "payload_digest": base64.b32encode(hashlib.sha1(block).digest()).decode(),
            "payload": block if self._payloads else None,
        }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is not validly chunked.

    Some crawlers decode the body but keep the ``Transfer-Encoding`` header.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, position):
        start = size_match.end()
        end = size_match.end() + int(size_match[1], 16)
        if start == end:
            return b"".join(chunks)
        if not body.startswith(b"\r\n", end):
            break
        chunks.append(body[start:end])
        position = end + 2
    return body


def _parse_header_fields(lines: bytes | bytearray) -> dict[str, str]:
    fields = {}
    for name, value in _HEADER_FIELD_PATTERN.findall(
        _LINE_FOLD_PATTERN.sub(" ", lines.decode(errors="replace"))
    ):
        name, value = name.lower(), value.rstrip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
