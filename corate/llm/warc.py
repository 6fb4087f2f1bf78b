"""Read and write plain or gzipped WARC files (ISO 28500), with one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    encode,
    expr,
    get,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from corate.llm.batches import Batches, resolve_file_system
from corate.settings import SHUFFLE_PARTITIONS

RECORD_SCHEMA = (
    "record_id string, warc_type string, target_uri string, warc_date timestamp, profile string, "
    "truncated string, payload_digest string, status int, "
    "headers array<struct<name: string, value: string>>, payload binary"
)

# A larger declared length is either corrupt or too big to fit in a row.
MAX_RECORD_BYTES = 1 << 30

# The location of a payload. The offset is in bytes of the decompressed file.
_PAYLOAD_LOCATION_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)

_WARC_FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
    "payload_digest": "warc-payload-digest",
}
_HEADER_FIELD_TYPES = dict.fromkeys(_WARC_FIELDS, pa.string()) | {
    "status": pa.int32(),
    "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
}
_BYTES_PER_BATCH = 1 << 24
_BYTES_PER_READ = 1 << 20
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*0*([0-9]{1,20})")
_FIELD = re.compile(r"\n([^\s:]+):[ \t]*([^\r\n]*[^\r\n \t])?", re.ASCII)
_STATUS = re.compile(rb"\S+ +([0-9]{3})")
_LINE_FOLD = re.compile(rb"\r?\n[ \t]+")
_HTTP_HEADER_BLOCK = re.compile(rb"(?s)HTTP/.*?(?:\r?\n\r?\n|\Z)")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the WARC files under ``path`` into a DataFrame with ``RECORD_SCHEMA``.

    Each file is streamed by one task through ``pyarrow.fs``. ``status`` and ``headers`` come from
    the record's HTTP response, if any. Missing or malformed fields are null, and lines between
    records are skipped. A record is marked ``truncated`` if its file, or the readable part of a
    corrupt gzip file, ends mid-record. A record that declares more than ``MAX_RECORD_BYTES`` is
    also marked: its payload is omitted, and reading resumes at the next record.

    If ``payloads`` is false, the last column is ``payload_at``, a location for ``fetch_payloads``.
    """
    schema = pa.schema(
        _HEADER_FIELD_TYPES
        | (
            {"payload": pa.binary()}
            if payloads
            else {"payload_at": _PAYLOAD_LOCATION_TYPE}
        )
    )
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return (
        files.selectExpr("_metadata.file_path AS file")
        .repartition(SHUFFLE_PARTITIONS.of(files), "file")
        .mapInArrow(partial(_read_files, schema), from_arrow_schema(schema))
        .withColumn("warc_date", col("warc_date").try_cast("timestamp"))
    )


def fetch_payloads(records: DataFrame) -> DataFrame:
    """Replace ``payload_at`` with the ``payload`` it points to, or null if the location is null.

    ``records`` must have a ``record_id``. Rows are range-partitioned by location before reading,
    so payloads are never shuffled and each task streams each of its files once. Many rows with the
    same location are spread across tasks.
    """
    partitioned = records.repartitionByRange(
        SHUFFLE_PARTITIONS.of(records), "payload_at", "record_id"
    )
    schema = (
        records.drop("payload_at").select("*", expr("binary(NULL) AS payload")).schema
    )
    return partitioned.sortWithinPartitions("payload_at").mapInArrow(
        _fetch_payload_batches, schema
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write a DataFrame with ``RECORD_SCHEMA`` to a new directory, as one gzip stream per task.

    Spark's file sink commits the files, so task retries do not duplicate records. Null fields,
    null headers and extra columns are omitted, and a null payload is written as empty. A record
    without a ``status`` gets no HTTP header block. Line breaks in a field become a space, and
    non-Latin-1 characters in HTTP headers become a question mark. Rows are not deduplicated, and
    empty input produces a directory with no records.
    """
    utc_date_sql = (
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(warc_date) * INTERVAL 1 MICROSECOND"
    )
    fields = {
        "WARC-Type": col("warc_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": expr(f"replace(string({utc_date_sql}), ' ', 'T') || 'Z'"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Profile": col("profile"),
        "WARC-Truncated": col("truncated"),
        "WARC-Payload-Digest": col("payload_digest"),
        "Content-Type": when(isnotnull("status"), "application/http; msgtype=response"),
        "Content-Length": F.length("block").cast("string"),
    }
    lines = (_format_header_line(lit(name), value) for name, value in fields.items())
    warc_header = _format_header_block(lit("WARC/1.1"), *lines).cast("binary")
    block = concat(
        *(coalesce(part, lit(b"")) for part in (_format_http_headers(), col("payload")))
    )
    # The text sink writes a string's bytes unchanged, even if they are not valid UTF-8.
    serialized = records.withColumn("block", block).select(
        concat(warc_header, "block").cast("string")
    )
    writer = serialized.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(path, compression="gzip", lineSep="\r\n\r\n")


def header(headers: Column, name: str) -> Column:
    """Return the first value of the header ``name``, or null. ``name`` must be lowercase."""
    return get(F.filter(headers, lambda field: lower(field["name"]) == name), 0)[
        "value"
    ]


def _format_http_headers() -> Column:
    lines = transform(
        "headers", lambda field: _format_header_line(field["name"], field["value"])
    )
    http_header = _format_header_block(expr("'HTTP/1.1 ' || status || ' '"), lines)
    encoded = encode(regexp_replace(http_header, r"[^\x00-\xFF]", "?"), "ISO-8859-1")
    return when(isnotnull("status"), encoded)


def _format_header_block(*lines: Column) -> Column:
    """Join the non-null lines with CRLF and append a blank line."""
    return concat_ws("\r\n", *lines, lit("\r\n"))


def _format_header_line(name: Column, value: Column) -> Column:
    line = concat(name, lit(": "), value)
    has_line_break = line.contains("\r") | line.contains("\n")
    return when(has_line_break, regexp_replace(line, r"[\r\n]+", " ")).otherwise(line)


def _read_files(schema: pa.Schema, batches: Batches) -> Batches:
    records, n_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
        with _open_stream(uri) as stream:
            for record in _iter_records(uri, stream):
                records.append(record)
                n_bytes += record["size"]
                if n_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _fetch_payload_batches(batches: Batches) -> Batches:
    with _PayloadReader() as reader:
        for batch in batches:
            rows, payloads, n_bytes = batch.drop_columns("payload_at"), [], 0
            for end, location in enumerate(batch["payload_at"].to_pylist(), 1):
                payloads.append(location and reader.read(**location))
                n_bytes += len(payloads[-1] or b"")
                if n_bytes >= _BYTES_PER_BATCH or end == len(rows):
                    chunk = rows[end - len(payloads) : end]
                    yield chunk.append_column(
                        "payload", pa.array(payloads, pa.binary())
                    )
                    payloads, n_bytes = [], 0


class _PayloadReader(ExitStack):
    """Reads payloads from sorted locations, caching the last one for repeated reads."""

    _file = None

    def read(self, file: str, offset: int, length: int) -> bytes:
        if file != self._file:
            self.close()
            self._file, self._stream, self._end = (
                file,
                self.enter_context(_open_stream(file)),
                0,
            )
        if offset >= self._end:
            for start in range(self._end, offset, _BYTES_PER_READ):
                self._stream.read(min(offset - start, _BYTES_PER_READ))
            self._payload, self._end = (
                _read_up_to(self._stream, length),
                offset + length,
            )
        if len(self._payload) != length:
            raise OSError(f"{file} has changed since its records were read")
        return self._payload


@contextmanager
def _open_stream(uri: str) -> Iterator[io.BufferedReader]:
    fs, path = resolve_file_system(uri)
    is_gzip = path.endswith(".gz")
    with fs.open_input_stream(
        path, compression=None if is_gzip else "detect"
    ) as stream:
        yield io.BufferedReader(_TolerantGzipReader(stream) if is_gzip else stream)


class _TolerantGzipReader(io.RawIOBase):
    """A gzip reader that treats corrupt data as EOF. File system errors still propagate."""

    def __init__(self, stream: pa.NativeFile):
        self._source = gzip.GzipFile(fileobj=stream, mode="rb")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._source.readinto1(buffer)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            self._source = io.BytesIO()
            return 0


def _read_up_to(stream: io.BufferedReader, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a wrong declared length cannot over-allocate."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BYTES_PER_READ))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _iter_records(uri: str, stream: io.BufferedReader) -> Iterator[dict]:
    offset = 0
    while warc_header := stream.readline(_BYTES_PER_READ):
        if not warc_header.startswith(b"WARC/"):
            offset += len(warc_header)
            continue
        while (
            line := stream.readline(max(_BYTES_PER_READ - len(warc_header), 0))
        ).strip():
            warc_header += line
        length_match = _CONTENT_LENGTH.search(warc_header)
        length = int(length_match[1]) if length_match else 0
        block = _read_up_to(stream, length) if length <= MAX_RECORD_BYTES else b""
        offset += len(warc_header) + len(line) + len(block)
        if len(block) < length or not line:
            warc_header += b"\r\nWARC-Truncated: unspecified"
        record = _parsed(warc_header, block)
        record["payload_at"] = (
            uri,
            offset - len(record["payload"]),
            len(record["payload"]),
        )
        yield record


def _parsed(warc_header: bytes, block: bytes) -> dict:
    """Parse a record into its columns and ``size``. Duplicate WARC fields keep the first value."""
    fields = {
        name.lower(): value
        for name, value in reversed(_parse_header_fields(warc_header, "utf-8"))
    }
    http_header = (
        header_match[0] if (header_match := _HTTP_HEADER_BLOCK.match(block)) else b""
    )
    return {column: fields.get(name) for column, name in _WARC_FIELDS.items()} | {
        "status": (
            int(status_match[1])
            if (status_match := _STATUS.match(http_header))
            else None
        ),
        "headers": _parse_header_fields(http_header, "latin-1"),
        "payload": block[len(http_header) :],
        "size": len(warc_header) + len(block),
    }


def _parse_header_fields(header_block: bytes, encoding: str) -> list[tuple[str, str]]:
    """Parse ``name: value`` header lines in order, unfolding the rare continuation lines."""
    if b"\n " in header_block or b"\n\t" in header_block:
        header_block = _LINE_FOLD.sub(b" ", header_block)
    return _FIELD.findall(header_block.decode(encoding, "replace"))
