"""Read and parse WARC records (ISO 28500)."""

import io
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.support.tasks import Rows, map_rows

_HEADER_TERMINATOR = "\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HEADER_FIELD_PATTERN = r"\r\n([^:\r\n]+):[ \t]*([^\r\n]*)"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc` or `.warc.gz` files at `path` into one `(record)` row per record.

    Each file is streamed by a single task, which holds one record at a time.
    """

    def read_files(files: Rows) -> Rows:
        for (uri,) in files:
            file_system, file_path = FileSystem.from_uri(uri)
            with file_system.open_input_stream(
                file_path, compression="detect"
            ) as stream:
                yield from (
                    (record,) for record in _split_records(io.BufferedReader(stream))
                )

    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return map_rows(files, read_files, "record binary")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary `record` column using built-in functions. Other columns are dropped.

    Returns `record_id`, `warc_type`, `url`, `fetched_at`, `profile` and `truncated` from the WARC
    header, and `status`, `headers` and `payload` from the enclosed HTTP message. `headers` lists
    `(name, value)` in order, with lower-case names. Missing or malformed fields are null.
    """
    # These functions compare bytes, so the casts to text and back never alter a binary payload.
    text = F.col("record").cast("string")
    with_headers = records.select(
        "record",
        F.substring_index(text, _HEADER_TERMINATOR, 1).alias("warc_head"),
        F.octet_length(F.substring_index(text, _HEADER_TERMINATOR, 2)).alias(
            "heads_bytes"
        ),
    )
    block_offset = F.octet_length("warc_head") + len(_HEADER_TERMINATOR)
    payload_offset = F.col("heads_bytes") + len(_HEADER_TERMINATOR)
    http_header = F.substring(
        "record", block_offset + 1, F.col("heads_bytes") - block_offset
    )
    block_bytes = F.least(
        _extract_warc_field("Content-Length").try_cast("int"), F.length("record")
    )
    payload_bytes = F.greatest(block_bytes, F.lit(0)) + block_offset - payload_offset
    return with_headers.withColumn(
        "http_head", F.decode(http_header, "ISO-8859-1")
    ).select(
        _extract_warc_field("WARC-Record-ID").alias("record_id"),
        F.lower(_extract_warc_field("WARC-Type")).alias("warc_type"),
        F.btrim(_extract_warc_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
        _extract_warc_field("WARC-Date").try_cast("timestamp").alias("fetched_at"),
        F.btrim(_extract_warc_field("WARC-Profile"), F.lit("<>")).alias("profile"),
        _extract_warc_field("WARC-Truncated").isNotNull().alias("truncated"),
        F.regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})\b", 1)
        .try_cast("int")
        .alias("status"),
        _parse_http_headers(F.col("http_head")).alias("headers"),
        F.substring("record", payload_offset + 1, payload_bytes).alias("payload"),
    )


def _extract_warc_field(name: str) -> Column:
    value = F.regexp_extract("warc_head", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def _parse_http_headers(raw_headers: Column) -> Column:
    unfolded = F.regexp_replace(raw_headers, r"\r\n[ \t]+", " ")
    return F.zip_with(
        F.regexp_extract_all(unfolded, F.lit(_HEADER_FIELD_PATTERN), 1),
        F.regexp_extract_all(unfolded, F.lit(_HEADER_FIELD_PATTERN), 2),
        lambda name, value: F.struct(
            F.lower(name).alias("name"), F.rtrim(value).alias("value")
        ),
    )


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split by `Content-Length`, so an archive nested in a payload is not mistaken for records."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        lines = [line]
        while line.strip():
            lines.append(line := stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        yield header + stream.read(
            int(length_match[1]) if length_match else 0
        ) + _HEADER_TERMINATOR.encode()
