"""Ingest a landing folder with one raw HTML file per fetch into the ``landed_pages`` table.

File paths end in ``meeting=<id>/race=<id>/<page kind>_<landing time>_<attempt>_<status>.html``, for example
``meeting=17/race=1702/form_20250902T000220.578000Z_1_200.html``. IDs and page kinds are URL-encoded, and the
status of a failed connection is ``none``.
"""

import codecs
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, regexp_extract, try_url_decode, when

from furlong.schemas import LANDED_PAGES, build_schema
from furlong.sources.landing import (
    LANDING_TIME_PATTERN,
    ingest_files,
    parse_landing_time,
    skipped_files_table,
)
from furlong.sources.store import Store

SKIPPED_FILES = skipped_files_table("skipped_page_files")

_PATH_PATTERN = rf"/meeting=([^/]*)/race=([^/]*)/([^/]*)_({LANDING_TIME_PATTERN})_(-?[0-9]+)_(-?[0-9]+|none)\.html\z"

_BYTE_ORDER_MARKS = {
    "utf-8": codecs.BOM_UTF8,
    "utf-16le": codecs.BOM_UTF16_LE,
    "utf-16be": codecs.BOM_UTF16_BE,
}

# Match browser behavior: map the five undefined bytes to the control characters with the same code points.
_WINDOWS_1252 = "".join(
    bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in range(256)
)


def decode_page(content: bytes) -> tuple[str, str]:
    """Detect the encoding and return ``(encoding, text)``. If a BOM is present, invalid bytes become U+FFFD."""
    for encoding, bom in _BYTE_ORDER_MARKS.items():
        if content.startswith(bom):
            return encoding, content[len(bom) :].decode(encoding, "replace")
    try:
        return "utf-8", content.decode()
    except UnicodeDecodeError:
        return (
            "windows-1252",
            codecs.charmap_decode(content, "strict", _WINDOWS_1252)[0],
        )


def _decode_files(files: DataFrame) -> DataFrame:
    """Spark's own ``decode`` does not offer windows-1252, and fails on a malformed file."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            encodings, pages = zip(
                *map(decode_page, batch["content"].to_pylist()), strict=True
            )
            with_encoding = batch.drop_columns("content").append_column(
                "encoding", pa.array(encodings)
            )
            yield with_encoding.append_column("html", pa.array(pages))

    with_size = files.withColumn("file_bytes", length("content").cast("bigint"))
    return with_size.mapInArrow(
        decode_batches, build_schema(with_size.drop("content").schema, "encoding, html")
    )


def land_page_files(store: Store, folder: str) -> DataFrame:
    """Append new pages from the folder to ``landed_pages`` and record any skipped files.

    Returns metadata for each ingested file: its size, encoding, and the length and SHA-256 hash of its HTML.
    """

    def extract_group(group: int) -> Column:
        return when(
            col("path").rlike(_PATH_PATTERN),
            regexp_extract("path", _PATH_PATTERN, group),
        )

    path_columns = {
        "meeting_id": try_url_decode(extract_group(1)),
        "race_id": try_url_decode(extract_group(2)),
        "page_kind": try_url_decode(extract_group(3)),
        "landed_at": parse_landing_time(extract_group(4)),
        "attempt": extract_group(5).try_cast("int"),
        "status": extract_group(6).try_cast("int"),
    }
    pages = ingest_files(
        store, folder, LANDED_PAGES, SKIPPED_FILES, path_columns, _decode_files
    )
    return pages.selectExpr(
        *path_columns,
        "file_bytes",
        "encoding",
        "bigint(length(html)) AS html_length",
        "sha2(html, 256) AS html_sha256",
    )
