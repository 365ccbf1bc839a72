"""Ingest a landing folder with one JSON file per feed response into the ``landed_feed`` table.

Files are named ``<feed date>_<landing time>_<attempt>.json`` and can be in any subfolder, for example
``2020/2020-01-04_20250902T000220.578000Z_1.json``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract

from furlong.functions.dates import parse_iso_date
from furlong.functions.documents import parse_json_object
from furlong.functions.numbers import extract_number
from furlong.schemas import LANDED_FEED
from furlong.sources.landing import (
    LANDING_TIME_PATTERN,
    ingest_files,
    parse_landing_time,
    skipped_files_table,
)
from furlong.sources.store import Store

SKIPPED_FILES = skipped_files_table("skipped_feed_files")

_FILE_NAME_PATTERN = rf"/([0-9-]{{10}})_({LANDING_TIME_PATTERN})_(-?[0-9]+)\.json\z"


def land_feed_files(store: Store, folder: str) -> None:
    """Append new responses from the folder to ``landed_feed`` and record any skipped files."""
    path_columns = {
        "feed_date": parse_iso_date(regexp_extract("path", _FILE_NAME_PATTERN, 1)),
        "landed_at": parse_landing_time(regexp_extract("path", _FILE_NAME_PATTERN, 2)),
        "attempt": extract_number("path", _FILE_NAME_PATTERN, 3, "int"),
    }

    def decode_body(files: DataFrame) -> DataFrame:
        return files.withColumn("body", col("content").cast("string"))

    ingest_files(store, folder, LANDED_FEED, SKIPPED_FILES, path_columns, decode_body)


def describe_responses(landed_feed: DataFrame) -> DataFrame:
    """Return each response's size in bytes, whether it is a JSON object and, if so, its meeting group count."""
    group_count_sql = "array_size(try_variant_get(document, '$.data.meetingsGrouped', 'array<variant>'))"
    return landed_feed.withColumn("document", parse_json_object("body")).selectExpr(
        *LANDED_FEED.key,
        "bigint(octet_length(body)) AS body_bytes",
        "document IS NOT NULL AS is_object",
        f"if(document IS NULL, NULL, coalesce({group_count_sql}, 0)) AS group_count",
    )
