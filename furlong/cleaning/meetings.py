"""Clean the meetings table in a single projection, without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, when

from furlong.cleaning.blanks import blanks_to_null
from furlong.functions.dates import parse_iso_timestamp, parse_iso_date
from furlong.functions.text import strip
from furlong.schemas import MEETINGS, Table, override_types
from furlong.sources.store import Store

CLEAN_MEETINGS = Table(
    "clean_meetings",
    override_types(MEETINGS.schema, "date_utc date, weather_last_updated timestamp"),
    MEETINGS.key,
)

_LOWERCASE_COLUMNS = [
    "name",
    "time_group",
    "state",
    "country",
    "rail_position",
    "meeting_type",
    "meeting_category",
]


def clean_meetings(meetings: DataFrame) -> DataFrame:
    """Lowercase the descriptive columns and parse the meeting date and weather report timestamp."""
    comments = col("track_comments")
    return blanks_to_null(meetings).withColumns(
        {
            **{name: lower(name) for name in _LOWERCASE_COLUMNS},
            "address": lower(strip("address")),
            "track_comments": when(comments == "N/A", "no comments").otherwise(
                lower(comments)
            ),
            "date_utc": parse_iso_date("date_utc"),
            "weather_last_updated": parse_iso_timestamp("weather_last_updated"),
        }
    )


def publish_meetings(raw_store: Store, clean_store: Store) -> DataFrame:
    """Overwrite and return the clean meetings table. The two stores may be the same."""
    return clean_store.publish(CLEAN_MEETINGS, clean_meetings(raw_store.read(MEETINGS)))
