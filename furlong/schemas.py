"""Schemas for the landing and raw tables. Derived tables are defined alongside their jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "binary": BinaryType(),
}


def build_schema(*parts: str | StructType, **nested_types: DataType) -> StructType:
    """Concatenate schemas and ``"name type, ..."`` column specs. The type defaults to string if omitted."""
    fields = []
    for part in parts:
        if isinstance(part, StructType):
            fields += part.fields
            continue
        for column_spec in part.split(","):
            name, _, type_name = column_spec.strip().partition(" ")
            fields.append(StructField(name, _TYPES[type_name or "string"]))
    return StructType(
        fields
        + [StructField(name, data_type) for name, data_type in nested_types.items()]
    )


def override_types(schema: StructType, *column_specs: str) -> StructType:
    """Return the schema with types overridden by ``column_specs``, given in ``build_schema`` syntax."""
    overrides = {column.name: column for column in build_schema(*column_specs)}
    return StructType([overrides.get(column.name, column) for column in schema])


@dataclass(frozen=True)
class Table:
    """A table definition. ``refers_to`` maps foreign keys to parent tables; these are audited but not enforced.

    Data files are sorted by the key, so it should start with the column used for batch lookups. ``partitioned_by``
    names a string partition column, which is visible to readers only if it is included in the schema.
    """

    name: str
    schema: StructType
    key: list[str]
    refers_to: Mapping[str, str] = field(default_factory=dict)
    partitioned_by: str | None = None

    def layout(self) -> dict:
        """Return the JSON-serializable metadata needed to read the table."""
        return {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "partitioned_by": self.partitioned_by,
        }

    @classmethod
    def from_layout(cls, name: str, layout: dict) -> Self:
        return cls(name, **layout | {"schema": StructType.fromJson(layout["schema"])})

    @property
    def stored_schema(self) -> StructType:
        has_hidden_partition = (
            self.partitioned_by and self.partitioned_by not in self.columns
        )
        return (
            build_schema(self.schema, self.partitioned_by)
            if has_hidden_partition
            else self.schema
        )

    @property
    def order(self) -> list[str]:
        return [self.partitioned_by, *self.key] if self.partitioned_by else self.key

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]


MEETINGS = Table(
    "meetings",
    build_schema(
        """meeting_id, name, slug, date_utc, time_group, address, state, country, rail_position,
        track_comments, penetrometer double, weather_last_updated, meeting_type, meeting_category,
        meeting_total_prize double"""
    ),
    key=["meeting_id"],
)

RACES = Table(
    "races",
    build_schema(
        """race_id, meeting_id, slug, event_number, name, distance int, event_class, group_type, track_type,
        start_time, end_time, track_condition_overall, track_condition_rating, track_condition_surface,
        is_abandoned boolean, place_winners int"""
    ),
    key=["race_id"],
    refers_to={"meeting_id": "meetings"},
    partitioned_by="month",
)

RACE_DETAILS = Table(
    "race_details",
    build_schema(
        """race_id, total_prize, first_prize, second_prize, third_prize, winning_time, sectional_time,
        track_rail_info"""
    ),
    key=["race_id"],
    refers_to={"race_id": "races"},
)

# Runner string columns, grouped by the race page section they are parsed from.
RESULT_COLUMNS = """finish_position running_number name barrier age sex trainer jockey weight sire dam
    position_400m position_800m margin sp""".split()
EXTRA_COLUMNS = "flucs sire_all sire_dry sire_wet sire_starts".split()
OVERVIEW_COLUMNS = "form_letters rating last_race best_win".split()
_CONDITION_RECORDS = """jh twelve_month season track distance track_dist firm good soft heavy wet first_up
    second_up third_up class group1 group2 group3 listed clockwise a_clockwise night synthetic
    as_fav""".split()
_CAREER_SUMMARY = "career last_10 prize avg_earn last_win win_percent place_percent tj_win_percent".split()
GRID_COLUMNS = [*_CAREER_SUMMARY, *_CONDITION_RECORDS, "roi"]

# Columns formatted as "starts: wins-seconds-thirds".
RECORD_COLUMNS = ["career", *_CONDITION_RECORDS]

HORSE_RESULTS = Table(
    "horse_results",
    build_schema(
        "meeting_id, race_id",
        *RESULT_COLUMNS,
        *EXTRA_COLUMNS,
        *OVERVIEW_COLUMNS,
        *GRID_COLUMNS
    ),
    key=["race_id", "running_number"],
    refers_to={"meeting_id": "meetings", "race_id": "races"},
)

RAW_TABLES = (MEETINGS, RACES, RACE_DETAILS, HORSE_RESULTS)

LANDED_FEED = Table(
    "landed_feed",
    build_schema("feed_date date, landed_at timestamp, attempt int, status int, body"),
    key=["feed_date", "landed_at", "attempt"],
)

LANDED_PAGES = Table(
    "landed_pages",
    build_schema(
        "meeting_id, race_id, page_kind, landed_at timestamp, attempt int, status int, html"
    ),
    key=["race_id", "page_kind", "landed_at", "attempt"],
)

# Default limit on fetch attempts. Attempts beyond it are unexpected and are not loaded.
MAX_ATTEMPTS = 5

# Pending writes carry these two metadata columns and are applied in WRITE_ORDER.
LOAD_METADATA = build_schema("load_id bigint, landed_at timestamp")
WRITE_ORDER = ["landed_at", "load_id"]

RACE_LOADS = Table(
    "race_loads", build_schema(LOAD_METADATA, RACES.schema), key=["load_id"]
)
RUNNER_LOADS = Table(
    "runner_loads", build_schema(LOAD_METADATA, HORSE_RESULTS.schema), key=["load_id"]
)

ERROR_LOG = Table(
    "error_log", build_schema("line_id bigint, line_text"), key=["line_id"]
)
