"""Load the daily JSON feed into ``meetings`` and ``races``.

A *run* is the set of attempts made by one fetch for one date. Responses are decoded map-side, so raw bodies
are never shuffled. One attempt is then selected per run, and the resulting rows are deduplicated by key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    expr,
    format_string,
    get,
    lit,
    lower,
    posexplode,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StringType, VariantType

from furlong.functions.documents import parse_json_object
from furlong.functions.numbers import integer, number
from furlong.ingest.rejects import FEED_REJECTS, as_rejects
from furlong.operators.precedence import keep_first
from furlong.period import FULL_HISTORY, Period
from furlong.schemas import (
    LANDED_FEED,
    MAX_ATTEMPTS,
    MEETINGS,
    RACES,
    Table,
    build_schema,
)
from furlong.sources.raw_tables import build_raw_inserts
from furlong.sources.scratch import stage
from furlong.sources.store import Store, insert_if_absent

DEFAULT_GROUP = "australia"

RUN = ["feed_date", "landed_at"]

# The feed fields to load. Leaf values are read as strings because the feed mixes 1200 and "1200".
_EVENT_SCHEMA = build_schema(
    "id, slug, eventNumber, name, distance, eventClass, groupType, trackType, startTime, endTime",
    "placeWinners",
    trackCondition=build_schema("overall, rating, surface"),
    isAbandoned=VariantType(),
)
_MEETING_SCHEMA = build_schema(
    "id, name, slug, meetingDateUtc, timeGroup, state, railPosition, trackComments, penetrometer",
    "meetingType, meetingCategory, totalPrizeMoney",
    venue=build_schema("address, weatherLastUpdated", country=build_schema("name")),
    events=ArrayType(_EVENT_SCHEMA),
)
_GROUPS_SCHEMA = "array<struct<group: string>>"

RESPONSE_SCHEMA = build_schema(
    "feed_date date, landed_at timestamp, attempt int, outcome",
    groups_seen=ArrayType(StringType()),
    errors=ArrayType(StringType()),
    meetings=ArrayType(_MEETING_SCHEMA),
)


def _is_explicit_null_sql(value_sql: str, path_format_args: str) -> str:
    """Build a SQL predicate for an explicit JSON null, which only a variant can distinguish from a missing key.

    Spark copies every variant it extracts, so the document is checked only when the decoded value is null.
    """
    return f"({value_sql} IS NULL AND is_variant_null(try_variant_get(document, listing || format_string({path_format_args}))))"


# Detects an explicit null where an object or array is expected.
_HAS_NULL_OBJECT_SQL = f"""
    array_contains(transform(meetings, (meeting, m) ->
        {_is_explicit_null_sql("meeting", "'[%s]', m")}
        OR {_is_explicit_null_sql("meeting.venue", "'[%s].venue', m")}
        OR {_is_explicit_null_sql("meeting.venue.country", "'[%s].venue.country', m")}
        OR {_is_explicit_null_sql("meeting.events", "'[%s].events', m")}
        OR array_contains(transform(meeting.events, (event, e) ->
            {_is_explicit_null_sql("event", "'[%s].events[%s]', m, e")}
            OR {_is_explicit_null_sql("event.trackCondition", "'[%s].events[%s].trackCondition', m, e")}), true)), true)"""

_OUTCOME_SQL = f"""
    CASE
        WHEN document IS NULL THEN 'bad_json'
        WHEN to_json(try_variant_get(document, '$.errors')) NOT IN ('null', '[]', '{{}}', '""')
            THEN 'api_errors'
        WHEN listing IS NULL THEN 'group_missing'
        WHEN coalesce(array_size(meetings), 0) = 0 THEN 'meetings_empty'
        WHEN {_HAS_NULL_OBJECT_SQL} THEN 'null_object'
        ELSE 'loaded'
    END"""

# Extracts API errors, such as an expired query hash: each error's message, falling back to the full error.
_ERRORS_SQL = """
    transform(
        coalesce(try_variant_get(document, '$.errors', 'array<variant>'), array(try_variant_get(document, '$.errors'))),
        error -> coalesce(try_variant_get(error, '$.message', 'string'), try_cast(error AS string)))"""

# The fetcher stops retrying once a response lists meetings, even if they contain a null object.
IS_TERMINAL_OUTCOME_SQL = "outcome IN ('loaded', 'null_object')"

_WRITE_ORDER = ["landed_at", "feed_date", "meeting_position", "event_position"]


def decode_responses(
    landed_feed: DataFrame,
    period: Period | None = FULL_HISTORY,
    group: str = DEFAULT_GROUP,
    attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Decode each run's first ``attempts`` responses into ``outcome`` and ``meetings``, filtered to ``period`` if given.

    Only the first group matching ``group`` (case-insensitive) is read. The HTTP status is ignored
    because the feed reports failures in the response body.
    """
    eligible_attempts = landed_feed.filter(col("attempt").between(1, attempts))
    responses = (
        eligible_attempts.filter(period.contains("feed_date"))
        if period
        else eligible_attempts
    )
    meetings_type = ArrayType(_MEETING_SCHEMA).simpleString()

    def get_matching_group_path(candidate: Column, index: Column) -> Column:
        is_target_group = lower(candidate["group"]) == group.lower()
        return when(
            is_target_group, format_string("$.data.meetingsGrouped[%s].meetings", index)
        )

    return (
        responses.withColumn("document", parse_json_object("body"))
        .withColumn(
            "groups",
            try_variant_get("document", "$.data.meetingsGrouped", _GROUPS_SCHEMA),
        )
        .withColumn(
            "listing",
            get(array_compact(transform("groups", get_matching_group_path)), 0),
        )
        .withColumn(
            "meetings", try_variant_get("document", col("listing"), meetings_type)
        )
        .withColumn("outcome", expr(_OUTCOME_SQL))
        .selectExpr(
            *LANDED_FEED.key,
            "outcome",
            "if(outcome = 'group_missing', coalesce(groups.group, array()), NULL) AS groups_seen",
            f"if(outcome = 'api_errors', {_ERRORS_SQL}, NULL) AS errors",
            "if(outcome = 'loaded', meetings, NULL) AS meetings",
        )
    )


def select_final_attempts(responses: DataFrame) -> DataFrame:
    """Select one response per run: the first attempt that lists meetings, or the last attempt if none does.

    The fetcher stops at the first such attempt, so later attempts are ignored even if it contains a null object.
    """
    return keep_first(
        responses,
        RUN,
        [
            expr(f"NOT {IS_TERMINAL_OUTCOME_SQL}"),
            expr(f"if({IS_TERMINAL_OUTCOME_SQL}, attempt, -attempt)"),
        ],
    )


def summarise_runs(runs: DataFrame) -> DataFrame:
    """Return each run's final attempt, outcome, and meeting and race counts (zero unless it loaded)."""
    return runs.selectExpr(
        *LANDED_FEED.key,
        "outcome",
        "groups_seen",
        "coalesce(array_size(meetings), 0) AS meeting_count",
        "coalesce(array_size(flatten(array_compact(meetings.events))), 0) AS race_count",
    )


def _explode_meetings(responses: DataFrame) -> DataFrame:
    return responses.select(
        *LANDED_FEED.key, posexplode("meetings").alias("meeting_position", "meeting")
    )


def extract_meeting_rows(responses: DataFrame) -> DataFrame:
    """Flatten each meeting into a raw row, with its source response key and array position."""
    return (
        _explode_meetings(responses)
        .withColumns(
            {
                "event_position": lit(None).cast("int"),
                "meeting_id": expr("meeting.id"),
                "name": expr("meeting.name"),
                "slug": expr("meeting.slug"),
                "date_utc": expr("meeting.meetingDateUtc"),
                "time_group": expr("meeting.timeGroup"),
                "address": expr("meeting.venue.address"),
                "state": expr("meeting.state"),
                "country": expr("meeting.venue.country.name"),
                "rail_position": expr("meeting.railPosition"),
                "track_comments": expr("meeting.trackComments"),
                "penetrometer": number("meeting.penetrometer"),
                "weather_last_updated": expr("meeting.venue.weatherLastUpdated"),
                "meeting_type": expr("meeting.meetingType"),
                "meeting_category": expr("meeting.meetingCategory"),
                "meeting_total_prize": number("meeting.totalPrizeMoney"),
            }
        )
        .drop("meeting")
    )


def extract_race_rows(responses: DataFrame) -> DataFrame:
    """Flatten each event into a raw race row, with its source response key and array positions."""
    events = _explode_meetings(responses).select(
        *LANDED_FEED.key,
        "meeting_position",
        col("meeting.id").alias("meeting_id"),
        posexplode("meeting.events").alias("event_position", "event"),
    )
    return events.withColumns(
        {
            "race_id": expr("event.id"),
            "slug": expr("event.slug"),
            "event_number": expr("event.eventNumber"),
            "name": expr("event.name"),
            "distance": integer("event.distance"),
            "event_class": expr("event.eventClass"),
            "group_type": expr("event.groupType"),
            "track_type": expr("event.trackType"),
            "start_time": expr("event.startTime"),
            "end_time": expr("event.endTime"),
            "track_condition_overall": expr("event.trackCondition.overall"),
            "track_condition_rating": expr("event.trackCondition.rating"),
            "track_condition_surface": expr("event.trackCondition.surface"),
            "is_abandoned": expr(
                "decode(to_json(event.isAbandoned), 'true', true, 'false', false)"
            ),
            "place_winners": integer("event.placeWinners"),
        }
    ).drop("event")


def get_earliest_records(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate extracted meeting or race rows to the earliest record per id, dropping rows without an id."""
    return keep_first(df.filter(col(table.key[0]) != ""), table.key, _WRITE_ORDER)


def feed_rejects(runs: DataFrame) -> DataFrame:
    """Build one reject per failed run, and one per meeting or event that is missing an id in a loaded run."""
    missing_id_paths_sql = """
        flatten(transform(meetings, (meeting, m) -> array_compact(array_prepend(
            transform(coalesce(meeting.events.id, array()), (id, e) ->
                if(id != '', NULL, format_string('meetings[%d].events[%d]', m, e))),
            if(meeting.id != '', NULL, format_string('meetings[%d]', m))))))"""
    failures = runs.selectExpr(
        *RUN,
        "groups_seen",
        "errors",
        "attempt AS tries",
        "if(outcome = 'loaded', 'missing_id', outcome) AS reason",
        f"explode(if(outcome = 'loaded', {missing_id_paths_sql}, array(''))) AS item",
    )
    detail_parts_sql = (
        "'at ' || nullif(item, ''), 'among ' || to_json(groups_seen), to_json(errors)"
    )
    detail = expr(f"concat_ws(' ', reason, {detail_parts_sql})")
    unit = col("feed_date").cast("string")
    return as_rejects(failures, "feed", unit=unit, item=col("item"), detail=detail)


def _stage_final_attempts(
    store: Store, period: Period, group: str, attempts: int
) -> DataFrame:
    return stage(
        select_final_attempts(
            decode_responses(
                store.read(LANDED_FEED, spread=True), period, group, attempts
            )
        )
    )


def validate_feed(
    store: Store,
    period: Period = FULL_HISTORY,
    group: str = DEFAULT_GROUP,
    attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Record the period's rejects without loading meetings or races, and return the ``summarise_runs`` output."""
    runs = _stage_final_attempts(store, period, group, attempts)
    store.commit(insert_if_absent(FEED_REJECTS, feed_rejects(runs)))
    return summarise_runs(runs)


def load_feed(
    store: Store,
    period: Period = FULL_HISTORY,
    group: str = DEFAULT_GROUP,
    attempts: int = MAX_ATTEMPTS,
) -> None:
    """Insert the period's new meetings, races and rejects in one commit, keeping the first write for each key."""
    runs = _stage_final_attempts(store, period, group, attempts)
    records_by_table = {
        "meetings": get_earliest_records(extract_meeting_rows(runs), MEETINGS),
        "races": get_earliest_records(extract_race_rows(runs), RACES),
    }
    store.commit(
        *build_raw_inserts(store, records_by_table),
        insert_if_absent(FEED_REJECTS, feed_rejects(runs)),
    )
