"""Example-based and idempotency tests for the feed load, pending loads and request manifests."""

from datetime import date

import pytest

from furlong import Period, Store
from furlong.expected import get_expected_sql
from furlong.ingest import error_log, feed, loads, manifests, queries
from furlong.ingest.rejects import FEED_REJECTS
from furlong.schemas import (
    ERROR_LOG,
    HORSE_RESULTS,
    LANDED_FEED,
    MEETINGS,
    RACE_LOADS,
    RACES,
    RUNNER_LOADS,
)
from tests.documents import feed_body
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    collect_rows,
    run_sql,
    write_tables,
)

VALID_FEED_BODY = feed_body({"id": 1, "events": [{"id": 11}, {"id": 12}]}, {"id": 2})
EMPTY_FIRST_GROUP_BODY = '{"data": {"meetingsGrouped": [{"group": "australia"}, {"group": "Australia", "meetings": [{}]}]}}'

# Case name -> (synthetic response bodies in attempt order, expected final attempt, expected outcome).
RUN_CASES = {
    "good": ([VALID_FEED_BODY], 1, "loaded"),
    "cut short": ([VALID_FEED_BODY[:-1]], 1, "bad_json"),
    "white space after the object": ([f"{VALID_FEED_BODY} \r\n"], 1, "loaded"),
    "text after the object": (
        [
            VALID_FEED_BODY + suffix
            for suffix in (',"end"] junk', "]", ",1", " {}", " x")
        ],
        5,
        "bad_json",
    ),
    "errors beside data": ([feed_body({"id": 1}, errors=[{}])], 1, "api_errors"),
    "an empty list of errors": ([feed_body({"id": 1}, errors=[])], 1, "loaded"),
    "no body": ([None], 1, "group_missing"),
    "upper-case group": ([feed_body({"id": 1}, group="AUSTRALIA")], 1, "loaded"),
    "padded group": ([feed_body({"id": 1}, group=" Australia")], 1, "group_missing"),
    "only the first group counts": ([EMPTY_FIRST_GROUP_BODY], 1, "meetings_empty"),
    "null meeting": ([feed_body({"id": 1}, None)], 1, "null_object"),
    "null country": ([feed_body({"venue": {"country": None}})], 1, "null_object"),
    "null track condition": (
        [feed_body({"events": [{"trackCondition": None}]})],
        1,
        "null_object",
    ),
    "null scalar": ([feed_body({"id": 1, "name": None, "venue": {}})], 1, "loaded"),
    "a retry rescues": (["{", VALID_FEED_BODY, VALID_FEED_BODY], 2, "loaded"),
    "no retry rescues a null object": (
        [feed_body({"events": None}), VALID_FEED_BODY],
        1,
        "null_object",
    ),
    "a sixth attempt is ignored": (
        ["{"] * 4 + ["", VALID_FEED_BODY],
        5,
        "group_missing",
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark) -> dict[str, dict]:
    landed_rows = [
        {
            "feed_date": date(2020, 1, 4),
            "landed_at": at(minute),
            "attempt": attempt,
            "status": 500,
            "body": body,
        }
        for minute, (bodies, _, _) in enumerate(RUN_CASES.values())
        for attempt, body in enumerate(bodies, start=1)
    ]
    runs_df = feed.select_final_attempts(
        feed.decode_responses(make_dataframe(spark, LANDED_FEED, landed_rows))
    )
    return dict(
        zip(
            RUN_CASES,
            collect_rows(feed.summarise_runs(runs_df).orderBy("landed_at")),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", RUN_CASES)
def test_run_final_attempt_and_outcome(verdicts, name):
    assert (verdicts[name]["attempt"], verdicts[name]["outcome"]) == RUN_CASES[name][1:]


def test_run_summary_reports_counts_or_groups_seen(verdicts):
    assert (verdicts["good"]["meeting_count"], verdicts["good"]["race_count"]) == (2, 2)
    groups_seen = [
        verdicts[name]["groups_seen"] for name in ("good", "no body", "padded group")
    ]
    assert groups_seen == [None, [], ["International", " Australia"]]


def test_feed_load_is_idempotent_and_rejects_parse_as_log_lines(spark, awkward_dir):
    store = Store(spark, awkward_dir).sandbox()
    feed.load_feed(store)
    initial_rows = {
        table.name: collect_rows(store.read(table))
        for table in (MEETINGS, RACES, FEED_REJECTS)
    }
    feed.load_feed(store)
    for table in (MEETINGS, RACES, FEED_REJECTS):
        assert_same_rows(store.read(table), initial_rows[table.name])

    log_df = store.read(FEED_REJECTS).selectExpr(
        "0L AS line_id", "message AS line_text"
    )
    assert_same_rows(
        error_log.parse_failures(log_df).select("stage", "unit", "tries"),
        store.read(FEED_REJECTS).select("stage", "unit", "tries"),
    )


def test_rejected_run_reports_api_errors_and_loads_with_higher_attempt_limit(
    spark, tmp_path
):
    error_body = feed_body(
        {"id": 1}, errors=[{"message": "PersistedQueryNotFound", "path": []}, "busy"]
    )
    run_key = {"feed_date": date(2020, 1, 4), "landed_at": at(0)}
    landed_rows = [
        run_key | {"attempt": 5, "body": error_body},
        run_key | {"attempt": 6, "body": VALID_FEED_BODY},
    ]
    store = Store(spark, write_tables(tmp_path, landed_feed=landed_rows))
    feed.load_feed(store)
    [reject] = collect_rows(store.read(FEED_REJECTS))
    assert (
        reject["message"]
        == 'Error on 2020-01-04 after 5 tries: api_errors ["PersistedQueryNotFound","busy"]'
    )
    assert store.read(RACES).isEmpty()
    feed.load_feed(store, attempts=6)
    assert store.read(RACES).count() == 2


def test_feed_validation_filters_by_period(spark, awkward_dir):
    runs_df = feed.validate_feed(
        Store(spark, awkward_dir).sandbox(), Period(date(2019, 7, 31), date(2019, 8, 1))
    )
    assert {row.feed_date for row in runs_df.collect()} == {
        date(2019, 7, 31),
        date(2019, 8, 1),
    }


@pytest.mark.parametrize(
    ("apply", "source", "target", "query"),
    [
        (loads.apply_race_loads, RACE_LOADS, RACES, queries.insert_races_if_absent),
        (loads.apply_runner_loads, RUNNER_LOADS, HORSE_RESULTS, queries.upsert_runners),
    ],
    ids=["races", "runners"],
)
def test_incremental_and_replayed_loads_produce_same_table(
    spark, awkward_dir, apply, source, target, query
):
    store = Store(spark, awkward_dir).sandbox()
    pending_df = store.read(source)
    expected = run_sql(awkward_dir, get_expected_sql(query))
    apply(store, pending_df.filter(pending_df.landed_at < at(3)))
    apply(store, pending_df.filter(pending_df.landed_at >= at(3)))
    assert_same_rows(store.read(target), expected)
    apply(store)
    assert_same_rows(store.read(target), expected)


def test_race_loads_without_an_id_are_quarantined_once(spark, awkward_dir):
    store = Store(spark, awkward_dir).sandbox()
    for _ in range(2):
        loads.apply_race_loads(store)
    expected = run_sql(
        awkward_dir,
        "SELECT DISTINCT * FROM race_loads WHERE coalesce(race_id, '') = ''",
    )
    assert expected
    assert_same_rows(store.read(loads.QUARANTINED_RACE_LOADS), expected)


def test_error_log_load_is_idempotent(spark, awkward_dir):
    store = Store(spark, awkward_dir).sandbox()
    for _ in range(2):
        error_log.load_error_log(store)
    assert_same_rows(
        store.read(error_log.LOGGED_FAILURES),
        error_log.parse_failures(store.read(ERROR_LOG)),
    )


def test_reversed_period_produces_no_requests(spark):
    reversed_period = Period(date(2020, 1, 5), date(2020, 1, 1))
    assert manifests.feed_requests(
        make_dataframe(spark, LANDED_FEED, []), reversed_period, "hash"
    ).isEmpty()
