"""Test the cost of processing one batch of feed responses, using synthetic responses."""

import json
from datetime import date

from furlong.ingest.feed import DEFAULT_GROUP, decode_responses
from furlong.period import FULL_HISTORY
from furlong.schemas import LANDED_FEED, MAX_ATTEMPTS, RACES
from furlong.sources.scratch import stage
from furlong.streaming import feed
from tests.support import at, make_dataframe


def make_responses(spark, meetings: list):
    """Build one feed run per meeting, with that meeting as the second entry of the response's second group."""
    base_meeting = {"id": "1", "events": [{"id": "11"}, {"id": "12"}]}
    rows = []
    for minute, meeting in enumerate(meetings):
        groups = [
            {"group": "Elsewhere", "meetings": [None]},
            {"group": "Australia", "meetings": [base_meeting, meeting]},
        ]
        body = json.dumps({"data": {"meetingsGrouped": groups}})
        rows.append(
            {
                "feed_date": date(2020, 1, 4),
                "landed_at": at(minute),
                "attempt": 1,
                "body": body,
            }
        )
    return make_dataframe(spark, LANDED_FEED, rows)


def test_responses_are_staged_once_and_each_id_is_looked_up_once(
    spark, store, monkeypatch
):
    staged = []

    def stage_spy(df):
        staged.append(stage(df))
        return staged[-1]

    monkeypatch.setattr(feed, "stage", stage_spy)
    feed.apply_responses(
        store,
        FULL_HISTORY,
        DEFAULT_GROUP,
        MAX_ATTEMPTS,
        make_responses(spark, [{"id": "2"}] * 5),
    )
    assert sorted(race.race_id for race in store.read(RACES).collect()) == ["11", "12"]
    assert sum("meetings" in df.columns for df in staged) == 1
    assert [df.count() for df in staged if df.columns == ["race_id"]] == [2]


def test_only_explicit_nulls_in_target_group_invalidate_response(spark):
    invalid = [
        None,
        {"venue": None},
        {"venue": {"country": None}},
        {"events": None},
        {"events": [{}, None]},
    ]
    invalid.append({"events": [{}, {"trackCondition": None}]})
    valid = [
        {},
        7,
        {"venue": "x"},
        {"venue": {"country": 1}},
        {"events": {}},
        {"events": [1, {"trackCondition": []}]},
    ]
    decoded = decode_responses(make_responses(spark, invalid + valid)).orderBy(
        "landed_at"
    )
    assert [row.outcome for row in decoded.collect()] == ["null_object"] * len(
        invalid
    ) + ["loaded"] * len(valid)
