"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from furlong import Store
from furlong.analytics import queries as analytics
from furlong.cleaning.meetings import clean_meetings
from furlong.cleaning.races import clean_races
from furlong.cleaning.runners import clean_runners
from furlong.ingest import feed
from furlong.schemas import HORSE_RESULTS, LANDED_FEED, MEETINGS, RACE_DETAILS, RACES
from furlong.sources.scratch import stage


@pytest.fixture
def read(spark, awkward_dir):
    return Store(spark, awkward_dir).read


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def plan_node_names(plan: str) -> list[str]:
    """Return the plan's node names in bottom-up order, starting with the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def columns_read(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_meeting_and_runner_cleaning_are_plain_projections(read, plan_of):
    for cleaned_df in (
        clean_meetings(read(MEETINGS)),
        clean_runners(read(HORSE_RESULTS)),
    ):
        assert set(plan_node_names(plan_of(cleaned_df))) == {
            "Scan",
            "ColumnarToRow",
            "Project",
        }


def test_race_cleaning_uses_no_python_udfs(read, plan_of):
    assert not re.search(
        "Python|Arrow|Pandas", plan_of(clean_races(read(RACES), read(RACE_DETAILS)))
    )


def test_feed_body_is_parsed_once_and_never_shuffled(read, plan_of):
    plan = plan_of(feed.select_final_attempts(feed.decode_responses(read(LANDED_FEED))))
    before_shuffle, after_shuffle = plan.split(") Exchange")
    assert before_shuffle.count("parseJson") == 1
    assert "body#" not in after_shuffle
    assert "GreaterThanOrEqual(feed_date,2015-01-01)" in plan


def test_price_calibration_prunes_unused_columns(spark, awkward_dir, plan_of):
    assert columns_read(plan_of(analytics.price_calibration(spark, awkward_dir))) == {
        "race_id",
        "finish_position",
        "sp",
    }
