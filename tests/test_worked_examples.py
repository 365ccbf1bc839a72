"""Test the analysis and audit queries on small synthetic datasets with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from furlong.catalog import all_queries
from tests.documents import feed_body
from tests.support import assert_same_rows, at, write_tables

QUERIES = all_queries()


def day(offset: int) -> date:
    """Return the date `offset` days after the start of the 2020 season."""
    return date(2020, 8, 1) + timedelta(offset)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def runners(columns: str, *rows: tuple) -> list[dict]:
    """Build runner rows, defaulting to meeting 0, one race per meeting and sequential running numbers."""
    return [
        {
            "meeting_id": "0",
            "race_id": row.get("meeting_id", "0"),
            "running_number": f"{number:03d}",
        }
        | row
        for number, row in enumerate(table(columns, *rows))
    ]


def make_meetings(*days: int) -> list[dict]:
    """Build one meeting per day at the same venue, using the day offset as the meeting ID."""
    return [
        {
            "meeting_id": str(offset),
            "date_utc": str(day(offset)),
            "name": "River",
            "state": "VIC",
        }
        for offset in days
    ]


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query(
        name: str,
        columns: str,
        expected: list[tuple],
        where: str = "true",
        **tables: list[dict],
    ) -> None:
        result_df = QUERIES[name](
            spark,
            write_tables(tmp_path / name, **{"meetings": make_meetings(0), **tables}),
        )
        assert_same_rows(
            result_df.filter(where).select(*columns.split()), table(columns, *expected)
        )

    return assert_query


def test_new_campaign_requires_gap_of_at_least_84_days(expect):
    results = runners(
        "meeting_id name finish_position",
        ("0", "A", "FF"),
        ("83", "a", "1st"),
        ("167", "A", "4th"),
    )
    expected = [
        (1, day(0), day(83), 2, 1, None, None),
        (2, day(167), day(167), 1, 0, 4, 84),
    ]
    columns = "campaign first_day last_day starts wins first_up_place rest_days"
    expect(
        "horse_campaigns",
        columns,
        expected,
        horse_results=results,
        meetings=make_meetings(0, 83, 167),
    )


def test_form_history_looks_back_365_days_and_excludes_same_day(expect):
    results = runners(
        "meeting_id name finish_position",
        ("0", "A", "1"),
        ("365", "A", "3"),
        ("365", "A", "8"),
        ("366", "A", ""),
    )
    expected = [("000", 0, 0, 0, 0, None, None, None), ("003", 3, 1, 2, 3, 1, 366, 5.5)]
    expected += [(number, 1, 1, 1, 1, 365, 365, 1.0) for number in ("001", "002")]
    columns = "raw_number prior_starts prior_wins prior_top3 venue_starts days_since_run days_since_win mean_place_365"
    expect(
        "horse_form_history",
        columns,
        expected,
        horse_results=results,
        meetings=make_meetings(0, 365, 366),
    )


def test_trainer_form_window_boundaries_at_30_days_365_days_and_100_starts(expect):
    day_zero = [("0", "Oak", "1st")] * 3 + [("0", "Oak", "5th")] * 98
    results = runners(
        "meeting_id trainer finish_position",
        *day_zero,
        *((str(n), "Oak", "") for n in (30, 31, 365, 366)),
    )
    expected = [
        (day(30), 101, 3, 101, 3, 2),
        (day(31), 1, 0, 102, 3, 1),
        (day(365), 0, 0, 103, 3, 0),
        (day(366), 1, 0, 3, 0, 0),
    ]
    columns = "day starts_30 wins_30 starts_365 wins_365 wins_last_100"
    meetings = make_meetings(0, 30, 31, 365, 366)
    expect(
        "trainer_rolling_form",
        columns,
        expected,
        "race_id != '0'",
        horse_results=results,
        meetings=meetings,
    )


def test_dead_heats_split_prizes_for_tied_places(expect):
    placings = [
        ("-1", "A", "1"),
        ("-1", None, "1"),
        ("-1", "B", "3"),
        ("-1", "C", "3"),
        ("0", "A", "2"),
    ]
    details = table(
        "race_id first_prize second_prize third_prize",
        ("-1", "$1,000", "$300", "$100"),
        ("0", "TBA", "$50", ""),
    )
    expected = [
        ("a", 2019, 650.0, 650.0),
        ("a", 2020, 50.0, 700.0),
        ("b", 2019, 50.0, 50.0),
        ("c", 2019, 50.0, 50.0),
    ]
    tables = {
        "horse_results": runners("meeting_id name finish_position", *placings),
        "meetings": make_meetings(-1, 0),
    }
    expect(
        "horse_earnings",
        "horse season earnings career_earnings",
        expected,
        race_details=details,
        **tables,
    )


def test_returning_to_previous_trainer_starts_new_period(expect):
    results = runners(
        "meeting_id name trainer",
        *(
            (str(n), "A", name)
            for n, name in enumerate(["Oak", "", "OAK", "Elm", "Oak"])
        ),
    )
    expected = [
        (1, "oak", None, day(0), day(3), 2),
        (2, "elm", "oak", day(3), day(4), 1),
        (3, "oak", "elm", day(4), None, 1),
    ]
    columns = "period trainer previous_trainer valid_from valid_to starts"
    expect(
        "stable_history",
        columns,
        expected,
        horse_results=results,
        meetings=make_meetings(*range(5)),
    )


def test_jockeys_share_rank_only_when_all_tiebreakers_match(expect):
    results = runners(
        "jockey finish_position",
        ("A", "1"),
        ("A", "2"),
        ("B", "1"),
        ("B", "3"),
        ("C", "1"),
        ("C", "3"),
        ("D", "1"),
        ("E", "2"),
    )
    expected = [("a", 1, 0.5), ("b", 2, 0.5), ("c", 2, 0.5), ("d", 4, 1.0)]
    expect(
        "jockey_premiership",
        "jockey standing strike_rate",
        expected,
        horse_results=results,
    )


def test_trainer_jockey_pair_is_compared_with_trainers_other_jockeys(expect):
    results = runners(
        "trainer jockey finish_position sp",
        ("T", "A", "1", "5"),
        ("T", "A", "2", "3"),
        ("T", "B", "1", "1"),
        ("U", "A", "2", "4"),
    )
    expected = [
        ("t", "a", 0.5, 1.0, 2, 2.5),
        ("t", "b", 1.0, 0.5, 0, None),
        ("u", "a", 0.0, None, 1, 0.0),
    ]
    columns = (
        "trainer jockey strike_rate other_strike_rate priced_starts return_per_unit"
    )
    expect("trainer_jockey_returns", columns, expected, horse_results=results)


def test_wet_index_is_ratio_of_wet_to_dry_strike_rate(expect):
    results = runners(
        "race_id sire name finish_position",
        ("d", "S", "A", "1"),
        ("d", "S", "B", "2"),
        ("w", "s", "A", "1"),
        ("x", "S", "", "1"),
    )
    races = table("race_id track_condition_overall", ("d", "Good"), ("w", "HEAVY"))
    columns = "progeny starts wins dry_starts dry_wins wet_starts wet_wins wet_index"
    expect(
        "sire_going_record",
        columns,
        [(2, 4, 3, 2, 1, 1, 1, 2.0)],
        horse_results=results,
        races=races,
    )


def test_barrier_bias_compares_actual_and_expected_wins(expect):
    draws = [
        ("a", "1", "1"),
        ("a", "2", "2"),
        ("b", "1", "1"),
        ("b", "0", "1"),
        ("b", "", "3"),
        ("c", "1", "FF"),
    ]
    races = table("race_id distance", *((race_id, 1200) for race_id in "abc"))
    tables = {
        "horse_results": runners("race_id barrier finish_position", *draws),
        "races": races,
    }
    expect(
        "barrier_bias",
        "barrier starts wins expected_wins impact_value",
        [(1, 2, 2, 7 / 6, 12 / 7), (2, 1, 0, 0.5, 0.0)],
        **tables,
    )


def test_pace_bias_buckets_running_positions_into_thirds_of_field(expect):
    results = runners(
        "position_800m finish_position",
        ("1st", "3"),
        ("2nd", "1"),
        ("3rd", "2"),
        ("4th", "FF"),
        ("5th", "4"),
        ("7th", "5"),
    )
    expected = [
        ("leader", 1, 0, -2.0),
        ("on_pace", 1, 1, 1.0),
        ("midfield", 2, 0, 1.0),
        ("back", 1, 0, 1.0),
    ]
    expect(
        "pace_bias",
        "style starts wins mean_places_gained",
        expected,
        "rail = 'unknown'",
        horse_results=results,
    )


def test_speed_figures_adjust_for_par_time_and_track_variant(expect):
    races = table(
        "race_id meeting_id distance track_condition_overall",
        ("a", "0", 1000, "Good"),
        ("b", "0", 1000, "Good"),
        ("c", "1", 1000, "Good"),
    )
    details = table(
        "race_id winning_time", ("a", "0:54.00"), ("b", "1:00.00"), ("c", "1:06.00")
    )
    expected = [
        ("a", 60.0, 3, 0.95, 5700 / 54),
        ("b", 60.0, 3, 0.95, 95.0),
        ("c", 60.0, 3, 1.1, 100.0),
    ]
    columns = "race_id par_time par_races track_variant speed_figure"
    expect(
        "speed_figures",
        columns,
        expected,
        races=races,
        race_details=details,
        meetings=make_meetings(0, 1),
    )


def test_prize_money_rollup_excludes_prizes_of_abandoned_races(expect):
    races = table(
        "race_id meeting_id is_abandoned",
        ("a", "0", False),
        ("b", "0", None),
        ("c", "0", True),
        ("d", "-1", False),
    )
    details = table(
        "race_id total_prize",
        ("a", "$1,000"),
        ("b", "$2,000"),
        ("c", "$50,000"),
        ("d", "$9,000"),
    )
    season_totals = [(2019, 1, 1, 0, 9000.0, 9000.0), (2020, 1, 3, 1, 3000.0, 1500.0)]
    expected = [
        ("total", None, 2, 4, 1, 12000.0, 2000.0),
        *(
            (level, *row)
            for level in ("venue", "state", "season")
            for row in season_totals
        ),
    ]
    columns = "level season meeting_count race_count abandoned prize_money median_prize"
    expect(
        "prize_money_rollup",
        columns,
        expected,
        races=races,
        race_details=details,
        meetings=make_meetings(-1, 0),
    )


def test_form_flag_returns_group_starts_by_flag_value(expect):
    results = runners(
        "form_letters finish_position sp",
        ("t", "1", "6"),
        ("t d", "2", "2"),
        ("t", "1", "-"),
        (None, "3", ""),
    )
    expected = [(1, 3, 2, 2, 3.0), (0, 1, 0, 0, None)]
    expect(
        "form_flag_returns",
        "value starts wins priced_starts return_per_unit",
        expected,
        "flag = 'has_t'",
        horse_results=results,
    )


def test_price_calibration_removes_overround_from_fully_priced_races(expect):
    results = runners(
        "race_id finish_position sp",
        ("a", "1", "2"),
        ("a", "2", "2.5"),
        ("a", "3", "5"),
        ("b", "1", "2"),
        ("b", "2", ""),
    )
    expected = [(2, 2, 1, 0.9 / 1.1, 1.1, 1.0), (5, 1, 0, 0.2 / 1.1, 1.1, 0.0)]
    expect(
        "price_calibration",
        "band_from starts wins expected_wins mean_overround return_per_unit",
        expected,
        horse_results=results,
    )


def test_price_reversals_ignore_unchanged_quotes(expect):
    results = runners(
        "flucs", ("$4.00, $5, $5.00, $1.00, $3 SCR $1,001, $8",), ("$1 4.00",)
    )
    expect(
        "price_moves",
        "quotes opening closing lowest highest drift reversals",
        [(6, 4.0, 8.0, 3.0, 1001.0, 2.0, 3)],
        horse_results=results,
    )


def test_equal_favourites_split_stake_and_dead_heats_split_payout(expect):
    results = runners(
        "meeting_id finish_position sp",
        ("0", "1", "3"),
        ("0", "3", "3"),
        ("0", "1", "9"),
        ("1", "1", "2"),
        ("2", "2", "2"),
    )
    expected = [(day(0), 1, 0.75, 1, 0.75), (day(1), 1, 2.0, 2, 1.375)]
    columns = "day staked returned staked_to_date return_to_date"
    expect(
        "favourite_returns",
        columns,
        expected,
        horse_results=results,
        meetings=make_meetings(0, 1, 2),
    )


def test_place_chances_handle_small_fields_and_extreme_odds(expect):
    prices = {
        "a": ["2", "4", "4"],
        "b": ["1.5", "3"],
        "c": ["9"],
        "d": ["2", "-"],
        "e": ["1.01", "1e30", "1e200", "1e200"],
    }
    results = runners(
        "race_id sp",
        *(
            (race_id, sp)
            for race_id, race_prices in prices.items()
            for sp in race_prices
        ),
    )
    expected = [
        ("000", 1 / 2, 1 / 3, 1 / 6, 5 / 6),
        *((number, 1 / 4, 1 / 3, 5 / 12, 7 / 12) for number in ("001", "002")),
    ]
    expected += [
        ("003", 2 / 3, 1 / 3, 0.0, 1.0),
        ("004", 1 / 3, 2 / 3, 0.0, 1.0),
        ("005", 1.0, 0.0, 0.0, 1.0),
    ]
    expected += [
        ("008", 1.0, 0.0, 0.0, 1.0),
        ("009", 0.0, 1.0, 0.0, 1.0),
        *((number, 0.0, 0.0, 0.5, 0.0) for number in ("010", "011")),
    ]
    races = table("race_id place_winners", *((race_id, 2) for race_id in prices))
    expect(
        "place_chances",
        "raw_number win_chance second_chance third_chance place_chance",
        expected,
        horse_results=results,
        races=races,
    )


def test_runner_features_are_relative_to_the_field(expect):
    results = runners("rating sp", ("60", "4"), ("90", "2"), ("-", "4"), ("0", "1"))
    expected = [
        ("000", 4, 0.8, 2, 0.25),
        ("001", 4, 1.2, 1, 0.5),
        ("002", 4, None, 2, 0.25),
        ("003", 4, None, None, None),
    ]
    expect(
        "runner_feature_table",
        "raw_number field_size rating_edge price_rank market_probability",
        expected,
        horse_results=results,
    )


def test_correlations_use_pairwise_complete_rows(expect):
    results = runners(
        "barrier sp age",
        ("1", "2", "3yo"),
        ("2", "4", "3yo"),
        ("3", "3", "3yo"),
        ("4", "", "3yo"),
    )
    expected = [("age", 3, None), ("barrier", 3, 0.5)]
    expect(
        "feature_correlations",
        "feature_a pair_rows correlation",
        expected,
        "feature_b = 'sp' AND feature_a IN ('age', 'barrier')",
        horse_results=results,
    )


def test_calendar_gaps_include_start_and_end_of_date_range(expect):
    meetings = table(
        "meeting_id date_utc",
        ("1", "2015-01-03"),
        ("2", "2025-06-29"),
        ("3", "2020-1-4"),
    )
    feed = table(
        "feed_date landed_at attempt",
        *((date(2015, 1, 2), at(0), attempt) for attempt in (1, 2)),
    )
    expected = [
        (date(2015, 1, 1), 2, 1),
        (date(2015, 1, 4), 3829, 0),
        (date(2025, 6, 30), 1, 0),
    ]
    expect(
        "calendar_gaps",
        "gap_start gap_days landed_days",
        expected,
        meetings=meetings,
        landed_feed=feed,
    )


def test_career_record_gaps_flag_start_counts_not_incrementing_by_one(expect):
    careers = ["3: 0-0-0", "4: 1-0-0", "-", "7: 1-0-0", "7: 1-0-0"]
    results = runners(
        "meeting_id name career",
        *((str(offset), "A", career) for offset, career in enumerate(careers)),
    )
    expected = [(day(3), day(1), 7, 4, 2), (day(4), day(3), 7, 7, -1)]
    columns = "day previous_day printed_starts previous_starts unseen_starts"
    expect(
        "career_record_gaps",
        columns,
        expected,
        horse_results=results,
        meetings=make_meetings(*range(5)),
    )


def test_meeting_deduplication_prefers_most_runners_then_lowest_id(expect):
    meetings = table(
        "meeting_id name date_utc",
        *(
            (meeting_id, name, "2020-01-04")
            for meeting_id, name in [
                ("9", "River"),
                ("10", " RIVER\xa0"),
                ("1", "river"),
                ("2", "Hill"),
            ]
        ),
    )
    expected = [("9", 3, 1, "10"), ("10", 3, 1, "10"), ("1", 3, 0, "10")]
    expect(
        "duplicate_meetings",
        "meeting_id group_size runner_count keep_id",
        expected,
        meetings=meetings,
        horse_results=runners("meeting_id", ("9",), ("10",)),
    )


def test_ignored_updates_compare_stored_row_with_latest_load(expect):
    loads = table(
        "load_id landed_at race_id name distance",
        (1, at(2), "a", "Cup", 1400),
        (2, at(1), "a", "Plate", 1200),
        (3, at(1), "b", "", None),
        (4, at(1), "b", None, None),
    )
    expected = [("a", "distance", "1200", "1400"), ("b", "name", "", None)]
    races = table("race_id name distance", ("a", "Cup", 1200))
    expect(
        "ignored_race_updates",
        "race_id column_name kept_value latest_value",
        expected,
        races=races,
        race_loads=loads,
    )


def test_runner_revisions_number_all_versions_and_deduplicate_loads(expect):
    [stored_row] = runners("sp", ("4",))
    loads = [
        stored_row | row
        for row in table(
            "load_id landed_at sp",
            (7, at(1), "4"),
            (5, at(2), ""),
            (5, at(2), ""),
            (6, at(2), None),
        )
    ]
    expected = [(5, "sp", 3, "4", ""), (6, "sp", 4, "", None)]
    expect(
        "runner_revisions",
        "load_id column_name version old_value new_value",
        expected,
        horse_results=[stored_row],
        runner_loads=loads,
    )


def test_load_coverage_distinguishes_missing_from_abandoned_races(expect):
    races = table(
        "race_id meeting_id is_abandoned",
        ("0", "0", False),
        ("a", "0", True),
        ("b", "0", None),
        ("c", "0", False),
        ("d", "x", False),
    )
    pages = table("race_id status", ("a", 200), ("b", 200), ("b", 200), ("c", 503))
    expected = [
        ("2020-08", "vic", 4, 1, 1, 2, 1),
        ("unknown", "unknown", 1, 0, 0, 1, 0),
    ]
    columns = "month state race_count abandoned with_runners missing missing_with_pages"
    expect(
        "load_coverage",
        columns,
        expected,
        races=races,
        landed_pages=pages,
        horse_results=runners("name", ("A",), ("B",)),
    )


def test_orphan_audit_reports_multiple_foreign_key_violations_per_row(expect):
    tables = {
        "races": table("race_id meeting_id", ("a", "0"), ("b", None), ("c", "")),
        "race_details": table("race_id", ("z",)),
    }
    expected = [
        ("races.meeting_id", "", 2),
        ("race_details.race_id", "z", 1),
        ("horse_results.meeting_id", "7", 2),
    ]
    expected += [("horse_results.race_id", "y", 1), ("runner_meeting_mismatch", "a", 1)]
    expect(
        "orphan_audit",
        "link offending_id row_count",
        expected,
        horse_results=runners("meeting_id race_id", ("0", "a"), ("7", "a"), ("7", "y")),
        **tables,
    )


def test_integrity_checks_allow_dead_heats_but_flag_gaps_and_conflicts(expect):
    valid_rows = [
        ("a", "1", "1", "A", "1"),
        ("a", "2", "1", "B", "2"),
        ("a", "3", "3", "C", ""),
    ]
    invalid_rows = [
        ("b", "5", "2", "D", "1"),
        ("b", "5e", "FF", "d", "01"),
        ("b", "6", "PU", "E", "1"),
    ]
    races = table(
        "race_id is_abandoned track_type track_condition_surface",
        ("a", False, "", None),
        ("b", True, "Turf", "turf"),
    )
    issues = {
        "no_winner": 3,
        "place_gap": 1,
        "shared_barrier": 3,
        "shared_horse": 2,
        "shared_number": 2,
    }
    expected = [
        ("b", *issue)
        for issue in (
            issues | {"abandoned_with_runners": 3, "surface_mismatch": 1}
        ).items()
    ]
    results = runners(
        "race_id running_number finish_position name barrier",
        *valid_rows,
        *invalid_rows,
    )
    expect(
        "race_integrity_checks",
        "race_id issue offenders",
        expected,
        horse_results=results,
        races=races,
    )


def test_prize_reconciliation_uses_half_cent_tolerance(expect):
    meetings = table(
        "meeting_id meeting_total_prize",
        ("a", 100.004),
        ("b", 100.006),
        ("c", 100.0),
        ("d", float("nan")),
    )
    races = table(
        "race_id meeting_id", *((race_id, race_id) for race_id in "abcd"), ("e", "c")
    )
    details = table("race_id total_prize", *((race_id, "$100") for race_id in "abcd"))
    expected = [
        ("a", 1, 1, "match"),
        ("b", 1, 1, "mismatch"),
        ("c", 2, 1, "incomplete"),
        ("d", 1, 1, "undeclared"),
    ]
    expect(
        "prize_reconciliation",
        "meeting_id race_count priced_races status",
        expected,
        meetings=meetings,
        races=races,
        race_details=details,
    )


def test_column_profile_distinguishes_null_empty_and_whitespace(expect):
    results = runners(
        "name", (None,), ("",), (" ",), ("b",), ("b",), ("B",), ("B",), ("éé🙂",)
    )
    columns = "null_count empty_count filled_count distinct_count max_length top_value top_count"
    expect(
        "runner_column_profile",
        columns,
        [(1, 1, 6, 4, 3, "B", 2)],
        "column_name = 'name'",
        horse_results=results,
    )


def test_parse_loss_audit_reports_only_unparseable_values(expect):
    results = runners(
        "finish_position margin sp win_percent career",
        ("1st", "NK", "-", "-", "1: 0-0-0"),
        ("FF", "NK", "-", "n/a", "1-0"),
    )
    expected = [
        ("finish_position", "FF", 1),
        ("margin", "NK", 1),
        ("sp", "-", 2),
        ("win_percent", "n/a", 1),
        ("career", "1-0", 1),
    ]
    expect(
        "parse_loss_audit",
        "column_name raw_text row_count",
        expected,
        horse_results=results,
    )


def test_legacy_loader_races_are_detected_by_null_sire_rate(expect):
    results = runners(
        "race_id sire_all wet", ("a", None, "9%"), ("a", "", "1: 0-0-0"), ("b", "", "")
    )
    expect("legacy_loader_races", "race_id", [("a",)], horse_results=results)


def test_feed_key_census_traverses_arrays_and_skips_non_objects(expect):
    nested_json = (
        '{"a": [[{"b": null}, {"b": 1}], [], 7, {"B": true}], "c": {"d": "x"}}'
    )
    bodies = [
        (1, nested_json),
        (1, nested_json),
        (2, '{"a": [[{"b": 1.5}, {"b": -2}]], "c": null}'),
    ]
    bodies += enumerate(
        [None, "", '[{"a": 1}]', '"a"', '{"a": 1} x', '{"a": NaN}', '{"a": '], start=3
    )
    feed = table(
        "feed_date landed_at attempt body",
        *((day(offset), at(0), 1, body) for offset, body in bodies),
    )
    single_occurrences = [
        ("a[][].b", "null"),
        ("a[].B", "boolean"),
        ("c", "object"),
        ("c.d", "string"),
    ]
    expected = [
        ("a", "array", 2, 2, day(1), day(2)),
        ("a[][].b", "number", 3, 2, day(1), day(2)),
        ("c", "null", 1, 1, day(2), day(2)),
    ]
    expected += [
        (*path_and_type, 1, 1, day(1), day(1)) for path_and_type in single_occurrences
    ]
    expect(
        "feed_key_census",
        "path json_type occurrences responses first_date last_date",
        expected,
        landed_feed=feed,
    )


def test_feed_key_census_handles_deeply_nested_json(expect):
    nested_json = (
        '{"a": ' + "[" * 20_000 + '{"b]\\"": "{["}, 1' + "]" * 20_000 + ', "c": {}}'
    )
    bodies = [
        nested_json,
        nested_json[:-1],
        nested_json + "}",
        nested_json + " {}",
        nested_json.replace(", 1", " 1"),
    ]
    feed = table(
        "feed_date landed_at attempt body",
        *((day(0), at(0), *response) for response in enumerate(bodies)),
    )
    expected = [
        ("a", "array", 1),
        ("a" + "[]" * 20_000 + '.b]"', "string", 1),
        ("c", "object", 1),
    ]
    expect("feed_key_census", "path json_type responses", expected, landed_feed=feed)


def test_retry_limit_outcomes_count_loaded_runs_and_requests_per_limit(expect):
    valid = feed_body({"id": 1})
    invalid = feed_body({"venue": None})
    responses = [
        (0, 1, "{"),
        (0, 2, valid),
        (0, 2, valid),
        (0, 3, valid),
        (1, 1, invalid),
        (1, 2, valid),
        (2, 11, valid),
    ]
    feed = table(
        "feed_date landed_at attempt body",
        *((day(0), at(run), *rest) for run, *rest in responses),
    )
    fetches = [
        ("results", 1, 200),
        ("results", 2, 200),
        ("overview", 1, 200),
        ("form", 1, None),
        ("form", 6, 200),
    ]
    pages = table(
        "race_id landed_at page_kind attempt status",
        *((race_id, at(0), *rest) for race_id in "ax" for rest in fetches),
    )
    expected = [
        ("feed", 1, 3, 0, 0, 2),
        ("feed", 2, 3, 1, 1, 3),
        ("feed", 6, 3, 1, 0, 3),
    ]
    expected += [
        ("pages", 1, 1, 0, 0, 3),
        ("pages", 2, 1, 0, 0, 3),
        ("pages", 6, 1, 1, 1, 4),
    ]
    tables = {
        "landed_feed": feed,
        "landed_pages": pages,
        "races": table("race_id meeting_id", ("a", "0")),
    }
    expect(
        "retry_limit_outcomes",
        "stage attempt_limit runs loaded gained requests",
        expected,
        "attempt_limit IN (1, 2, 6)",
        **tables,
    )
