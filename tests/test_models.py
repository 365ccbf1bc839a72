"""Tests for model accuracy on held-out races, data leakage and behaviour without training data."""

import math
from datetime import date
from statistics import fmean

import numpy as np
import pytest

from furlong import Store
from furlong.expected import prepend_ctes
from furlong.models import (
    queries,
    ratings,
    running_styles,
    value_bets,
    win_probability,
    winning_time,
)
from furlong.models.effects import ROLES
from furlong.models.training import CUTOFF
from furlong.schemas import HORSE_RESULTS, RAW_TABLES
from tests.support import (
    all_starts,
    assert_same_rows,
    make_dataframe,
    group_rows,
    read_rows,
    collect_rows,
    run_sql,
    drop_columns,
    write_tables,
)


def copy_tables_with_overrides(data_dir: str, output_dir, **overrides) -> str:
    """Copy the raw tables, updating each row with the values returned by ``overrides[table](row, is_held_out)``."""
    held_out_sql = prepend_ctes(
        f"SELECT meeting_id FROM meeting_days WHERE day >= '{CUTOFF}'"
    )
    held_out_meeting_ids = {
        row["meeting_id"] for row in run_sql(data_dir, held_out_sql)
    }
    tables = {table.name: read_rows(data_dir, table.name) for table in RAW_TABLES}
    meeting_id_by_race = {
        race["race_id"]: race["meeting_id"] for race in tables["races"]
    }
    for name, override in overrides.items():
        for row in tables[name]:
            row |= override(
                row,
                row.get("meeting_id", meeting_id_by_race.get(row["race_id"]))
                in held_out_meeting_ids,
            )
    return write_tables(output_dir, **tables)


def test_effects_match_closed_form_ridge_regression(spark, data_dir):
    samples = []
    for runners in group_rows(
        all_starts(data_dir, "place IS NOT NULL"), "race_id"
    ).values():
        places = np.array([row["place"] for row in runners])
        for row in runners:
            if len(runners) > 1 and all(row[role] is not None for role in ROLES):
                runners_beaten = (places > row["place"]).sum() + (
                    (places == row["place"]).sum() - 1
                ) / 2
                samples.append(
                    (
                        [(role, row[role]) for role in ROLES],
                        runners_beaten / (len(runners) - 1),
                    )
                )
    index = {
        feature: position
        for position, feature in enumerate(
            {feature for features, _ in samples for feature in features}
        )
    }
    xtx = np.zeros((len(index), len(index)))
    xty = np.zeros(len(index))
    for features, target in samples:
        positions = [index[feature] for feature in features]
        xtx[np.ix_(positions, positions)] += 1
        xty[positions] += target - 0.5
    effects = np.linalg.solve(xtx + 20 * np.eye(len(index)), xty)
    expected = [
        {
            "role": role,
            "name": name,
            "starts": int(xtx[i, i]),
            "merit": float(1 + effects[i]),
        }
        for (role, name), i in index.items()
    ]
    assert_same_rows(
        queries.connection_effects(spark, data_dir), expected, tolerance=5e-4
    )


@pytest.fixture(scope="module")
def chances(spark, sample_dir) -> list[dict]:
    return collect_rows(queries.win_probability_model(spark, sample_dir))


def assert_valid_probabilities(rows: list[dict], data_dir: str) -> None:
    held_out = all_starts(data_dir, f"day >= '{CUTOFF}'")
    assert_same_rows(
        drop_columns(rows, "win_probability"),
        [
            {name: row[name] for name in ("race_id", "raw_number", "day", "won")}
            for row in held_out
        ],
    )
    assert all(row["win_probability"] > 0 for row in rows)
    for runners in group_rows(rows, "race_id").values():
        assert sum(row["win_probability"] for row in runners) == pytest.approx(
            1, abs=1e-9
        )


def test_win_probabilities_sum_to_one_and_beat_uniform_baseline(chances, sample_dir):
    assert_valid_probabilities(chances, sample_dir)
    single_winner_races = [
        runners
        for runners in group_rows(chances, "race_id").values()
        if sum(row["won"] for row in runners) == 1
    ]
    log_loss = fmean(
        -math.log(row["win_probability"])
        for runners in single_winner_races
        for row in runners
        if row["won"]
    )
    assert log_loss <= 0.97 * fmean(
        math.log(len(runners)) for runners in single_winner_races
    )


def test_win_probabilities_ignore_prices_and_held_out_results(
    spark, sample_dir, chances, tmp_path
):
    prices = {"sp": "3.00", "best_win": "$3.00", "flucs": "$3.00"}
    results = dict.fromkeys(
        ["finish_position", "margin", "position_400m", "position_800m"], "1"
    )
    modified_dir = copy_tables_with_overrides(
        sample_dir,
        tmp_path,
        horse_results=lambda row, is_held_out: prices
        | (results if is_held_out else {}),
    )
    rerun_rows = collect_rows(queries.win_probability_model(spark, modified_dir))
    assert_same_rows(
        drop_columns(rerun_rows, "won"), drop_columns(chances, "won"), tolerance=1e-6
    )


def test_win_probabilities_are_valid_on_edge_case_data(spark, awkward_dir):
    assert_valid_probabilities(
        collect_rows(queries.win_probability_model(spark, awkward_dir)), awkward_dir
    )


def test_win_probabilities_are_uniform_without_training_data(spark, awkward_dir):
    predictions_df = win_probability.backtest(
        Store(spark, awkward_dir).sandbox(), cutoff=date(2000, 1, 1)
    )
    for runners in group_rows(collect_rows(predictions_df), "race_id").values():
        assert [row["win_probability"] for row in runners] == pytest.approx(
            [1 / len(runners)] * len(runners)
        )


def test_walk_forward_backtest_settles_bets_without_leakage(
    spark, sample_dir, tmp_path
):
    ledger = collect_rows(
        value_bets.backtest(Store(spark, sample_dir).sandbox(), first_season=2022)
    )
    source_columns = ("race_id", "raw_number", "day", "season", "price", "won")
    assert_same_rows(
        *(
            [{name: row[name] for name in source_columns} for row in rows]
            for rows in (ledger, all_starts(sample_dir, "season >= 2022"))
        )
    )
    races = list(group_rows(ledger, "race_id", "day").values())
    for runners in races:
        assert sum(row["win_probability"] for row in runners) == pytest.approx(
            1, abs=1e-9
        )
        for row in runners:
            assert row["stake"] == ((row["price"] or 0) * row["win_probability"] > 1)
            assert row["returned"] == (
                row["price"] / sum(runner["won"] for runner in runners)
                if row["stake"] and row["won"]
                else 0
            )
        profit = sum(
            row["returned"] - row["stake"]
            for row in ledger
            if row["day"] <= runners[0]["day"]
        )
        assert runners[0]["profit_to_date"] == pytest.approx(profit)
    single_winner_races = [
        runners for runners in races if sum(row["won"] for row in runners) == 1
    ]
    log_loss = fmean(
        -math.log(row["win_probability"])
        for runners in single_winner_races
        for row in runners
        if row["won"]
    )
    assert log_loss <= 0.97 * fmean(
        math.log(len(runners)) for runners in single_winner_races
    )

    modified_dir = copy_tables_with_overrides(
        sample_dir,
        tmp_path,
        horse_results=lambda row, is_held_out: {"sp": "3"}
        | ({"finish_position": "1"} if is_held_out else {}),
    )
    rerun_rows = collect_rows(
        value_bets.backtest(Store(spark, modified_dir).sandbox(), first_season=2023)
    )
    prediction_columns = ("race_id", "raw_number", "win_probability")
    season_predictions = (
        [
            {name: row[name] for name in prediction_columns}
            for row in rows
            if row["season"] == 2023
        ]
        for rows in (rerun_rows, ledger)
    )
    assert_same_rows(*season_predictions, tolerance=1e-6)


def test_winning_times_beat_constant_pace_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    predictions = collect_rows(queries.winning_time_model(spark, sample_dir))
    (training_stats,) = run_sql(
        sample_dir,
        prepend_ctes(
            f"""SELECT sum(winning_time) / sum(distance) AS pace FROM typed_races JOIN meeting_days USING (meeting_id)
            WHERE day < '{CUTOFF}' AND distance > 0 AND winning_time > 0"""
        ),
    )
    timed_races = [row for row in predictions if row["actual_time"]]
    mae = fmean(abs(row["predicted_time"] - row["actual_time"]) for row in timed_races)
    assert mae <= 0.6 * fmean(
        abs(training_stats["pace"] * row["distance"] - row["actual_time"])
        for row in timed_races
    )

    modified_dir = copy_tables_with_overrides(
        sample_dir,
        tmp_path,
        race_details=lambda row, is_held_out: (
            {"winning_time": "9:00.00"} if is_held_out else {}
        ),
    )
    rerun_rows = collect_rows(queries.winning_time_model(spark, modified_dir))
    assert_same_rows(
        drop_columns(rerun_rows, "actual_time"),
        drop_columns(predictions, "actual_time"),
        tolerance=1e-6,
    )


def test_winning_time_scoring_uses_saved_model(spark, awkward_dir):
    store = Store(spark, awkward_dir).sandbox()
    untrained_predictions = collect_rows(
        winning_time.backtest(store, cutoff=date(2000, 1, 1))
    )
    assert untrained_predictions and all(
        row["predicted_time"] is None for row in untrained_predictions
    )
    winning_time.train(store, winning_time.build_race_features(store))
    predictions = collect_rows(
        winning_time.score(store, winning_time.build_race_features(store))
    )
    assert len(predictions) == len(untrained_predictions)
    assert all(30 < row["predicted_time"] < 300 for row in predictions)


def test_rating_imputation_beats_mean_baseline_and_reports_mae(
    spark, sample_dir, tmp_path
):
    store = Store(spark, sample_dir).sandbox()
    imputed = collect_rows(ratings.impute_ratings(store))
    rated_starts = [row for row in imputed if row["known_rating"] and row["day"]]
    held_out = [row for row in rated_starts if row["day"] >= CUTOFF]
    training_mean = fmean(
        row["known_rating"] for row in rated_starts if row["day"] < CUTOFF
    )
    mae = fmean(abs(row["estimated_rating"] - row["known_rating"]) for row in held_out)
    baseline_mae = fmean(abs(training_mean - row["known_rating"]) for row in held_out)
    assert mae <= 0.8 * baseline_mae
    expected_report = {
        "cutoff": CUTOFF,
        "rated_starts": len(held_out),
        "mean_absolute_error": mae,
        "error_of_training_mean": baseline_mae,
    }
    assert_same_rows(store.read(ratings.RATING_ERRORS), [expected_report])

    results = dict.fromkeys(
        ["finish_position", "margin", "position_400m", "position_800m"], "1"
    )
    modified_dir = copy_tables_with_overrides(
        sample_dir,
        tmp_path,
        horse_results=lambda row, is_held_out: results
        | ({"rating": "1"} if is_held_out else {}),
    )
    rerun_rows = collect_rows(queries.impute_ratings(spark, modified_dir))
    assert_same_rows(
        *[
            drop_columns(rows, "known_rating", "filled_rating")
            for rows in (rerun_rows, imputed)
        ],
        tolerance=1e-6,
    )


def test_rating_imputation_handles_shifted_scale(spark, sample_dir, tmp_path):
    def shift_rating(row: dict, _is_held_out: bool) -> dict:
        rating = row["rating"] or ""
        return {
            "rating": (
                str(int(rating) + 500) if rating.isdecimal() and int(rating) else None
            )
        }

    store = Store(
        spark,
        copy_tables_with_overrides(sample_dir, tmp_path, horse_results=shift_rating),
    )
    ratings.impute_ratings(store)
    [report] = collect_rows(store.read(ratings.RATING_ERRORS))
    assert report["mean_absolute_error"] <= 0.8 * report["error_of_training_mean"]


def test_every_start_gets_a_finite_rating(spark, awkward_dir):
    imputed = collect_rows(queries.impute_ratings(spark, awkward_dir))
    assert len(imputed) == len(read_rows(awkward_dir, "horse_results"))
    for row in imputed:
        assert math.isfinite(row["estimated_rating"])
        assert row["filled_rating"] == (row["known_rating"] or row["estimated_rating"])


def test_running_style_clusters_are_compact_and_ordered_by_early_position(
    spark, sample_dir
):
    runs = []
    for runners in group_rows(all_starts(sample_dir), "race_id").values():
        for row in runners:
            positions = [row["pos_800"], row["pos_400"], row["place"]]
            if row["horse"] and all(
                position and position <= len(runners) for position in positions
            ):
                runs.append(
                    {
                        "horse": row["horse"],
                        "shares": np.array(positions) / len(runners),
                    }
                )
    stages = ("early", "turn", "finish")
    expected = [
        {
            "horse": horse,
            "starts": len(horse_runs),
            **dict(
                zip(
                    stages,
                    np.mean([run["shares"] for run in horse_runs], axis=0).tolist(),
                    strict=True,
                )
            ),
        }
        for (horse,), horse_runs in group_rows(runs, "horse").items()
        if len(horse_runs) >= 3
    ]
    horses = collect_rows(queries.running_style_clusters(spark, sample_dir))
    assert_same_rows(drop_columns(horses, "style"), expected)

    points = np.array([[row[stage] for stage in stages] for row in horses])
    styles = np.array([row["style"] for row in horses]) - 1
    centroids = np.array([points[styles == style].mean(axis=0) for style in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (squared_distances.argmin(axis=1) == styles).mean() >= 0.98
    assert ((points - centroids[styles]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_cluster_count_is_limited_by_distinct_feature_vectors(spark):
    runners = [
        {
            "race_id": str(race),
            "name": name,
            **dict.fromkeys(
                ["finish_position", "position_400m", "position_800m"], place
            ),
        }
        for race in range(3)
        for name, place in (("A", "3rd"), ("B", "1st"), ("C", "3rd"))
    ]
    styles_df = running_styles.running_styles(
        make_dataframe(spark, HORSE_RESULTS, runners)
    )
    assert {row.horse: row.style for row in styles_df.collect()} == {
        "a": 2,
        "b": 1,
        "c": 2,
    }
