"""Check the graph jobs against brute-force references that enumerate every pair."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest

from furlong.analytics.facts import starts
from furlong.expected import get_expected_sql
from furlong.graphs import pedigree, queries, rank, rivalries
from furlong.graphs.beaten import horses_beaten
from furlong.graphs.elo import compute_elo_ratings
from furlong.graphs.fields import placings
from furlong.schemas import HORSE_RESULTS, MEETINGS
from furlong.sources.scratch import checkpoint
from furlong.sources.store import read_tables
from tests.support import (
    all_starts,
    assert_same_rows,
    make_dataframe,
    group_rows,
    collect_rows,
    run_sql,
    drop_columns,
    write_tables,
)

PLACED_FILTER = "horse IS NOT NULL AND place IS NOT NULL"


def fields(rows: list[dict], *race_columns: str) -> dict[tuple, dict[str, int]]:
    """Return each horse's best finishing position in each race."""
    return {
        key: {
            row["horse"]: row["place"]
            for row in sorted(field, key=lambda row: -row["place"])
        }
        for key, field in group_rows(rows, *race_columns).items()
    }


def reference_rank(data_dir: str, iterations: int) -> list[dict]:
    beaten_by = defaultdict(Counter)
    has_beaten = defaultdict(set)
    for field in fields(all_starts(data_dir, PLACED_FILTER), "race_id").values():
        for horse, place in field.items():
            beaten_by[horse].update(rival for rival in field if field[rival] < place)
            has_beaten[horse].update(rival for rival in field if field[rival] > place)
    scores = dict.fromkeys(beaten_by, 1 / len(beaten_by))
    for _ in range(iterations):
        dangling_mass = sum(
            score for horse, score in scores.items() if not beaten_by[horse]
        )
        contributions = dict.fromkeys(scores, dangling_mass / len(scores))
        for horse, rivals in beaten_by.items():
            total_weight = rivals.total()
            for rival, weight in rivals.items():
                contributions[rival] += scores[horse] * weight / total_weight
        scores = {
            horse: 0.15 / len(scores) + 0.85 * amount
            for horse, amount in contributions.items()
        }
    return [
        {
            "horse": horse,
            "score": scores[horse],
            "horses_beaten": len(has_beaten[horse]),
        }
        for horse in scores
    ]


def test_pagerank_matches_reference(spark, sample_dir):
    assert_same_rows(
        queries.beaten_graph_rank(spark, sample_dir), reference_rank(sample_dir, 20)
    )


def test_pagerank_handles_oversized_field(spark, awkward_dir):
    """Run enough iterations that query planning would stall if size estimates compounded."""
    ranked = rank.compute_beaten_pagerank(
        *read_tables(spark, awkward_dir, HORSE_RESULTS), iterations=24, ordinary_field=8
    )
    assert_same_rows(ranked, reference_rank(awkward_dir, 24))


def test_pagerank_redistributes_score_of_unbeaten_horses(spark):
    runners = [
        {"race_id": "1", "name": name, "finish_position": place}
        for name, place in (("A", "1st"), ("B", "2nd"))
    ]
    ranked = rank.compute_beaten_pagerank(
        make_dataframe(spark, HORSE_RESULTS, runners), iterations=1
    )
    assert {row.horse: row.score for row in ranked.collect()} == pytest.approx(
        {"a": 0.7125, "b": 0.2875}
    )


def reference_elo(data_dir: str) -> list[dict]:
    fields_by_month = defaultdict(list)
    for (_, day), field in fields(
        all_starts(data_dir, f"{PLACED_FILTER} AND day IS NOT NULL"), "race_id", "day"
    ).items():
        fields_by_month[date(day.year, day.month, 1)] += (
            [field] if len(field) > 1 else []
        )
    ratings = defaultdict(lambda: 1500.0)
    peaks = {}
    race_counts = Counter()
    for month in sorted(fields_by_month):
        deltas = defaultdict(float)
        for field in fields_by_month[month]:
            race_counts.update(field.keys())
            for horse, place in field.items():
                for rival in field.keys() - {horse}:
                    score = (place < field[rival]) + (place == field[rival]) / 2
                    expected_score = 1 / (
                        1 + 10 ** ((ratings[rival] - ratings[horse]) / 400)
                    )
                    deltas[horse] += 32 * (score - expected_score) / (len(field) - 1)
        for horse, delta in deltas.items():
            ratings[horse] += delta
            peaks[horse] = max(peaks.get(horse, ratings[horse]), ratings[horse])
    return [
        {
            "horse": h,
            "rating": ratings[h],
            "peak_rating": peaks[h],
            "races_rated": race_counts[h],
        }
        for h in race_counts
    ]


def test_elo_matches_reference(spark, data_dir):
    assert_same_rows(
        queries.horse_elo_ratings(spark, data_dir),
        reference_elo(data_dir),
        tolerance=1e-10,
    )


@pytest.mark.parametrize(
    ("months_per_span", "window_rows"), [(2, 1000), (12, 1000), (3, 20), (3, 0)]
)
def test_elo_is_independent_of_span_and_window_size(
    spark, tmp_path, many_slices, months_per_span, window_rows
):
    """Use skewed data: a large field in March and one horse in thirty May races. Some horses skip those months."""
    rng = Random(4)
    race_fields = {
        (month, race): rng.sample(range(40), 4)
        for month in range(1, 8)
        for race in range(3)
    }
    race_fields |= {(3, 9): rng.sample(range(50), 30)} | {
        (5, 10 + rival): [0, rival] for rival in range(1, 31)
    }
    runners = [
        {
            "meeting_id": f"m{month}",
            "race_id": f"r{race}",
            "running_number": f"{month}-{horse}",
            "name": f"r{horse}",
        }
        | {"finish_position": str(rng.randint(1, len(field)))}
        for (month, race), field in race_fields.items()
        for horse in field
    ]
    meetings = [
        {"meeting_id": f"m{month}", "date_utc": f"2020-{month:02d}-15"}
        for month in range(1, 8)
    ]
    folder = write_tables(tmp_path, horse_results=runners, meetings=meetings)
    actual = compute_elo_ratings(
        *read_tables(spark, folder, HORSE_RESULTS, MEETINGS),
        months_per_span,
        window_rows,
    )
    assert_same_rows(actual, reference_elo(folder), tolerance=1e-10)


def test_elo_handles_skewed_race_and_horse_keys(spark):
    """Horse 0 wins a 100,000-runner race in January and loses a two-horse race to each rival in the same month."""
    size = 100_000
    large_race = spark.range(size).selectExpr(
        "'crowd' AS race_id", "string(id) AS name", "string(id + 1) finish_position"
    )
    match_races = spark.range(1, size).selectExpr(
        "string(id)", "stack(2, string(id), '1', '0', '2')"
    )
    results = (
        large_race.union(match_races)
        .selectExpr("*", "'1' AS meeting_id")
        .to(HORSE_RESULTS.schema)
    )
    actual = compute_elo_ratings(
        results,
        make_dataframe(
            spark, MEETINGS, [{"meeting_id": "1", "date_utc": "2020-01-15"}]
        ),
    )
    ratings = {int(row["horse"]): row["rating"] for row in collect_rows(actual)}
    assert ratings.pop(0) == pytest.approx(1516 - 16 * (size - 1))
    assert ratings == pytest.approx(
        {horse: 1532 - 32 * horse / (size - 1) for horse in range(1, size)}
    )


def test_horses_beaten_matches_reference_with_small_blocks(spark, awkward_dir):
    placed = checkpoint(
        placings(starts(*read_tables(spark, awkward_dir, HORSE_RESULTS)))
    )
    assert_same_rows(
        horses_beaten(placed, block_size=3),
        drop_columns(reference_rank(awkward_dir, 1), "score"),
    )


def test_horses_beaten_avoids_pairwise_join_for_large_overlapping_fields(spark):
    """The second race reverses each block of 1,000, so a horse beats the rest of its block and all later blocks."""
    places_expr = (
        "stack(2, 'a', id, 'b', id - id % 1000 + 999 - id % 1000) AS (race_id, index)"
    )
    runners = spark.range(50_000).selectExpr("string(id) AS name", places_expr)
    results = runners.selectExpr("*", "string(index + 1) AS finish_position").to(
        HORSE_RESULTS.schema
    )
    counts = dict(horses_beaten(checkpoint(placings(starts(results)))).collect())
    assert counts == {
        str(number): 49_999 - number // 1000 * 1000 for number in range(50_000)
    }


def test_rematches_match_reference_with_small_blocks(spark, awkward_dir):
    placed = checkpoint(
        placings(starts(*read_tables(spark, awkward_dir, HORSE_RESULTS)))
    )
    assert_same_rows(
        rivalries.find_rematches(placed, block_size=3),
        run_sql(awkward_dir, get_expected_sql(queries.head_to_head)),
    )


def test_head_to_head_avoids_pairwise_join_for_large_field(spark):
    """A pairwise self-join of these 300,000 runners would produce 45 billion rows."""
    large_race = spark.range(300_000).selectExpr(
        "'crowd' AS race_id",
        "string(id) AS name",
        "string(id % 9 + 1) AS finish_position",
    )
    match_race = spark.range(2).selectExpr(
        "'duel' AS race_id", "string(id) AS name", "string(2 - id) AS finish_position"
    )
    records = rivalries.compute_head_to_head(
        large_race.union(match_race).to(HORSE_RESULTS.schema)
    )
    assert [tuple(row) for row in records.collect()] == [("0", "1", 2, 1, 1, 0)]


def test_form_line_groups_match_reference(spark, data_dir):
    components = {}
    for field in group_rows(
        all_starts(data_dir, "horse IS NOT NULL"), "race_id"
    ).values():
        merged = set().union(
            *[components.get(row["horse"], {row["horse"]}) for row in field]
        )
        components |= dict.fromkeys(merged, merged)
    expected = [
        {"horse": horse, "group_id": min(group), "group_size": len(group)}
        for horse, group in components.items()
    ]
    assert_same_rows(queries.form_line_groups(spark, data_dir), expected)


def test_horse_without_rivals_forms_singleton_group(spark):
    entries = [
        ("1", "B"),
        ("1", "c"),
        ("2", "C"),
        ("2", "D"),
        ("3", "A"),
        ("3", ""),
        ("1", ""),
    ]
    runners = make_dataframe(
        spark,
        HORSE_RESULTS,
        [{"race_id": race_id, "name": name} for race_id, name in entries],
    )
    groups = sorted(map(tuple, rivalries.find_form_line_groups(runners).collect()))
    assert groups == [("a", "a", 1), ("b", "b", 3), ("c", "b", 3), ("d", "b", 3)]


def reference_ancestors(rows: list[dict]) -> list[dict]:
    parents = defaultdict(list)
    for (horse,), runs in group_rows(rows, "horse").items():
        for side in ("sire", "dam"):
            counts = Counter(run[side] for run in runs if run[side])
            parents[horse] += [
                (name, side)
                for name in sorted(counts, key=lambda name: (-counts[name], name))[:1]
            ]
    ancestors = []
    for horse in list(parents):
        seen, frontier, generation = {horse}, set(parents[horse]), 1
        while frontier := {(name, side) for name, side in frontier if name not in seen}:
            for ancestor in {name for name, _ in frontier}:
                sides = [side for name, side in frontier if name == ancestor]
                side = "both" if len(sides) > 1 else sides[0]
                ancestors.append(
                    {
                        "horse": horse,
                        "ancestor": ancestor,
                        "generation": generation,
                        "side": side,
                    }
                )
                seen.add(ancestor)
            frontier = {
                (parent, side) for name, side in frontier for parent, _ in parents[name]
            }
            generation += 1
    return ancestors


def test_ancestors_match_reference(spark, data_dir):
    expected = reference_ancestors(all_starts(data_dir, "horse IS NOT NULL"))
    assert_same_rows(queries.pedigree_ancestors(spark, data_dir), expected)


def test_ancestor_search_terminates_on_long_cycle(spark):
    cycle = [
        {"name": f"h{number}", "sire": f"h{(number + 1) % 11}"} for number in range(11)
    ]
    ancestors = collect_rows(
        pedigree.find_ancestors(make_dataframe(spark, HORSE_RESULTS, cycle))
    )
    assert len(ancestors) == 11 * 10
    assert {
        "horse": "h0",
        "ancestor": "h10",
        "generation": 10,
        "side": "sire",
    } in ancestors
