"""Tests for horse entity resolution against known ground truth. Names and their corruptions are synthetic."""

from collections import Counter
from random import Random

import pytest

from furlong.graphs import queries
from furlong.graphs.identities import resolve_identities
from furlong.schemas import HORSE_RESULTS, MEETINGS
from tests.support import make_dataframe, group_rows, read_rows, collect_rows, work_done

SEASONS = [
    {"meeting_id": str(year), "date_utc": f"{year}-09-01"} for year in range(2010, 2030)
]


def start(
    label: str,
    name: str | None,
    sire: str | None,
    dam: str | None,
    year: int,
    age: int | None,
    **overrides,
) -> dict:
    """Build a start row with ``label`` as its race ID. The label's first word identifies the ground-truth horse."""
    base_row = {
        "race_id": label,
        "running_number": "1",
        "meeting_id": str(year),
        "age": age and f"{age}yo",
    }
    return base_row | {"name": name, "sire": sire, "dam": dam} | overrides


def resolve(spark, starts: list[dict]) -> dict[str, dict]:
    resolved_df = resolve_identities(
        make_dataframe(spark, HORSE_RESULTS, starts),
        make_dataframe(spark, MEETINGS, SEASONS),
    )
    return {row["race_id"]: row for row in collect_rows(resolved_df)}


CASES = [
    start(
        "gum debut",
        "Blue Gum's Lad",
        "North Wind",
        "Café Noir",
        2012,
        2,
        career="0: 0-0-0",
        finish_position="1st",
    ),
    start("gum again", "Blue Gum's Lad", "North Wind", "Café Noir", 2013, 3),
    start("gum birthday", "BLUE GUM’S\xa0LAD ", "north wind", "Cafe Noir", 2013, 4),
    start("gum suffixed", "Blue Gum's Lad (NZ)", "North Wind", "Café Noir", 2014, 4),
    start("gum letter dropped", "Blu Gum's Lad", "North Wind", "Café Noir", 2014, 4),
    start(
        "gum letters swapped", "Bleu Gum's Lad", "North Wind", "Café Noir", 2014, None
    ),
    start(
        "gum parents glued", "Blue Gum's Lad", "North WindxCafé Noir", "", 2014, None
    ),
    start("gum sire misspelt", "Blue Gum's Lad", "Nrth Wind", "Café Noir", 2014, 4),
    start("gum no parents", "Blue Gum's Lad", None, "", 2015, 5),
    start("gum no name", "", "North Wind", "Café Noir", 2012, 2, career="1: 1-0-0"),
    start(
        "twin debut", "Red Oak", "North Wind", "Café Noir", 2012, 2, career="6: 0-0-0"
    ),
    *[
        start(f"twin run {number}", "Red Oak", "North Wind", "Café Noir", 2013, 3)
        for number in range(6)
    ],
    start("namesake debut", "Blue Gum's Lad", "South Wind", "Latte", 2024, 2),
    start("namesake no parents", "Blue Gum's Lad", "", None, 2025, 3),
    start("halfbrother debut", "Blue Gum's Lad", "East Wind", "Café Noir", 2019, 2),
    start("lookalike debut", "Blue Gum's Lady", "West Wind", "Mocha", 2012, 2),
    start("orphan debut", "Lone Pine", None, None, 2012, 2),
    start("orphan again", "Lone Pine", None, None, 2013, 4),
    start("short debut", "Zorro", "Hill Top", "Fair Maid", 2012, 2),
    start("short slip", "Zoro", "Hill Top", "Fair Maid", 2013, 3),
    start("younger debut", "Zorra", "Hill Top", "Fair Maid", 2013, 2),
    start("long debut", "abc" * 17, "Hill Top", "Tall Story", 2012, 2),
    start(
        "long slip", "abc" * 8 + "axc" + "abc" * 8, "Hill Top", "Tall Story", 2013, 3
    ),
    start("blank one", None, None, None, 2012, None),
    start("void one", "", "", "", 2012, None),
]


@pytest.fixture(scope="module")
def resolved(spark) -> dict[str, dict]:
    return resolve(spark, CASES)


@pytest.mark.parametrize("label", [case["race_id"] for case in CASES])
def test_start_resolves_to_correct_horse(resolved, label):
    labels_with_same_id = {
        other
        for other, row in resolved.items()
        if row["horse_id"] == resolved[label]["horse_id"]
    }
    assert labels_with_same_id == {
        other for other in resolved if other.split()[0] == label.split()[0]
    }


def test_usual_name_is_most_frequent_spelling(resolved):
    assert resolved["gum no name"]["usual_name"] == "blue gum's lad"


def test_ids_are_stable_when_later_races_are_added(spark, resolved):
    early_resolved = resolve(
        spark, [case for case in CASES if case["meeting_id"] <= "2013"]
    )
    assert all(
        row["horse_id"] == resolved[label]["horse_id"]
        for label, row in early_resolved.items()
    )


def test_pairwise_precision_and_recall_on_corrupted_careers(spark):
    rng = Random(3)
    names = ["".join(rng.choices("abcdefghijklmnop", k=10)) for _ in range(260)]
    starts = []
    for horse in range(300):
        name = rng.choice(names)
        birth_year = rng.randrange(2008, 2022)
        sire = f"sire {horse % 7}"
        dam = f"dam {horse % 130}"
        career_counts = [rng.randrange(10), 0, 0, 0]
        for run in range(8):
            typo_index, place = rng.randrange(10), rng.randrange(1, 9)
            name_variants = [
                name.upper(),
                f"{name} (NZ)",
                name[:typo_index] + name[typo_index + 1 :],
                "",
            ]
            raw_name = rng.choice([name] * 12 + name_variants)
            parents = rng.choice(
                [(sire, dam)] * 12
                + [(f"{sire}x{dam}", ""), (sire, None), (None, dam), ("", "")]
            )
            age = rng.choice([2 + run // 2] * 12 + [None])
            form = {
                "career": "{}: {}-{}-{}".format(*career_counts),
                "finish_position": str(place),
            }
            starts.append(
                start(
                    f"{horse} {run}",
                    raw_name,
                    *parents,
                    birth_year + 2 + run // 2,
                    age,
                    **form,
                )
            )
            career_counts = [
                count + (index in (0, place))
                for index, count in enumerate(career_counts)
            ]
    labels = [
        (label.split()[0], row["horse_id"])
        for label, row in resolve(spark, starts).items()
    ]
    correct_pairs, actual_pairs, predicted_pairs = (
        sum(size * (size - 1) for size in Counter(keys).values())
        for keys in (labels, *zip(*labels, strict=True))
    )
    assert correct_pairs / predicted_pairs > 0.99
    assert correct_pairs / actual_pairs > 0.97


def test_each_start_gets_one_id_and_exact_matches_share_it(spark, data_dir):
    resolved_by_key = group_rows(
        collect_rows(queries.resolve_horse_identities(spark, data_dir)),
        "race_id",
        "raw_number",
    )
    source_rows = read_rows(data_dir, "horse_results")
    assert [len(rows) for rows in resolved_by_key.values()] == [1] * len(source_rows)
    for match_key, runs in group_rows(source_rows, "name", "sire", "dam").items():
        ids = {
            resolved_by_key[run["race_id"], run["running_number"]][0]["horse_id"]
            for run in runs
        }
        assert None not in ids
        assert len(ids) == 1 or not all(match_key)


def test_profile_strings_are_not_shuffled_with_each_blocking_key(spark, configure):
    configure({"spark.sql.shuffle.partitions": "64"})
    rng = Random(5)
    profiles = [
        ["".join(rng.choices("abcdefghijklmnop", k=20)) for _ in range(3)]
        for _ in range(2000)
    ]
    with work_done(spark) as metrics:
        resolved = resolve(
            spark,
            [
                start(str(horse), *profile, 2012, 2)
                for horse, profile in enumerate(profiles)
            ],
        )
    assert len({row["horse_id"] for row in resolved.values()}) == len(profiles)
    assert metrics.bytes_shuffled / len(profiles) < 6000
