"""Tests for monthly partitioning of races. A short period should scan few races and archived pages."""

from datetime import date

import pytest

from furlong import Period, Store, cli
from furlong.ingest import feed, loads, manifests
from furlong.ingest.page_layouts import PAGE_KINDS
from furlong.schemas import MEETINGS, RACE_LOADS, RACES
from furlong.sources.months import file_races, partition_sizes
from furlong.sources.raw_tables import compact
from furlong.sources.store import insert_if_absent
from tests.documents import feed_body
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    read_rows,
    work_done,
    write_tables,
)

MARCH_4 = Period(date(2020, 3, 4), date(2020, 3, 4))
RACES_PER_DAY = 50


@pytest.fixture
def year(spark, tmp_path) -> Store:
    """Return a store loaded with two meetings per month, one orphan race and landed pages for all other races."""
    days = [date(2020, month, day) for month in range(1, 13) for day in (4, 18)]
    race_ids = {
        day: [f"{day:%m%d}{number:02d}" for number in range(RACES_PER_DAY)]
        for day in days
    }
    fetch_metadata = {"landed_at": at(0), "attempt": 1, "status": 200}

    def build_body(day: date) -> str:
        return feed_body(
            {
                "id": str(day),
                "meetingDateUtc": str(day),
                "events": [{"id": race_id} for race_id in race_ids[day]],
            }
        )

    folder = write_tables(
        tmp_path,
        landed_feed=[
            fetch_metadata | {"feed_date": day, "body": build_body(day)} for day in days
        ],
        landed_pages=[
            fetch_metadata | {"race_id": race_id, "page_kind": kind}
            for day in days
            for race_id in race_ids[day]
            for kind in PAGE_KINDS
        ],
        race_loads=[
            {
                "load_id": 1,
                "landed_at": at(0),
                "race_id": "orphan",
                "meeting_id": "late",
            }
        ],
    )
    store = Store(spark, folder)
    feed.load_feed(store)
    loads.apply_race_loads(store)
    return store


def test_daily_worklist_prunes_partitions_and_handles_late_arriving_meeting(
    spark, year
):
    def read_worklist_ids() -> set[str]:
        with work_done(spark) as metrics:
            race_ids = {
                row.race_id
                for row in manifests.read_race_worklist(year, MARCH_4).collect()
            }
        assert metrics.rows_read <= 2 * RACES_PER_DAY + 1 + year.read(MEETINGS).count()
        return race_ids

    initial_ids = read_worklist_ids()
    assert (
        len(initial_ids) == RACES_PER_DAY
        and year.read(RACES).count() == 24 * RACES_PER_DAY + 1
    )
    year.commit(
        insert_if_absent(
            MEETINGS,
            make_dataframe(
                spark, MEETINGS, [{"meeting_id": "late", "date_utc": "2020-03-04"}]
            ),
        )
    )
    assert read_worklist_ids() == initial_ids | {"orphan"}
    compact(year, [RACES])
    assert read_worklist_ids() == initial_ids | {"orphan"}
    assert len(year.read(RACES).inputFiles()) == 12


def count_races_by_month(store: Store) -> dict[str | None, int]:
    return dict(partition_sizes(store).select("month", "races").collect())


def test_loaded_races_are_partitioned_above_size_threshold_without_rewriting_month_files(
    spark, year
):
    def load_race(race_id: str, **options) -> dict[str | None, int]:
        row = {
            "load_id": 2,
            "landed_at": at(1),
            "race_id": race_id,
            "meeting_id": "2020-03-04",
        }
        loads.apply_race_loads(
            year, make_dataframe(spark, RACE_LOADS, [row]), **options
        )
        return count_races_by_month(year)

    partitioned_files = {
        file for file in year.read(RACES).inputFiles() if "/month=2020" in file
    }
    counts_before = load_race("first")
    assert (counts_before[None], counts_before["2020-03"]) == (2, 2 * RACES_PER_DAY)
    with work_done(spark) as metrics:
        assert load_race("second", most_unfiled_bytes=1) == counts_before | {
            None: 1,
            "2020-03": 2 * RACES_PER_DAY + 2,
        }
    assert metrics.rows_shuffled < 2 * RACES_PER_DAY
    assert len(partitioned_files) >= 12 and partitioned_files < set(
        year.read(RACES).inputFiles()
    )


def test_file_races_command_partitions_former_orphan_and_is_idempotent(spark, year):
    year.commit(
        insert_if_absent(
            MEETINGS,
            make_dataframe(
                spark, MEETINGS, [{"meeting_id": "late", "date_utc": "2021-01-01"}]
            ),
        )
    )
    cli.main([year.folder.location, "file-races"])
    counts_by_month = count_races_by_month(year)
    listing = year.listing(RACES.name)
    assert None not in counts_by_month and counts_by_month["2021-01"] == 1
    file_races(year)
    assert year.listing(RACES.name) == listing


def test_partitioning_plain_parquet_preserves_rows_and_matches_compaction(
    spark, awkward_dir
):
    partitioned_store, compacted_store = (
        Store(spark, awkward_dir).sandbox() for _ in range(2)
    )
    file_races(partitioned_store)
    compact(compacted_store, [RACES])
    assert count_races_by_month(partitioned_store) == count_races_by_month(
        compacted_store
    )
    assert_same_rows(partitioned_store.read(RACES), read_rows(awkward_dir, RACES.name))
