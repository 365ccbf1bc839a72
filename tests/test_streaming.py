"""Tests that streaming results match batch results despite out-of-order rows, restarts and replays."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from furlong import Store
from furlong.cli import main
from furlong.expected import get_expected_sql
from furlong.ingest.manifests import read_race_worklist
from furlong.ingest.page_layouts import PAGE_KINDS
from furlong.ingest.rejects import read_all_rejects
from furlong.period import ONGOING, Period
from furlong.schemas import (
    HORSE_RESULTS,
    LANDED_FEED,
    LANDED_PAGES,
    MEETINGS,
    RACES,
    RUNNER_LOADS,
    Table,
)
from furlong.sources.discovery import SEAL_MARKER
from furlong.sources.store import insert_if_absent
from furlong.sources.views import read_stored_tables
from furlong.streaming import feed, monitors, pages, queries, runners
from furlong.streaming.runner import LandingFolder, landed_files, start
from furlong.streaming.waiting import PENDING_RACES
from tests import slow_pages
from tests.documents import feed_body, result_block
from tests.support import (
    as_arrow,
    assert_same_rows,
    at,
    executed_plan,
    make_dataframe,
    listed_races,
    read_rows,
    collect_rows,
    run_sql,
    work_done,
    write_tables,
)


class LandingHarness:
    """Write files to a landing folder one at a time, restarting the streaming job after each.

    Each file's mtime is 30 days earlier than the previous one's, simulating a backfill that preserves timestamps.
    """

    def __init__(self, store: Store, folder, table: Table, job, source=LandingFolder):
        self.store = store
        self.folder = folder / "landing"
        self.table = table
        self.job = job
        self.source = source
        self.folder.mkdir()

    def land(self, rows: list[dict]) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            as_arrow(self.table, rows), self.folder / f"{file_index}.parquet"
        )
        os.utime(
            self.folder / f"{file_index}.parquet",
            (time.time() - file_index * 30 * 86_400,) * 2,
        )
        self.resume()

    def resume(self) -> None:
        self.job(
            self.store, self.source(self.table, str(self.folder), files_per_batch=1)
        ).awaitTermination()


@pytest.fixture
def streamed(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream a table in three random micro-batches, simulating a crash right after the second is committed."""

    def run(table: Table, job, source=LandingFolder) -> Store:
        rows = read_rows(awkward_dir, table.name)
        Random(5).shuffle(rows)
        store = Store(spark, awkward_dir).sandbox()
        harness = LandingHarness(store, tmp_path, table, job, source)
        harness.land(rows[0::3])

        def commit_then_fail(*writes) -> None:
            Store.commit(store, *writes)
            raise ConnectionError("stopped before the stream recorded its progress")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            patch.setattr(store, "commit", commit_then_fail)
            harness.land(rows[1::3])
        harness.land(rows[2::3])
        return store

    return run


def test_single_batch_page_ingest_matches_reference(spark, sample_dir):
    _, expected = slow_pages.load(sample_dir, listed_races(sample_dir))
    assert_same_rows(
        queries.stream_page_ingest(spark, sample_dir),
        [row for row in expected if row["landed_at"]],
    )


@pytest.mark.parametrize(
    ("source", "job", "target"),
    [
        (RUNNER_LOADS, runners.stream_clean_runners, runners.LIVE_RUNNERS),
        (RUNNER_LOADS, runners.stream_trainer_totals, runners.TRAINER_TOTALS),
        (LANDED_PAGES, monitors.stream_fetch_health, monitors.FETCH_HEALTH),
        (LANDED_PAGES, monitors.stream_fetch_outages, monitors.FETCH_OUTAGES),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_incremental_table_matches_reference_sql(
    streamed, awkward_dir, source, job, target
):
    expected = run_sql(awkward_dir, get_expected_sql(getattr(queries, job.__name__)))
    assert_same_rows(streamed(source, job).read(target).select(*expected[0]), expected)


def test_fetch_health_with_state_store_matches_reference_sql(
    spark, streamed, awkward_dir
):
    store = streamed(
        LANDED_PAGES, monitors.stream_fetch_health, partial(landed_files, spark)
    )
    assert_same_rows(
        store.read(monitors.FETCH_HEALTH),
        run_sql(awkward_dir, get_expected_sql(queries.stream_fetch_health)),
    )


def test_late_fetch_scan_does_not_grow_with_history(spark, tmp_path):
    """The history has 100 fetches per hour. The first of the two late fetches duplicates one already counted."""
    fetch = {"page_kind": "form", "landed_at": at(5 * 60), "race_id": "500"}
    late_df = make_dataframe(
        spark,
        LANDED_PAGES,
        [fetch | {"attempt": 1, "status": 200}, fetch | {"attempt": 2, "status": 429}],
    )
    landed_at_expr = (
        f"timestamp_seconds({int(at(0).timestamp())} + id div 100 * 3600) AS landed_at"
    )
    rows_read = []
    for hours in (200, 2000):
        store = Store(spark, str(tmp_path / str(hours)))
        history_df = spark.range(hours * 100).selectExpr(
            "string(id) AS race_id",
            "'form' AS page_kind",
            landed_at_expr,
            "1 AS attempt",
            "200 AS status",
        )
        monitors.apply_to_fetch_health(store, history_df)
        with work_done(spark) as metrics:
            monitors.apply_to_fetch_health(store, late_df)
        # Exclude the hourly totals: one small file, scanned once to look up the hour and again to rewrite it.
        rows_read.append(metrics.rows_read - 2 * hours)
        [updated] = collect_rows(
            store.read(monitors.FETCH_HEALTH).filter("attempts != 100")
        )
        assert (updated["hour_start"], updated["attempts"], updated["throttled"]) == (
            at(5 * 60),
            101,
            1,
        )
    assert rows_read[1] <= rows_read[0] < 5000


def test_micro_batches_use_adaptive_execution_for_skew_handling(store, tmp_path):
    plans = []

    def job(store: Store, stream):
        return start(
            stream,
            store,
            "trial",
            lambda df: plans.append(executed_plan(df.distinct())),
            every=None,
        )

    LandingHarness(store, tmp_path, LANDED_PAGES, job).land([{"race_id": "11"}])
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_late_lower_attempt_retracts_rows_from_higher_attempt(spark, tmp_path):
    store = Store(spark, write_tables(tmp_path / "tables"))
    harness = LandingHarness(store, tmp_path, LANDED_FEED, feed.stream_feed)
    base_row = {"feed_date": date(2020, 1, 4), "landed_at": at(0)}
    harness.land(
        [
            base_row
            | {"attempt": 2, "body": feed_body({"id": 1, "events": [{"id": 11}]})}
        ]
    )
    assert [row.race_id for row in store.read(RACES).collect()] == ["11"]
    harness.land(
        [base_row | {"attempt": 1, "body": feed_body({"id": 1, "venue": None})}]
    )
    assert store.read(RACES).isEmpty() and store.read(MEETINGS).isEmpty()
    assert [row.reason for row in read_all_rejects(store).collect()] == ["null_object"]


def test_race_stays_in_worklist_when_late_run_changes_meeting_month(spark, store):
    for minute, day, race_id in ((9, "2020-01-31", "11"), (0, "2020-02-01", "12")):
        body = feed_body({"id": 1, "meetingDateUtc": day, "events": [{"id": race_id}]})
        response = {
            "feed_date": date(2020, 1, 31),
            "landed_at": at(minute),
            "attempt": 1,
            "body": body,
        }
        feed.apply_responses(
            store,
            ONGOING,
            "australia",
            5,
            make_dataframe(spark, LANDED_FEED, [response]),
        )
    worklist_df = read_race_worklist(store, Period(date(2020, 2, 1), date(2020, 2, 1)))
    assert {row.race_id for row in worklist_df.collect()} == {"11", "12"}


def test_late_lower_attempt_restores_original_runner(spark, tmp_path):
    folder = write_tables(
        tmp_path / "tables",
        meetings=[{"meeting_id": "1", "date_utc": "2020-01-04"}],
        races=[{"race_id": "11", "meeting_id": "1"}],
        horse_results=[
            {
                "meeting_id": "1",
                "race_id": "11",
                "running_number": "5",
                "name": "Stored",
            }
        ],
    )
    store = Store(spark, folder)
    harness = LandingHarness(store, tmp_path, LANDED_PAGES, pages.stream_pages)
    base_row = {"race_id": "11", "landed_at": at(0), "status": 200}
    retry_html = result_block("5. Replacement") + result_block("6. Stray")
    harness.land(
        [
            base_row | {"page_kind": kind, "attempt": 2, "html": retry_html}
            for kind in ("results", "overview", "form")
        ]
    )
    assert {row.name for row in store.read(HORSE_RESULTS).collect()} == {
        "Replacement",
        "Stray",
    }
    harness.land(
        [
            base_row
            | {"page_kind": "results", "attempt": 1, "html": result_block("7. Right")}
        ]
    )
    assert {row.name for row in store.read(HORSE_RESULTS).collect()} == {
        "Stored",
        "Right",
    }


def test_streams_default_to_no_end_date_and_process_pending_rows(store, tmp_path):
    body = feed_body({"id": 1, "meetingDateUtc": "2025-07-05", "events": [{"id": 11}]})
    fetch = {
        "race_id": "11",
        "landed_at": at(0),
        "attempt": 1,
        "status": 200,
        "html": result_block("5. Late"),
    }
    inputs_by_job = {
        "feed": as_arrow(
            LANDED_FEED,
            [
                {
                    "feed_date": date(2025, 7, 5),
                    "landed_at": at(0),
                    "attempt": 1,
                    "body": body,
                }
            ],
        ),
        "pages": as_arrow(
            LANDED_PAGES,
            [fetch | {"page_kind": kind} for kind in ("results", "overview", "form")],
        ),
    }
    for job, arrow_table in inputs_by_job.items():
        pq.write_to_dataset(arrow_table, tmp_path / job)

    def run_stream(job: str, *options: str) -> None:
        main([store.folder.location, "stream", job, str(tmp_path / job), *options])

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(lambda job: run_stream(job, "--end", "2025-06-30"), inputs_by_job)
        )
    assert store.read(RACES).isEmpty() and store.read(HORSE_RESULTS).isEmpty()
    run_stream("feed")
    run_stream("pages")
    assert [
        (row.meeting_id, row.race_id, row.name)
        for row in store.read(HORSE_RESULTS).collect()
    ] == [("1", "11", "Late")]
    assert (
        store.read(feed.PENDING_RUNS).isEmpty() and store.read(PENDING_RACES).isEmpty()
    )


def test_single_race_batch_does_not_shuffle_existing_runners(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    existing_rows = [
        {"race_id": f"{i}01", "running_number": "1", "trainer": f"t{i}"}
        for i in range(2000)
    ]
    store = Store(spark, write_tables(tmp_path / "tables", horse_results=existing_rows))
    harness = LandingHarness(
        store, tmp_path, RUNNER_LOADS, runners.stream_trainer_totals
    )
    harness.resume()
    with work_done(spark) as metrics:
        harness.land(
            [
                existing_rows[7]
                | {"load_id": 1, "landed_at": at(0), "finish_position": "1st"}
            ]
        )
    assert metrics.rows_shuffled < 200
    assert store.read(runners.TRAINER_TOTALS).filter("wins = 1").first().trainer == "t7"


def test_batch_reads_only_pending_races_whose_dependencies_arrived(spark, store):
    def apply_batch(*rows: dict) -> None:
        pages.apply_pages(store, ONGOING, 5, make_dataframe(spark, LANDED_PAGES, rows))

    fetch = {
        "race_id": "11",
        "landed_at": at(0),
        "attempt": 1,
        "status": 200,
        "html": result_block("5. Late"),
    }
    store.commit(
        insert_if_absent(
            RACES, make_dataframe(spark, RACES, [{"race_id": "11", "meeting_id": "1"}])
        )
    )
    apply_batch(*[fetch | {"page_kind": kind} for kind in PAGE_KINDS])
    other_pending_df = spark.range(200_000, 400_000).selectExpr(
        "'races ' || id AS awaited", "string(id) AS race_id"
    )
    meeting_df = make_dataframe(
        spark, MEETINGS, [{"meeting_id": "1", "date_utc": "2020-01-04"}]
    )
    store.commit(
        insert_if_absent(PENDING_RACES, other_pending_df),
        insert_if_absent(MEETINGS, meeting_df),
    )
    with work_done(spark) as metrics:
        apply_batch()
    assert metrics.rows_read < 10_000 and metrics.rows_shuffled < 200
    assert store.read(HORSE_RESULTS).first().name == "Late"
    assert store.read(PENDING_RACES).count() == 200_000


def test_file_discovery_is_incremental_and_keeps_state_bounded(spark, store, tmp_path):
    folder, batches = tmp_path / "landing", []

    def write_files(*paths: str) -> None:
        for path in paths:
            (folder / path).parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(as_arrow(LANDED_PAGES, [{"race_id": path}]), folder / path)

    def record_batch(df) -> None:
        batches.append({row.race_id for row in df.collect()})

    def run_stream() -> None:
        start(
            LandingFolder(LANDED_PAGES, str(folder), 30),
            store,
            "trial",
            record_batch,
            every=None,
        ).awaitTermination()

    write_files(
        *[f"monday/{i}" for i in range(40)], "monday/_temporary/0", "monday/.half"
    )
    run_stream()
    assert list(map(len, batches)) == [30, 10]
    write_files("monday/late", "tuesday/0")
    (folder / "monday" / SEAL_MARKER).touch()
    run_stream()
    run_stream()
    assert batches[2:] == [{"monday/late", "tuesday/0"}]
    assert read_stored_tables(store)["trial_stream_files"].count() == 1
    assert not any(
        b"day/" in file.read_bytes()
        for file in Path(store.path("_streams")).rglob("*")
        if file.is_file()
    )


def test_trainer_is_removed_from_totals_when_only_runner_is_reassigned(spark, tmp_path):
    existing_row = {
        "race_id": "11",
        "running_number": "5",
        "trainer": "Ann Oak",
        "finish_position": "1st",
    }
    store = Store(
        spark, write_tables(tmp_path / "tables", horse_results=[existing_row])
    )
    harness = LandingHarness(
        store, tmp_path, RUNNER_LOADS, runners.stream_trainer_totals
    )
    harness.land(
        [
            existing_row
            | {
                "load_id": 1,
                "landed_at": at(9),
                "trainer": "Bo Elm",
                "finish_position": "2nd",
            }
        ]
    )
    harness.land([existing_row | {"load_id": 2, "landed_at": at(1)}])
    assert collect_rows(store.read(runners.TRAINER_TOTALS)) == [
        {"trainer": "bo elm", "starts": 1, "wins": 0, "top3": 1}
    ]


def test_late_failure_merges_adjacent_outages(store, tmp_path):
    def make_failures(*minutes: float) -> list[dict]:
        return [
            {
                "race_id": "11",
                "page_kind": "form",
                "attempt": 1,
                "landed_at": at(minute),
            }
            for minute in minutes
        ]

    def read_outages() -> list[tuple]:
        return sorted(
            (row["first_at"], row["last_at"], row["failures"])
            for row in collect_rows(store.read(monitors.FETCH_OUTAGES))
        )

    harness = LandingHarness(
        store, tmp_path, LANDED_PAGES, monitors.stream_fetch_outages
    )
    harness.land(make_failures(5, 25, 35.001))
    assert read_outages() == [(at(minute), at(minute), 1) for minute in (5, 25, 35.001)]
    harness.land(make_failures(15, 25))
    assert read_outages() == [(at(5), at(25), 3), (at(35.001), at(35.001), 1)]
