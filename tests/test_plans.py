"""Tests for the end-to-end pipelines and the CLI."""

from pathlib import Path

import pytest

from furlong import Store
from furlong.cleaning.meetings import CLEAN_MEETINGS
from furlong.cleaning.price_gate import QUARANTINED_RUNNERS, UnreadablePricesError
from furlong.cleaning.runners import CLEAN_RUNNERS
from furlong.cli import main
from furlong.expected import get_expected_sql, prepend_ctes
from furlong.ingest import queries as ingest
from furlong.ingest.rejects import FEED_REJECTS, read_all_rejects
from furlong.plans import backfill, monthly_refresh, queries
from furlong.plans.monthly_refresh import MONTHLY_RUNNERS
from furlong.schemas import HORSE_RESULTS, MEETINGS, RAW_TABLES
from tests import slow_pages
from tests.documents import feed_body, form_block, overview_block
from tests.support import (
    assert_same_rows,
    at,
    listed_races,
    read_rows,
    collect_rows,
    run_sql,
    drop_columns,
    write_tables,
)

SUMMARY_SQL = """
SELECT race_id, day AS date_utc, venue, race_class, total_prize, winning_time, count(raw_number) AS runners,
       count(*) FILTER (finish_position = 1) AS winners, count(*) FILTER (rating > 0) AS rated,
       coalesce(sum(career_starts), 0)::BIGINT AS career_starts
FROM typed_races
LEFT JOIN meeting_days USING (meeting_id)
LEFT JOIN typed_runners USING (race_id)
GROUP BY ALL"""


def reference_backfill(data_dir: str, work_dir: Path) -> list[dict]:
    tables = {
        name: read_rows(data_dir, name)
        for name in ("race_details", "horse_results", "landed_pages")
    }
    tables["meetings"] = run_sql(
        data_dir, get_expected_sql(ingest.ingest_feed_meetings)
    )
    tables["races"] = run_sql(data_dir, get_expected_sql(ingest.ingest_feed_races))
    feed_output_dir = write_tables(work_dir / "fed", **tables)
    tables["race_details"], runners = slow_pages.load(
        feed_output_dir, listed_races(feed_output_dir)
    )
    tables["horse_results"] = drop_columns(runners, "landed_at")
    return run_sql(
        write_tables(work_dir / "loaded", **tables), prepend_ctes(SUMMARY_SQL)
    )


def test_backfill_matches_reference(spark, sample_dir, tmp_path):
    assert_same_rows(
        queries.backfill_end_to_end(spark, sample_dir),
        reference_backfill(sample_dir, tmp_path),
    )


def test_backfill_resumes_after_failure(spark, awkward_dir, tmp_path, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    store = Store(spark, awkward_dir).sandbox()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(backfill, "publish_clean_tables", raise_connection_error)
        backfill.backfill(store)
    backfill.backfill(store)
    assert_same_rows(
        backfill.build_race_summary(store), reference_backfill(awkward_dir, tmp_path)
    )
    rejects = read_all_rejects(store).select(*FEED_REJECTS.key).collect()
    assert len(rejects) == len(set(rejects))
    assert {reject.stage for reject in rejects} == {"feed", "pages"}


def test_refresh_rewrites_only_changed_partitions_and_matches_full_rebuild(
    spark, tmp_path
):
    def make_runner(month: int, **overrides) -> dict:
        return {
            "meeting_id": str(month),
            "race_id": f"r{month}",
            "running_number": "1",
            "sp": "",
        } | overrides

    loads = [make_runner(1), make_runner(2, sp=None), make_runner(3, meeting_id="4")]
    folder = write_tables(
        tmp_path,
        meetings=[
            {"meeting_id": str(month), "date_utc": f"2020-0{month}-15"}
            for month in range(1, 5)
        ],
        horse_results=[make_runner(1), make_runner(2), make_runner(3), make_runner(9)],
        runner_loads=[
            load | {"load_id": index, "landed_at": at(0)}
            for index, load in enumerate(loads)
        ],
    )
    store = Store(spark, folder)
    monthly_refresh.build_monthly_runners(store)
    files_before = set(store.read(MONTHLY_RUNNERS).inputFiles())

    assert monthly_refresh.refresh_monthly_runners(store) == [
        "2020-02",
        "2020-03",
        "2020-04",
    ]
    refreshed_df = store.read(MONTHLY_RUNNERS)
    unchanged_files = files_before & set(refreshed_df.inputFiles())
    assert sorted(Path(file).parent.name for file in unchanged_files) == [
        "month=2020-01",
        "month=unknown",
    ]
    assert monthly_refresh.refresh_monthly_runners(store) == []
    monthly_refresh.build_monthly_runners(store)
    assert_same_rows(refreshed_df, store.read(MONTHLY_RUNNERS))


def test_strict_cleaning_quarantines_unparseable_prices_and_publishes_nothing(
    spark, tmp_path
):
    runners = [
        {"race_id": "1", "running_number": str(n), "sp": sp}
        for n, sp in enumerate(["$4.60", "-", " 0.5 ", None])
    ]
    raw_store = Store(spark, write_tables(tmp_path / "raw", horse_results=runners))
    clean_store = Store(spark, str(tmp_path / "clean"))
    with pytest.raises(UnreadablePricesError):
        main(
            [
                str(tmp_path / "raw"),
                "clean",
                "--strict",
                "--to",
                str(tmp_path / "clean"),
            ]
        )
    assert not clean_store.has(CLEAN_RUNNERS) and not clean_store.has(CLEAN_MEETINGS)
    assert_same_rows(
        clean_store.read(QUARANTINED_RUNNERS),
        raw_store.read(HORSE_RESULTS).filter("sp = '$4.60'"),
    )


def test_cli_end_to_end_from_landed_file_to_query_result(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    location = store.folder.location
    landing_dir.mkdir()
    for day in ("2020-01-04", "2020-01-05"):
        meeting = {
            "id": day,
            "slug": "river",
            "meetingDateUtc": day,
            "events": [{"id": day, "slug": "plate"}],
        }
        (landing_dir / f"{day}_20250902T000000.000000Z_1.json").write_text(
            feed_body(meeting)
        )

    main([location, "create-tables"])
    assert all(store.has(table) for table in RAW_TABLES)
    main([location, "land-feed-files", str(landing_dir)])
    main([location, "load-feed", "--end", "2020-01-04"])
    main([location, "compact"])
    main(
        [
            location,
            "query",
            "page_request_manifest",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert store.read(MEETINGS).count() == 1
    urls = sorted(
        row["url"] for row in collect_rows(spark.read.parquet(str(tmp_path / "result")))
    )
    assert urls == [
        "https://racing.example/form-guide/gallops/river/plate/full-form",
        "https://racing.example/form-guide/gallops/river/plate/overview",
        "https://racing.example/results/gallops/river/plate",
    ]
