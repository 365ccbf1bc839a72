"""Tests for ingesting landing folders and SQLite files. All inputs, including the corrupt ones, are synthetic."""

import sqlite3
from contextlib import closing
from datetime import date

import pytest

from furlong.schemas import HORSE_RESULTS, LANDED_FEED, LANDED_PAGES, MEETINGS, RACES
from furlong.sources import deliveries, feed_files, page_files, raw_tables, sqlite
from tests.support import at, collect_rows, make_hadoop_only_uri


def test_every_feed_file_is_ingested_or_recorded_as_skipped(store, tmp_path):
    bodies = [
        b"",
        '{\r\n "data": {"meetingsGrouped": [{"group": "é"}, null]}\n}\n'.encode(),
        b'{"data": nu',
        b"\xff\xfe",
    ]
    folder = tmp_path / "landing area"
    (folder / "2020" / "01").mkdir(parents=True)
    for attempt, body in enumerate(bodies, start=1):
        subfolder = folder / "2020" / "01" if attempt > 1 else folder
        (subfolder / f"2020-01-04_20250902T000100.000060Z_{attempt}.json").write_bytes(
            body
        )
    (folder / "2020" / "notes.txt").write_text("not a response")
    (folder / "2020" / "2020-13-40_20250902T000100.000060Z_1.json").write_text("{}")

    for _ in range(2):
        feed_files.land_feed_files(store, str(folder))
    landed_df = store.read(LANDED_FEED).orderBy("attempt")
    assert [row[0] for row in landed_df.selectExpr("binary(body)").collect()] == bodies
    assert [
        tuple(row.values())
        for row in collect_rows(feed_files.describe_responses(landed_df))
    ] == [
        (
            date(2020, 1, 4),
            at(1.000001),
            attempt,
            len(bodies[attempt - 1]),
            group_count is not None,
            group_count,
        )
        for attempt, group_count in enumerate([0, 2, None, None], start=1)
    ]
    assert store.read(feed_files.SKIPPED_FILES).count() == 2


def test_page_ingest_detects_encoding_from_content_and_skips_processed_files(
    store, tmp_path
):
    cases = [
        (b"", "utf-8", ""),
        ("<p>é\r\n".encode(), "utf-8", "<p>é\r\n"),
        ("\ufeff\ufeffé".encode(), "utf-8", "\ufeffé"),
        ("\ufeff🙂".encode("utf-16le"), "utf-16le", "🙂"),
        ("\ufeffé".encode("utf-16be") + b"\x00", "utf-16be", "é\ufffd"),
        (b"\x80\x81\xe9", "windows-1252", "€\x81é"),
    ]
    folder = tmp_path / "landing" / "meeting=" / "race=a%2Fb+%C3%A9"
    folder.mkdir(parents=True)
    for attempt, (content, _, _) in enumerate(cases):
        (
            folder / f"form_20250902T000100.000000Z_{attempt}_{attempt or 'none'}.html"
        ).write_bytes(content)
    (folder / "index.html").write_text("not a fetch")

    file_metadata = collect_rows(
        page_files.land_page_files(store, str(tmp_path / "landing")).orderBy("attempt")
    )
    assert [
        (row["file_bytes"], row["encoding"], row["html_length"])
        for row in file_metadata
    ] == [(len(content), encoding, len(html)) for content, encoding, html in cases]
    assert page_files.land_page_files(store, str(tmp_path / "landing")).isEmpty()
    assert [
        tuple(row.values())
        for row in collect_rows(store.read(LANDED_PAGES).orderBy("attempt"))
    ] == [
        ("", "a/b é", "form", at(1), attempt, attempt or None, html)
        for attempt, (_, _, html) in enumerate(cases)
    ]
    assert store.read(page_files.SKIPPED_FILES).count() == 1


def make_database(path, script: str) -> bytes:
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)
    return path.read_bytes()


@pytest.mark.parametrize("mounted", [True, False])
def test_chunked_sqlite_import_is_idempotent_and_leaves_sources_unchanged(
    spark, store, tmp_path, mounted
):
    folder = tmp_path / "old databases"
    folder.mkdir()
    scripts = {
        folder / "a #1.db": """
            CREATE TABLE races (race_id TEXT, name TEXT, event_number, distance INTEGER, is_abandoned BOOLEAN);
            INSERT INTO races VALUES ('1', '', 7, 1200, 1), ('2', NULL, '8', '', ''), ('3', 'É', 9, '1200m', 0);
            INSERT INTO races (rowid, race_id, distance) VALUES (9000000000000, '4', 1200.5);
            CREATE TABLE meetings (meeting_id TEXT, penetrometer REAL);
            INSERT INTO meetings VALUES ('1', 0.1 + 0.2), ('2', '');""",
        folder / "b.sqlite": """
            PRAGMA journal_mode = WAL;
            CREATE TABLE races (race_id TEXT, name TEXT);
            INSERT INTO races VALUES ('1', 'repeated'), ('5', 'new');
            CREATE TABLE horse_results (race_id TEXT);
            CREATE TABLE unrelated (x);""",
    }
    original_bytes = {
        path: make_database(path, script) for path, script in scripts.items()
    }

    assert (
        sqlite.find_row_id_ranges(spark, [str(folder)], rows_per_range=2)
        .filter("table_name = 'races'")
        .count()
        == 4
    )
    for _ in range(2):
        sqlite.import_databases(
            store,
            str(folder) if mounted else make_hadoop_only_uri(spark, folder),
            rows_per_range=2,
        )
    races_df = store.read(RACES).select(
        "race_id", "name", "event_number", "distance", "is_abandoned"
    )
    assert sorted(map(tuple, races_df.collect())) == [
        ("1", "", "7", 1200, True),
        ("2", None, "8", None, None),
        ("3", "É", "9", None, False),
        ("4", None, None, None, None),
        ("5", "new", None, None, None),
    ]
    assert dict(
        store.read(MEETINGS).select("meeting_id", "penetrometer").collect()
    ) == {"1": 0.1 + 0.2, "2": None}
    assert store.read(HORSE_RESULTS).isEmpty()
    assert {path: path.read_bytes() for path in folder.iterdir()} == original_bytes

    totals = {
        (row[0], row[1]): row[2:] for row in raw_tables.column_totals(store).collect()
    }
    assert len(totals) == 98
    assert totals["races", "name"] == (5, 2, 1, 3, 4.0)
    assert totals["races", "is_abandoned"] == (5, 3, 0, 2, 1.0)
    assert totals["horse_results", "name"] == (0, 0, 0, 0, 0.0)


def test_merge_deliveries_is_ordered_idempotent_and_atomic(spark, store, tmp_path):
    def create_delivery(name: str, values_sql: str = "") -> None:
        (tmp_path / "inbox" / name).mkdir(parents=True)
        script = "CREATE TABLE {0} (race_id, name, running_number DEFAULT 1);"
        if values_sql:
            script += f"INSERT INTO {{0}} (race_id, name) VALUES {values_sql};"
        make_database(
            tmp_path / "inbox" / name / "racing.db",
            script.format("races") + script.format("horse_results"),
        )

    create_delivery("base", "('1', NULL), ('2', 'b')")
    create_delivery("2025-09-02", "('1', ''), ('2', 'b'), ('3', 'c')")
    create_delivery("2025-09-03")
    create_delivery("_uploading", "('9', 'z')")
    inbox_uri = make_hadoop_only_uri(spark, tmp_path / "inbox")
    corrupt_path = tmp_path / "inbox" / "2025-09-03" / "racing.db"
    original_bytes = corrupt_path.read_bytes()
    corrupt_path.write_bytes(b"not a database" * 100)
    with pytest.raises(Exception, match="not a database"):
        deliveries.merge_deliveries(store, inbox_uri)
    assert not store.has(RACES) and not store.has(deliveries.DELIVERY_LEDGER)
    corrupt_path.write_bytes(original_bytes)
    deliveries.merge_deliveries(store, inbox_uri)
    create_delivery("2025-09-04", "('1', '')")
    for _ in range(2):
        deliveries.merge_deliveries(store, inbox_uri)

    ledger = {
        row[:2]: row[2:] for row in store.read(deliveries.DELIVERY_LEDGER).collect()
    }
    assert len(ledger) == 16
    assert ledger["base", "meetings"] == (0, 0, 0, 0) and ledger[
        "2025-09-03", "races"
    ] == (0, 0, 0, 3)
    assert (
        ledger["2025-09-02", "races"]
        == ledger["2025-09-02", "horse_results"]
        == (3, 1, 1, 3)
    )
    assert (ledger["2025-09-04", "races"], ledger["2025-09-04", "horse_results"]) == (
        (1, 0, 1, 3),
        (1, 0, 0, 3),
    )
    assert dict(store.read(RACES).select("race_id", "name").collect()) == {
        "1": None,
        "2": "b",
        "3": "c",
    }
    assert dict(store.read(HORSE_RESULTS).select("race_id", "name").collect()) == {
        "1": "",
        "2": "b",
        "3": "c",
    }
