"""Tests for running SQL queries against a store."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import lit, raise_error

from furlong import Store
from furlong.cli import main
from furlong.schemas import RACES, Table, build_schema
from furlong.sources.store import insert_if_absent, replace, upsert
from furlong.sources.views import run_sql, read_stored_tables
from tests.support import make_dataframe, write_tables

NOTES = Table("notes", build_schema("race_id, note"), ["race_id"])


@pytest.fixture
def noted(spark, tmp_path) -> Store:
    store = Store(spark, write_tables(tmp_path / "tables", races=[{"race_id": "1"}]))
    store.commit(
        upsert(NOTES, make_dataframe(spark, NOTES, [{"race_id": "1", "note": "old"}]))
    )
    return store


def test_sql_resolves_latest_snapshot_and_schema_from_store_location(
    spark, noted, tmp_path
):
    query = "WITH own AS (FROM notes) SELECT '{' || note FROM races LEFT JOIN own USING (race_id) ORDER BY race_id;"
    snapshot_df = run_sql(noted, query)
    noted.commit(
        upsert(NOTES, make_dataframe(spark, NOTES, [{"race_id": "1", "note": "new"}])),
        insert_if_absent(RACES, make_dataframe(spark, RACES, [{"race_id": "2"}])),
    )
    failing_df = noted.read(NOTES).withColumn(
        "note", raise_error(lit("lost")).cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        noted.commit(
            replace(Table("unfinished", NOTES.schema, NOTES.key), noted.read(NOTES)),
            replace(NOTES, failing_df),
        )

    copied_store = Store(
        spark.newSession(),
        shutil.copytree(noted.folder.location, str(tmp_path / "copy")),
    )
    assert [note for note, in snapshot_df.collect()] == ["{old"]
    assert [note for note, in run_sql(copied_store, query).collect()] == ["{new", None]
    tables = read_stored_tables(copied_store)
    assert "unfinished" not in tables and tables["races"].schema == RACES.schema
    assert all("/copy/" in file for file in tables["races"].inputFiles())
    assert copied_store.spark.catalog.listTables() == []


def test_sql_is_read_only(spark, noted, tmp_path):
    paths_before = set(Path(noted.folder.location).rglob("*"))
    for statement in (
        "INSERT INTO notes VALUES ('2', '')",
        "DROP TABLE notes",
        "TABLE notes; TABLE races",
    ):
        with pytest.raises(ParseException):
            run_sql(noted, statement)
    main(
        [
            noted.folder.location,
            "sql",
            "SELECT note FROM notes",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().note == "old"
    assert set(Path(noted.folder.location).rglob("*")) == paths_before
