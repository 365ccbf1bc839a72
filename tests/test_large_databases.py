"""Tests for reading SQLite databases too large to hold in a single task, using synthetic rows."""

from furlong.sources import sqlite
from tests.support import record_batch_sizes, make_hadoop_only_uri
from tests.test_sources import make_database


def test_large_remote_databases_are_sent_to_python_in_small_batches(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "databases"
    folder.mkdir()
    row_counts = {"a, [1] {x} #%20*.db": 20_001, "b.db": 18_000, "small.db": 3}
    for name, count in row_counts.items():
        script = f"""
            CREATE TABLE races AS
            WITH RECURSIVE ids(id) AS (SELECT 1 UNION ALL SELECT id + 1 FROM ids WHERE id < {count})
            SELECT id AS race_id, printf('%01000d', id) AS name FROM ids"""
        make_database(folder / name, script)

    batch_sizes = record_batch_sizes(spark, monkeypatch)
    races_df = sqlite.read_databases(spark, [make_hadoop_only_uri(spark, folder)])[
        "races"
    ]
    valid_df = races_df.filter(
        "name = lpad(race_id, 1000, '0') AND race_id = string(row_id)"
    )
    assert (
        dict(
            valid_df.selectExpr("substring_index(file, '/', -1) AS file")
            .groupBy("file")
            .count()
            .collect()
        )
        == row_counts
    )
    assert max(batch_sizes) < 3 << 20
