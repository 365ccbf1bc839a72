"""Tests for keyed writes: merge semantics, idempotency and crash recovery."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, raise_error

from furlong import Store
from furlong.operators import balance
from furlong.operators import keys as keys_module
from furlong.operators.keys import KeyFilter
from furlong.schemas import Table, build_schema
from furlong.sources import scratch
from furlong.sources.folders import Folder, location_of
from furlong.sources.raw_tables import compact
from furlong.sources.store import insert_if_absent, replace, upsert
from tests.support import executed_plan, make_dataframe, work_done

PAIRS = Table("pairs", build_schema("key, value int"), ["key"])
OTHER = Table("other", PAIRS.schema, PAIRS.key)
PARTITIONED_BY_KEY = Table("by_key", PAIRS.schema, PAIRS.key, partitioned_by="key")


@pytest.fixture
def pairs(spark):
    return lambda **values: make_dataframe(
        spark, PAIRS, [{"key": key, "value": value} for key, value in values.items()]
    )


def read_as_dict(store: Store, table: Table = PAIRS) -> dict:
    rows = store.read(table).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def files(store: Store) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(store.folder.location).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize(("write", "a"), [(insert_if_absent, 1), (upsert, None)])
def test_keyed_writes_are_idempotent(store, pairs, write, a):
    store.commit(replace(PAIRS, pairs(a=1, c=9)))
    for _ in range(2):
        store.commit(write(PAIRS, pairs(a=None, b=3)))
        assert read_as_dict(store) == {"a": a, "b": 3, "c": 9}


def test_deleted_key_can_be_reinserted(store, pairs):
    store.commit(
        upsert(
            PAIRS,
            pairs(a=1, b=2, z=0).withColumn("gone", expr("value = 0")),
            withdrawn="gone",
        )
    )
    store.commit(
        upsert(PAIRS, pairs(a=0).withColumn("gone", lit(True)), withdrawn="gone")
    )
    assert read_as_dict(store) == {"b": 2}
    store.commit(insert_if_absent(PAIRS, pairs(a=5, b=5)))
    assert read_as_dict(store) == {"a": 5, "b": 2}


def test_failed_commit_is_atomic_and_does_not_block_next_commit(store, pairs):
    store.commit(replace(PAIRS, pairs(a=1)), replace(OTHER, pairs(a=1)))
    failing_df = store.read(OTHER).withColumn(
        "value", raise_error(lit("lost")).cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        store.commit(replace(PAIRS, pairs(a=2)), replace(OTHER, failing_df))
    assert read_as_dict(store) == read_as_dict(store, OTHER) == {"a": 1}
    store.commit(upsert(OTHER, pairs(a=3)))
    assert (read_as_dict(store), read_as_dict(store, OTHER)) == ({"a": 1}, {"a": 3})


def test_writes_preserve_existing_files_and_reader_snapshots(store, pairs):
    store.commit(replace(PAIRS, pairs(a=1)))
    files_before = files(store)
    snapshot_df = store.read(PAIRS)
    store.commit(upsert(PAIRS, pairs(a=2, b=2)))
    compact(store, [PAIRS])
    assert read_as_dict(store) == {"a": 2, "b": 2}
    assert dict(snapshot_df.collect()) == {"a": 1}
    assert files_before.items() <= files(store).items()
    data_files = {f"file:{path}" for path in files(store) if path.suffix == ".parquet"}
    assert (
        set(store.superseded(PAIRS))
        == data_files - set(map(location_of, store.read(PAIRS).inputFiles()))
        != set()
    )


def test_small_files_are_compacted_automatically(store, pairs):
    store.max_small_files = 2
    for value in range(6):
        store.commit(
            (upsert if value % 2 else insert_if_absent)(
                PAIRS, pairs(**{"a": value, f"k{value}": value})
            )
        )
        assert len(store.read(PAIRS).inputFiles()) <= 4
    assert read_as_dict(store) == {"a": 5} | {f"k{value}": value for value in range(6)}


def test_partition_overwrite_clears_target_partitions_without_new_rows(store, pairs):
    store.commit(replace(PARTITIONED_BY_KEY, pairs(a=1, b=1, c=1)))
    store.commit(replace(PARTITIONED_BY_KEY, pairs(a=2, d=2), ["a", "b", "d"]))
    assert read_as_dict(store, PARTITIONED_BY_KEY) == {"a": 2, "c": 1, "d": 2}


def make_sequential_pairs(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "string(1000000 + id) AS key", "int(id) AS value"
    )


def test_small_upsert_rewrites_one_file_without_shuffling_existing_rows(
    spark, store, pairs, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    make_sequential_pairs(spark, 20_000).repartitionByRange(4, "key").write.parquet(
        store.path("pairs.parquet")
    )
    files_before = set(store.read(PAIRS).inputFiles())
    with work_done(spark) as metrics:
        store.commit(upsert(PAIRS, pairs(**{"1000007": -7, "new": 0})))
        actual = read_as_dict(store)
    assert metrics.rows_shuffled < 20
    assert len(files_before - set(store.read(PAIRS).inputFiles())) == 1
    assert actual == dict(make_sequential_pairs(spark, 20_000).collect()) | {
        "1000007": -7,
        "new": 0,
    }


def test_first_upsert_range_partitions_unsorted_file_without_shuffle(
    spark, store, pairs, monkeypatch
):
    monkeypatch.setattr(balance, "_LEAST_RANGE_BYTES", 1)
    make_sequential_pairs(spark, 40_000).coalesce(1).sortWithinPartitions(
        F.hash("key")
    ).write.parquet(store.path("pairs.parquet"))
    with work_done(spark) as metrics:
        store.commit(upsert(PAIRS, pairs(**{"1000007": -7})))
    assert metrics.rows_shuffled < 20
    files_before = set(store.read(PAIRS).inputFiles())
    assert len(files_before) == min(spark.sparkContext.defaultParallelism, 8) + 1
    with work_done(spark) as metrics:
        assert (
            store.lookup(PAIRS, KeyFilter(pairs(**{"1030500": 0}), ["key"])).count()
            == 1
        )
    assert metrics.rows_read <= 2000
    store.commit(upsert(PAIRS, pairs(**{"1030500": -5})))
    assert len(files_before - set(store.read(PAIRS).inputFiles())) == 1
    assert read_as_dict(store) == dict(
        make_sequential_pairs(spark, 40_000).collect()
    ) | {"1000007": -7, "1030500": -5}


@pytest.mark.parametrize(
    "key",
    [
        "string(NULL)",
        "'hot'",
        "if(id % 3 = 0, NULL, id - 500)",
        "date_add(DATE'2020-01-01', int(id % 3))",
    ],
)
def test_range_split_covers_each_row_once_with_null_or_skewed_keys(spark, key):
    range_dfs = balance.split_into_ranges(
        spark.range(1000).selectExpr("id", f"{key} AS key"), "key", [1 << 30]
    )
    assert sorted(row["id"] for df in range_dfs for row in df.collect()) == list(
        range(1000)
    )


def test_small_insert_scan_does_not_grow_with_table_size(spark, store, pairs):
    rows_read = []
    for table, num_rows in ((PAIRS, 20_000), (OTHER, 200_000)):
        store.commit(
            insert_if_absent(
                table, make_sequential_pairs(spark, num_rows).repartition(3)
            )
        )
        with work_done(spark) as metrics:
            store.commit(
                insert_if_absent(
                    table, pairs(**{"1000500": -1, "1019500": -1, "new": 0})
                )
            )
        rows_read.append(metrics.rows_read)
        assert tuple(
            store.read(table).selectExpr("count(*)", "min(value)").first()
        ) == (num_rows + 1, 0)
    assert 0 < rows_read[0] == rows_read[1] <= 2000
    plan = executed_plan(
        store.lookup(OTHER, KeyFilter(pairs(**{"1000500": 0}), ["key"]))
    )
    assert "GreaterThanOrEqual(key,1000500), LessThanOrEqual(key,1000500)" in plan


def test_key_filter_handles_special_characters_sparse_keys_and_broadcast_fallback(
    spark, store, pairs, monkeypatch
):
    existing = {
        key: 0
        for key in ["", "'", "\\", "{}", "é🙂", "\0", *(str(i**3) for i in range(300))]
    }
    updates = dict.fromkeys([*list(existing)[:6], *list(existing)[6::2], "absent"], 1)
    store.commit(replace(PAIRS, pairs(**existing)))
    assert (
        store.lookup(PAIRS, KeyFilter(pairs(**updates), ["key"])).count()
        == len(updates) - 1
    )
    monkeypatch.setattr(keys_module, "BROADCAST_BYTES", 0)
    prefiltered_df = KeyFilter(pairs(**updates), ["key"]).screened(store.read(PAIRS))
    assert updates.keys() - dict(prefiltered_df.collect()).keys() == {"absent"}
    store.commit(upsert(PAIRS, pairs(**updates)))
    assert read_as_dict(store) == existing | updates


@pytest.mark.parametrize("count", [32, 33, 39, 50, 70, 150])
def test_key_ranges_cover_all_keys_with_distinct_prefixes(pairs, count):
    df = pairs(**{f"{i:03d} and a long ending": 0 for i in range(count)})
    key_filter = KeyFilter(df, ["key"])
    assert key_filter.near(df).count() == key_filter.count == count


def test_deleting_last_row_leaves_table_empty(store, pairs):
    store.commit(replace(PARTITIONED_BY_KEY, pairs(a=1)))
    store.commit(
        upsert(
            PARTITIONED_BY_KEY,
            pairs(a=0).withColumn("gone", lit(True)),
            withdrawn="gone",
        )
    )
    assert read_as_dict(store, PARTITIONED_BY_KEY) == {}


def test_truncated_manifests_are_ignored(store, pairs):
    store.commit(replace(PAIRS, pairs(a=1)))
    for version, content in enumerate(["", 'unfinished\n{"files": {'], start=2):
        Path(store.path(f"pairs/_files/{version}")).write_text(content)
    store.commit(upsert(PAIRS, pairs(b=2)))
    assert read_as_dict(store) == {"a": 1, "b": 2}


def test_concurrent_writes_to_different_tables_do_not_conflict(spark, store, pairs):
    def run_upserts(table: Table) -> None:
        for value in range(4):
            Store(spark, store.folder.location).commit(upsert(table, pairs(a=value)))

    with ThreadPoolExecutor() as pool:
        list(pool.map(run_upserts, (PAIRS, OTHER, PARTITIONED_BY_KEY)))
    assert (
        read_as_dict(store)
        == read_as_dict(store, OTHER)
        == read_as_dict(store, PARTITIONED_BY_KEY)
        == {"a": 3}
    )


def test_read_does_not_list_commits_or_previous_versions(
    spark, store, pairs, monkeypatch
):
    for value in range(13):
        store.commit(replace(PAIRS, pairs(a=value)))
    monkeypatch.setattr(Folder, "names", pytest.fail)
    assert read_as_dict(Store(spark, store.folder.location)) == {"a": 12}


def test_sandbox_reads_base_store_without_modifying_it(store, pairs):
    store.commit(replace(PAIRS, pairs(a=1, b=1)))
    store.commit(upsert(PAIRS, pairs(a=2, b=2)))
    files_before = files(store)
    sandbox = store.sandbox()
    sandbox.commit(upsert(PAIRS, pairs(a=3)))
    assert read_as_dict(sandbox) == {"a": 3, "b": 2}
    assert files(store) == files_before


def test_reading_missing_table_raises_unless_missing_ok(store):
    with pytest.raises(FileNotFoundError):
        store.read(PAIRS)
    assert store.read(PAIRS, missing_ok=True).collect() == []


@pytest.mark.parametrize(
    "location", ["{}/a b,c%20é", "file://{}/store/", "file:{}//store"]
)
def test_store_accepts_path_and_uri_variants(spark, tmp_path, pairs, location):
    store = Store(spark, location.format(tmp_path))
    store.commit(replace(PAIRS, pairs(a=0, b=2)))
    store.commit(upsert(PAIRS, pairs(a=1)))
    assert read_as_dict(store) == {"a": 1, "b": 2}


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.create_scratch_folder(spark, "trial").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file for file in scratch.stage(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    unscoped_dir = scratch.create_scratch_folder(spark, "outside")
    with scratch.scratch_scope():
        scoped_dir = scratch.create_scratch_folder(spark, "inside")
        assert Path(scoped_dir).is_dir()
    assert Path(unscoped_dir).is_dir() and not Path(scoped_dir).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    mock_session = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(mock_session, "trial")
