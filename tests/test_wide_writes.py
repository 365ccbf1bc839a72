"""Tests for the optimizations that speed up writes and downstream reads of large, wide tables."""

import pyarrow.parquet as pq

from furlong import Store
from furlong.functions.numbers import integer, number
from furlong.functions.text import WHITE_SPACE
from furlong.schemas import Table, build_schema

TEXTS = Table("texts", build_schema("id bigint, text"), ["id"])


def test_large_file_is_splittable_by_row_group(spark, store):
    df = spark.range(300_000, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 512) AS text"
    )
    (file,) = store.publish(TEXTS, df).inputFiles()
    assert pq.read_metadata(file).num_row_groups > 1


def test_write_limits_codegen_method_size_and_restores_session_config(
    spark, store, monkeypatch
):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    original_write = Store._write
    observed_values = []
    original_value = spark.conf.get(config_key)

    def spy_write(*args) -> None:
        observed_values.append(spark.conf.get(config_key))
        original_write(*args)

    monkeypatch.setattr(Store, "_write", spy_write)
    store.publish(TEXTS, spark.range(1).selectExpr("id", "'a' AS text"))
    assert (observed_values, spark.conf.get(config_key)) == (["8000"], original_value)


def test_numeric_parsing_ignores_surrounding_whitespace(spark):
    padded_df = spark.createDataFrame(
        [(f"{space}12{space}",) for space in WHITE_SPACE], "text string"
    )
    assert padded_df.select(number("text"), integer("text")).distinct().collect() == [
        (12.0, 12)
    ]
