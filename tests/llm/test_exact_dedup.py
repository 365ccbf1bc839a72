"""Tests that exact deduplication matches grouping by full text while shuffling little more than fingerprints."""

import hashlib
import math
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, explode, lit

from furlong.llm import exact_dedup, golomb, queries
from furlong.llm.exact_dedup import exchange_fingerprints, group_exact_duplicates
from furlong.llm.frames import materialize_bucketed
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan


def brute_force_dedup(rows: list[dict]) -> list[dict]:
    groups = {}
    for row in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row["text"] or ""), []).append(
            row
        )
    result = []
    for text, group in groups.items():
        canonical_row = min(
            group,
            key=lambda row: (
                -len(row["text"] or ""),
                row["doc_id"] is None,
                row["doc_id"] or 0,
            ),
        )
        group_fields = {
            "keep_id": canonical_row["doc_id"],
            "group_size": len(group),
            "normalised_text": text,
        }
        result += [
            {"doc_id": row["doc_id"], "kept": row is canonical_row, **group_fields}
            for row in group
        ]
    return result


def assert_groups_match_reference(corpus, **options) -> None:
    actual_df = group_exact_duplicates(corpus, **options).drop("text", "place")
    assert_same_rows(actual_df, brute_force_dedup(collect_sorted(corpus)))


@given(st.sets(st.integers(0, 2**62) | st.integers(0, 40), min_size=1))
def test_golomb_encoding_round_trips(values):
    assert golomb.decode(golomb.encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_golomb_encoded_size_is_near_optimal():
    values = np.unique(np.random.default_rng(1).integers(0, 10**7, 10**4))
    assert 8 * len(golomb.encode(values)) / len(values) < math.log2(1000) + 1.6


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force_dedup(sample_documents)
    assert any(row["group_size"] > 1 for row in expected)
    for row in expected:
        row["text_sha256"] = hashlib.sha256(
            row.pop("normalised_text").encode()
        ).hexdigest()
    assert_same_rows(queries.exact_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize("false_suspects", [0.001, 1000])
def test_result_is_unaffected_by_fingerprint_collisions_and_partitioning(
    spark, monkeypatch, false_suspects
):
    monkeypatch.setattr(exact_dedup, "_POSITION_BITS", 7)
    texts = [
        generate_prose(index % 500, 6).replace(" ", " \n"[: index % 3])
        for index in range(700)
    ] + ["hot text"] * 350
    assert_groups_match_reference(
        documents(spark, texts), false_suspects=false_suspects, owner_fingerprints=40
    )


def test_handles_edge_case_texts_null_ids_ties_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\xa0b",
        "a b",
        "ab  ",
        "ab  ",
        " ab ",
        "🙂 ",
        " 🙂",
        *[generate_prose(1, 300_000)] * 2,
    ]
    assert_groups_match_reference(
        documents(spark, texts, [*range(8), None, 9, 11, 11, None, None, None, 21, 20])
    )


def test_preserves_extra_columns_with_conflicting_names(spark):
    corpus = with_conflicting_columns(documents(spark, ["a", "a ", "b"]))
    extra_columns = {
        "KEPT": lit("mine"),
        "sender": lit(1),
        "words": lit(2),
        "nothing": lit(None),
    }
    rows = collect_sorted(group_exact_duplicates(corpus.withColumns(extra_columns)))
    assert [(row["kept"], row["keep_id"]) for row in rows] == [
        (False, 1),
        (True, 1),
        (True, 2),
    ]
    output_columns = ["keep_id", "group_size", "kept", "normalised_text"]
    assert list(rows[0]) == [
        *corpus.columns,
        "sender",
        "words",
        "nothing",
        *output_columns,
    ]
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"mine"}


def test_empty_input_returns_empty_result_and_leaves_catalog_unchanged(spark):
    tables_before = spark.catalog.listTables()
    assert collect_sorted(group_exact_duplicates(documents(spark, []))) == []
    assert spark.catalog.listTables() == tables_before


def test_shuffles_only_fingerprint_messages_and_duplicate_candidates(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids_df = spark.range(0, 6000, numPartitions=3)
    hashes_df = ids_df.selectExpr(
        "id div 2000 AS sender",
        "int(id % 2000) AS position",
        "xxhash64(id % 5900) AS hash",
    )
    bitmaps_df = exchange_fingerprints(
        materialize_bucketed(hashes_df, "sender"), 0.001, 1000
    )
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", executed_plan(bitmaps_df)
    ) == ["sender", "owner"]
    assert (
        200
        <= bitmaps_df.select(explode("words")).agg(F.sum(bit_count("col"))).first()[0]
        <= 230
    )

    plan = executed_plan(group_exact_duplicates(documents(spark, ["a", "a", "b"])))
    [anti_join_plan] = re.findall(
        r"ShuffledHashJoin .*LeftAnti.*?FileScan", plan, re.DOTALL
    )
    assert "Exchange" not in anti_join_plan
