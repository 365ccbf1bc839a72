"""Edge-case tests for every operator: empty input, nulls, duplicate rows, very long texts and conflicting column names."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from furlong.llm import bpe
from furlong.llm.decontamination import find_contamination
from furlong.llm.inputs import load_word_vocabulary
from furlong.llm.language_model import score_texts
from furlong.llm.pseudonyms import pseudonymise
from furlong.llm.quality_classifier import score_quality, train_classifier
from furlong.llm.quality_rules import apply_quality_rules
from furlong.llm.secret_scan import find_secrets
from furlong.llm.simhash_dedup import group_near_duplicates
from furlong.llm.substring_dedup import remove_repeated_words
from furlong.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    collect_sorted,
    labels,
    generate_prose,
    with_conflicting_columns,
)


def make_sample_labels(corpus: DataFrame) -> DataFrame:
    return with_conflicting_columns(
        labels(corpus.sparkSession, [(1, 1), (1, 1), (2, 0), (3, None), (None, 0)])
    )


def round_trip(corpus: DataFrame) -> DataFrame:
    vocabulary = load_word_vocabulary()
    return bpe.decode(bpe.encode(corpus, vocabulary), vocabulary)


# Operators under test, keyed by one of their output columns.
OPERATORS = {
    "score": lambda corpus: score_quality(
        corpus, train_classifier(corpus, make_sample_labels(corpus), steps=3)
    ),
    "kept": lambda corpus: apply_quality_rules(corpus, make_sample_labels(corpus)),
    "kept_text": remove_repeated_words,
    "pseudonyms": lambda corpus: pseudonymise(corpus, b"made up"),
    "kept_bytes": remove_repeated_bytes,
    "component_id": group_near_duplicates,
    "matches": lambda corpus: find_contamination(
        corpus,
        with_conflicting_columns(
            benchmark(corpus.sparkSession, [generate_prose(1, 20)])
        ),
    ),
    "token_ids": round_trip,
    "base_score": lambda corpus: score_texts(corpus, col("doc_id") > 1),
    "secrets": find_secrets,
}


@pytest.mark.parametrize("output", OPERATORS)
def test_empty_input_returns_empty_result(spark, output):
    result_df = OPERATORS[output](documents(spark, []))
    assert output in result_df.columns
    assert collect_sorted(result_df) == []


@pytest.mark.parametrize("output", OPERATORS)
def test_handles_edge_case_rows_and_preserves_extra_columns(spark, output):
    texts = [
        generate_prose(2, 100),
        generate_prose(2, 100),
        generate_prose(1, 300_000),
        *EDGE_CASE_TEXTS,
    ]
    corpus = with_conflicting_columns(
        documents(spark, texts, [1, 1, 9, None, None, 2, 2, 3, 4, 5, 6])
    )
    result_df = OPERATORS[output](corpus.withColumn(output.upper(), lit("mine")))
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert not [
        name
        for name in result_df.columns
        if name.startswith("_") and name not in CONFLICTING_COLUMN_NAMES
    ]
    rows = collect_sorted(result_df)
    assert [row["place"] for row in rows] == list(range(len(texts)))
    assert rows[0] | {"place": 1} == rows[1] or rows[0]["score"] == pytest.approx(
        rows[1]["score"]
    )
    for row in rows:
        assert row[output] not in (None, "mine")
        assert {row[name] for name in CONFLICTING_COLUMN_NAMES} == {"mine"}


@pytest.mark.parametrize(
    "output", ["kept_text", "kept_bytes", "component_id", "token_ids", "base_score"]
)
def test_all_null_texts_produce_non_null_output(spark, output):
    rows = collect_sorted(OPERATORS[output](documents(spark, [None] * 3)))
    assert [row[output] is None for row in rows] == [False] * 3
