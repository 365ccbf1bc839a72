"""Tests that each pipeline stage applies its filter or transformation. All PII in this module is synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from furlong.llm import bpe
from furlong.llm.inputs import load_word_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    collect_sorted,
    labels,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import read_rows

BENCHMARK_ITEM = generate_prose(500, 30)
HIGH_QUALITY_TEXTS = [generate_prose(seed, 25) for seed in range(40)]
LOW_QUALITY_TEXTS = [
    generate_prose(seed, 25).replace(" ", "### ") for seed in range(40, 60)
]
LEAK = f"{generate_prose(61, 20)} {BENCHMARK_ITEM}"
PERSONAL = (
    f"{generate_prose(62, 40)} jo@example.com, May 1, 1980 {generate_prose(63, 40)}"
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *HIGH_QUALITY_TEXTS,
        *LOW_QUALITY_TEXTS,
        HIGH_QUALITY_TEXTS[0].replace(" ", "  "),
        LEAK,
        PERSONAL,
    ]
    documents(spark, texts).withColumn(
        "n_chars", length("text").cast("long")
    ).write.parquet(f"{data_dir}/documents.parquet")
    label_rows = [
        (doc_id, int(not 40 <= doc_id < 60))
        for doc_id in [*range(0, 60, 2), 60, 61, 62]
    ]
    labels(spark, label_rows).write.parquet(f"{data_dir}/labels.parquet")
    benchmark(spark, [BENCHMARK_ITEM]).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, keyed, corpus_dir, tmp_path):
    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == input_df.schema
        stage(spark, docs_df, corpus_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        doc_ids_by_stage.append([row["doc_id"] for row in collect_sorted(docs_df)])
    assert doc_ids_by_stage == [
        [*range(40), *extra_ids]
        for extra_ids in ([60, 61, 62], [61, 62], [62], [62], [62])
    ]
    *clean_rows, pii_row = collect_sorted(docs_df)
    assert [row["text"] for row in clean_rows] == HIGH_QUALITY_TEXTS
    assert "jo@" not in pii_row["text"] and "May 1, 1980" not in pii_row["text"]
    assert pii_row["n_chars"] == len(pii_row["text"])
    for row in [*clean_rows, pii_row]:
        assert (
            row["n_tokens"] == len(row["token_ids"]) == len(row["decoded"].split(" "))
        )
    for row in collect_sorted(
        bpe.decode(docs_df, load_word_vocabulary(), as_text=True)
    ):
        assert row["decoded"].replace("</w>", "").replace(" ", "") == row[
            "text"
        ].lower().replace(" ", "")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, keyed, corpus_dir, name, stage
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 100_000), "twice", "twice"]
    conflicting_columns = dict.fromkeys(
        ["score", "fingerprint", "contaminated", "matches", "pseudonyms", "quality"],
        lit("mine"),
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * 9 + [99, 99])
    ).withColumns(conflicting_columns)
    input_rows = collect_sorted(docs_df)
    output_rows = collect_sorted(stage(spark, docs_df, corpus_dir))
    assert len(output_rows) == len(texts) - 3 * (name == "simhash_near_dedup")
    assert all(input_rows[row["place"]].items() <= row.items() for row in output_rows)
    assert collect_sorted(stage(spark, docs_df.limit(0), corpus_dir)) == []


def test_pipeline_end_to_end_on_sample_data(
    spark, keyed, sample_dir, sample_texts, sample_quality
):
    rows = collect_sorted(corpus_pipeline.run(spark, sample_dir), "doc_id")
    benchmark_items = [row["text"] for row in read_rows(sample_dir, "benchmark")]
    assert 0.7 * len(sample_texts) < len(rows) == len({row["text"] for row in rows})
    assert not any(
        item in (row["text"] or "") for row in rows for item in benchmark_items
    )
    low_quality_rows = [row for row in rows if sample_quality.get(row["doc_id"]) == 0]
    assert len(low_quality_rows) <= 0.1 * list(sample_quality.values()).count(0)


def test_cli_exits_without_pseudonym_key(spark, corpus_dir, tmp_path):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([corpus_dir, str(tmp_path / "tokens")])
    assert not (tmp_path / "tokens").exists()


def test_tokenize_overwrites_existing_output_columns(spark, corpus_dir):
    docs_df = documents(spark, ["the"]).withColumns(
        dict.fromkeys(["n_tokens", "decoded"], lit("mine"))
    )
    [row] = collect_sorted(corpus_pipeline.tokenize(spark, docs_df, corpus_dir))
    assert (row["n_tokens"], row["decoded"]) == (1, "the</w>")
