"""Preprocess raw documents into training tokens: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

``TABLES`` is a directory with the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage consumes
the previous stage's output. All stages but the last return exactly their input columns, regardless of name.
Null text is treated as empty, repeated rows are treated as duplicates, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from furlong.llm import bpe
from furlong.llm.decontamination import find_contamination
from furlong.llm.frames import materialize_steps
from furlong.llm.inputs import (
    PSEUDONYM_KEY_CONFIG,
    repartition_small_table,
    get_pseudonym_key,
    read_table,
    load_word_vocabulary,
)
from furlong.llm.pseudonyms import pseudonymise
from furlong.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    score_quality,
    train_classifier,
)
from furlong.llm.simhash_dedup import drop_near_duplicates
from furlong.session import build_session


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack the full row into a ``document`` struct, so operators cannot overwrite input columns."""
    return repartition_small_table(docs).select("text", struct("*").alias("document"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a byte-level quality classifier trained on ``labels``. Keep all if there are no labels."""
    model = train_classifier(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(_pack_documents(docs), model)
        .filter(col("score") >= MIN_QUALITY_SCORE)
        .select("document.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates."""
    return drop_near_duplicates(
        repartition_small_table(docs), shingle_words=3, radius=2
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    flagged_df = find_contamination(
        _pack_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``, if present, for the modified documents."""
    pseudonymised_df = pseudonymise(_pack_documents(docs), get_pseudonym_key(spark))
    updated_document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_document = updated_document.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    document = when(size("pseudonyms") > 0, updated_document).otherwise(col("document"))
    return pseudonymised_df.select(document.alias("document")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode the text, adding ``token_ids``, ``n_tokens`` and ``decoded`` (the tokens decoded via the vocabulary)."""
    return bpe.encode(
        repartition_small_table(docs), load_word_vocabulary(), decoded=True
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_pseudonyms", replace_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to the shared checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, pseudonymise and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if not spark.conf.get(PSEUDONYM_KEY_CONFIG, None):
        parser.error(
            f"set {PSEUDONYM_KEY_CONFIG}: anyone could undo pseudonyms that were made with the public trial key"
        )
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
