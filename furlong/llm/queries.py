"""Run each corpus operator with production settings on a directory of tables, giving one row per document or vector."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from furlong.llm import bpe
from furlong.llm.centroid_clustering import cluster_vectors
from furlong.llm.decontamination import (
    TOLERANT_SEARCH,
    SearchConfig,
    find_contamination,
)
from furlong.llm.exact_dedup import group_exact_duplicates
from furlong.llm.frames import assign_fold
from furlong.llm.inputs import (
    get_pseudonym_key,
    read_documents,
    read_table,
    load_word_vocabulary,
)
from furlong.llm.language_model import score_texts
from furlong.llm.pseudonyms import pseudonymise
from furlong.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    score_quality,
    train_classifier,
)
from furlong.llm.quality_rules import apply_quality_rules
from furlong.llm.secret_scan import KINDS, PATTERN_KINDS, find_secrets
from furlong.llm.simhash_dedup import group_near_duplicates
from furlong.llm.substring_dedup import remove_repeated_words
from furlong.llm.suffix_dedup import remove_repeated_bytes


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _in_fold(fold: int) -> Column:
    return assign_fold(col("doc_id")).eqNullSafe(fold)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the byte-level classifier's score and prediction. One of five label folds is held out for evaluation."""
    documents = _read_texts(spark, data_dir)
    network = train_classifier(
        documents, read_table(spark, data_dir, "labels").filter(~_in_fold(0))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    scored = score_quality(documents, network)
    return scored.select(
        "doc_id", _in_fold(0).alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule statistics, the fixed-rule failure flag, the final keep decision and the anomaly score."""
    scored = apply_quality_rules(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in repeated 35-word sequences and a digest of the remaining text."""
    deduplicated = remove_repeated_words(_read_texts(spark, data_dir), window=35)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text with PII pseudonymised, plus the count, kinds and positions of the replacements."""
    pseudonymised = pseudonymise(_read_texts(spark, data_dir), get_pseudonym_key(spark))
    return pseudonymised.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_replaced"),
        "pseudonyms",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bytes and spans covered by repeated 400-byte substrings, and a digest of the remainder.

    ``n_repeated`` also counts repeats of at least 250 bytes (fifty short words). These shorter repeats are not removed.
    """
    deduplicated = remove_repeated_bytes(
        _read_texts(spark, data_dir), length=400, report_length=250
    )
    n_spans = size("removed").cast("long").alias("n_spans")
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", n_spans, digest, "n_repeated"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash of three-word shingles and the minimum id in its connected component (Hamming radius 2)."""
    grouped = group_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, radius=2
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def _contamination_report(
    spark: SparkSession, data_dir: str, config: SearchConfig
) -> DataFrame:
    results = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"), config
    )
    similarity = coalesce(array_max("matches.similarity"), lit(0.0))
    return results.select(
        "doc_id", "contaminated", similarity.alias("similarity"), "matches"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing near-verbatim ``benchmark`` items, with the highest similarity and all matches."""
    return _contamination_report(
        spark, data_dir, SearchConfig(shingle_words=5, threshold=0.8)
    )


def edited_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``benchmark_decontamination``, but also match passages with substituted, inserted or deleted words."""
    return _contamination_report(spark, data_dir, TOLERANT_SEARCH)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count and digests of the token ids and the decoded text."""
    decoded = bpe.encode(
        _read_texts(spark, data_dir), load_word_vocabulary(), packed=True, decoded=True
    )
    digests = (
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log10 probabilities under the unigram and neural models, with one of five folds held out from both."""
    documents = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(1))
    return score_texts(documents, learn_from=~col("held_out"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of secrets of each kind, a digest of the pattern-matched spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    *counts, n_random = (
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS
    )
    digest = sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias(
        "base_sha256"
    )
    scanned = find_secrets(_read_texts(spark, data_dir))
    return scanned.select(
        "doc_id", *counts, digest, format_spans(col("secrets")).alias("spans"), n_random
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicates after whitespace normalisation, returning the retained id, group size and text digest."""
    grouped = group_exact_duplicates(_read_texts(spark, data_dir))
    digest = sha2("normalised_text", 256).alias("text_sha256")
    return grouped.select("doc_id", "keep_id", "group_size", "kept", digest)


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight clusters in ten iterations and return each embedding's cluster, distance, inertia and centroid digest."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    clustered = cluster_vectors(
        vectors, dimensions=64, clusters=8, rounds=10, scale=1024, seed=3
    ).described()
    digest = sha2("centroid", 256).alias("centroid_sha256")
    return clustered.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest
    )
