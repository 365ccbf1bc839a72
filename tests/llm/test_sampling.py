"""Check that sampling matches a plain top-k by hash and that its cost scales with the sample size."""

import pytest
from pyspark.sql.functions import xxhash64

from furlong.llm.quality_classifier import sample_labelled_texts
from furlong.llm.sampling import sample_by_hash
from tests.support import work_done


@pytest.mark.parametrize(
    ("rows", "count", "at_most"),
    [
        (5000, 20, 5000),
        (5000, 20, 500_000),
        (5000, 20, 1),
        (10, 20, 1000),
        (10, 0, 10),
        (0, 20, 0),
    ],
)
def test_sample_matches_top_k_regardless_of_row_estimate(spark, rows, count, at_most):
    df = spark.range(0, rows, 1, 3)
    expected = df.orderBy(xxhash64("id")).limit(count)
    assert sample_by_hash(df, "id", count, at_most).collect() == expected.collect()


def test_labelled_sample_shuffle_scales_with_sample_not_corpus(spark):
    corpus = spark.range(0, 200_000, 1, 40).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS quality"
    )
    with work_done(spark) as metrics:
        assert (
            len(
                sample_labelled_texts(
                    corpus.drop("quality"), corpus.drop("text"), 100, 1 << 20
                )
            )
            == 100
        )
    assert metrics.rows_shuffled < 2500
