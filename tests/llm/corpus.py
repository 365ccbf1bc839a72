"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka to mi re su lo na ve di po ché ßu ño".split()

# Edge cases for tokenization, case folding and byte offset calculations.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Two words here \x1c\x85 ",
    "ÀB Ab aB ab İ ß ΟΔΟΣ",
    "é é 漢字 🙂🙂 \x00 end\r\nend\nend\n\n \n \n",
    "#*$%&|<> a a a a a",
]

# Names that collide with the operators' temporary columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row key start end count digest hash ids value token document _row_0 _FIELDS_0 _spans_0 _digest_0".split(),
    *("_coded_0", "_fingerprint_0", "a.b", "c `d`"),
]


def generate_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    texts: list[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a three-partition DataFrame of texts, each with a ``doc_id`` and its list index in ``place``."""
    positions = pa.array(range(len(texts)), pa.int64())
    doc_ids = positions if ids is None else pa.array(ids, pa.int64())
    table = pa.table(
        {"doc_id": doc_ids, "text": pa.array(texts, pa.string()), "place": positions}
    )
    return spark.createDataFrame(table).repartition(3)


def labels(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, pair)) for pair in pairs], schema)
    )


def benchmark(
    spark: SparkSession,
    texts: list[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    return documents(spark, texts, ids).selectExpr("doc_id AS item_id", "text")


def collect_sorted(df: DataFrame, column: str = "place") -> list[dict]:
    return df.toArrow().sort_by(column).to_pylist()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
