"""Input loaders for the corpus queries and pipeline: tables, the tokenizer and the pseudonymization key."""

import warnings

from pyspark.sql import DataFrame, SparkSession

from furlong.llm.bpe import Vocabulary

# Spark redacts config values from logs when the key contains "secret".
PSEUDONYM_KEY_CONFIG = "spark.furlong.pseudonyms.secret"
_DEMO_KEY = "a public key for trials"

_TOKENIZER_FILE = "word_bpe_49k.json"
_SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a small table that has fewer files than cores. Return any other table unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return (
        df.repartition(num_cores)
        if size_bytes <= _SMALL_TABLE_BYTES and len(df.inputFiles()) < num_cores
        else df
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_table(read_table(spark, data_dir, "documents"))


def load_word_vocabulary() -> Vocabulary:
    return Vocabulary.load(_TOKENIZER_FILE)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's key, or warn and fall back to a public demo key whose pseudonyms anyone could reverse."""
    key = spark.conf.get(PSEUDONYM_KEY_CONFIG, None)
    if not key:
        warnings.warn(
            f"Pseudonyms use a public trial key; set {PSEUDONYM_KEY_CONFIG} to protect real data",
            stacklevel=2,
        )
    return (key or _DEMO_KEY).encode()
