"""Empty string normalisation, the first step of every cleaner."""

from pyspark.sql import DataFrame


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace-only values are preserved."""
    return df.replace("", None)
