"""Race fields for the ranking jobs: one placing per horse, with aggregate counts instead of pairwise rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from furlong.analytics.facts import compute_place_counts
from furlong.operators.balance import skew_join
from furlong.operators.ordered import max_group_size

# Maximum field size processed in a single window partition. A larger field indicates that unrelated
# races share an id, and is aggregated across tasks instead.
FIELD_SIZE_SKEW_THRESHOLD = 200


def placings(starts: DataFrame, race_keys: Sequence[str] = ("race_id",)) -> DataFrame:
    """Return one row per race and placed horse, with the counts from ``compute_place_counts`` and ``field_size``.

    Duplicate entries for a horse in a race are deduplicated to its best place.
    """
    best_places = (
        starts.filter("horse IS NOT NULL AND place IS NOT NULL")
        .groupBy(*race_keys, "horse")
        .agg(F.min("place").alias("place"))
    )
    with_counts = skew_join(
        best_places,
        compute_place_counts(best_places, race_keys, max_group_size(starts, race_keys)),
        [*race_keys, "place"],
    )
    return with_counts.withColumn("field_size", expr("ahead + tied + behind"))
