"""Compute the exact number of distinct horses each horse has finished ahead of, without enumerating pairs.

Each horse gets a numeric ID, and sets of horses are bitmaps split into 64-bit words. For each race and word,
cumulative bitmaps hold the horses behind each place. These are ORed across all of a horse's races except its
largest. That race only contributes a count and is checked for overlap in the words found in the other races,
so the cost of one oversized race stays linear in its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr, lit, monotonically_increasing_id

from furlong.operators.balance import skew_join
from furlong.sources.scratch import stage

# Large races are salted into blocks of this many horses to distribute the bitmap lookups across tasks.
_HORSES_PER_BLOCK = 1000


def _build_place_bitmaps(entries_df: DataFrame) -> DataFrame:
    """For each race and word, return ``places`` from last to first and ``rungs[n]``, the bitmap of its first n horses."""
    sorted_horses = expr(
        "sort_array(collect_list(struct(place, shiftleft(1L, int(number % 64)) AS bit)), false) AS horses"
    )
    return (
        entries_df.groupBy("race_id", "blocks", expr("number DIV 64 AS word"))
        .agg(sorted_horses)
        .selectExpr(
            "* EXCEPT (horses)",
            "horses.place AS places",
            "aggregate(horses.bit, array(0L), (all, bit) -> array_append(all, element_at(all, -1) | bit)) AS rungs",
        )
    )


def _with_beaten_bitmap(df: DataFrame) -> DataFrame:
    """Add ``rung``, the bitmap of horses that finished behind each row's ``place``, by binary search on ``places``."""
    df = df.withColumn("passed", lit(0))
    for step in (64, 32, 16, 8, 4, 2, 1):
        df = df.withColumn(
            "passed",
            expr(f"passed + if(get(places, passed + {step - 1}) > place, {step}, 0)"),
        )
    return df.withColumn("rung", expr("coalesce(rungs[passed], 0L)"))


def horses_beaten(
    placings_df: DataFrame, block_size: int = _HORSES_PER_BLOCK
) -> DataFrame:
    """Return each ``horse`` and its distinct ``horses_beaten`` count, given the output of ``placings``."""
    largest_race_df = placings_df.groupBy("horse").agg(
        expr("max(struct(field_size, race_id, place, behind)) AS largest")
    )
    # Assign adjacent IDs to horses that raced together to keep their bitmaps dense.
    horses_df = stage(
        largest_race_df.sort("largest", "horse").withColumn(
            "number", monotonically_increasing_id()
        )
    )
    num_blocks = ceil(col("field_size") / block_size).alias("blocks")
    is_largest = expr("race_id = largest.race_id AS is_largest")
    entries_df = stage(
        skew_join(placings_df, horses_df, "horse").select(
            "race_id", "number", "place", num_blocks, is_largest
        )
    )
    bitmaps_df = stage(_build_place_bitmaps(entries_df))

    salted_df = entries_df.filter("NOT is_largest").withColumn(
        "block", expr("number % blocks")
    )
    replicated_df = bitmaps_df.withColumn(
        "block", expr("explode(sequence(0L, blocks - 1))")
    )
    # Both inputs are small relative to the join output, so an explicit shuffle is needed to parallelise the join.
    repartitioned_df = salted_df.repartition(
        placings_df.sparkSession.sparkContext.defaultParallelism, "race_id", "block"
    )
    beaten_df = _with_beaten_bitmap(
        repartitioned_df.join(replicated_df, ["race_id", "block"]).filter(
            "places[0] > place"
        )
    )
    merged_bitmaps_df = beaten_df.groupBy("number", "word").agg(
        expr("bit_or(rung) AS beaten")
    )
    with_largest_df = skew_join(
        merged_bitmaps_df,
        horses_df.select("number", "largest.race_id", "largest.place"),
        "number",
    )
    comparison_df = _with_beaten_bitmap(
        skew_join(with_largest_df, bitmaps_df, ["race_id", "word"], "left")
    )
    extra_counts_df = comparison_df.groupBy("number").agg(
        expr("sum(bit_count(beaten & ~rung)) AS further")
    )
    counts_df = horses_df.join(extra_counts_df, "number", "left")
    return counts_df.selectExpr(
        "horse", "largest.behind + coalesce(further, 0) AS horses_beaten"
    )
