"""Head-to-head records for repeat opponents, and connected components of horses linked by shared races."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr

from furlong.analytics.facts import starts
from furlong.graphs.fields import FIELD_SIZE_SKEW_THRESHOLD, placings
from furlong.operators.balance import skew_join
from furlong.operators.components import connected_components
from furlong.sources.scratch import checkpoint


def find_rematches(
    race_placings: DataFrame, block_size: int = FIELD_SIZE_SKEW_THRESHOLD
) -> DataFrame:
    """Given the output of ``placings``, return the record for each pair of horses that met at least twice.

    This is an overlap join with a prefix filter (Chaudhuri, Ganti and Kaushik, 2006). If two horses share
    two races, at least one is neither horse's largest, so each horse's largest race is excluded from candidate
    generation and only looked up afterwards. An oversized race thus costs one lookup per candidate
    instead of one row per pair. The remaining rows of a large field are joined in blocks, across tasks.
    """
    entries = race_placings.selectExpr(
        "horse", "place", "struct(field_size, race_id) AS race"
    )
    largest_races = entries.groupBy("horse").agg(
        expr("max(struct(race, place)) AS largest")
    )
    prefix = (
        skew_join(entries, largest_races, "horse")
        .filter("race != largest.race")
        .withColumn("blocks", ceil(col("race.field_size") / block_size))
        .selectExpr("race.race_id", "blocks", "struct(horse, place, largest) AS entry")
    )
    salted = prefix.selectExpr(
        "race_id", "pmod(xxhash64(entry.horse), blocks) AS block", "entry AS a"
    )
    replicated = prefix.selectExpr(
        "race_id", "explode(sequence(0L, blocks - 1)) AS block", "entry AS b"
    )
    candidates = (
        salted.join(replicated, ["race_id", "block"])
        .filter("a.horse < b.horse")
        # The only shared race that may still be uncounted is the smaller of the two horses' largest races.
        .selectExpr(
            "a.horse AS horse_a",
            "b.horse AS horse_b",
            "b.place - a.place AS lead",
            "a.largest.race <= b.largest.race AS a_is_known",
            "if(a_is_known, a, b).largest.race.race_id AS race_id",
            "if(a_is_known, a, b).largest.place AS known_place",
        )
        .groupBy("horse_a", "horse_b", "a_is_known", "race_id", "known_place")
        .agg(
            expr("count(*) AS met"),
            expr("count_if(lead > 0) AS won"),
            expr("count_if(lead < 0) AS lost"),
        )
        .withColumn("horse", expr("if(a_is_known, horse_b, horse_a)"))
    )
    return (
        skew_join(
            candidates,
            race_placings.select("race_id", "horse", "place"),
            ["race_id", "horse"],
            "left",
        )
        .withColumn("lead", expr("(place - known_place) * if(a_is_known, 1, -1)"))
        .selectExpr(
            "horse_a",
            "horse_b",
            "met + if(lead IS NULL, 0, 1) AS races_met",
            "won + if(lead > 0, 1, 0) AS a_ahead",
            "lost + if(lead < 0, 1, 0) AS b_ahead",
            "races_met - a_ahead - b_ahead AS dead_heats",
        )
        .filter("races_met > 1")
    )


def compute_head_to_head(horse_results: DataFrame) -> DataFrame:
    """Compute the head-to-head record for each pair of horses that were both placed in at least two shared races."""
    return find_rematches(
        checkpoint(
            placings(starts(horse_results)).select(
                "race_id", "horse", "place", "field_size"
            )
        )
    )


def find_form_line_groups(horse_results: DataFrame) -> DataFrame:
    """Return each horse's connected component in the shared-race graph, with its id (the minimum horse name) and size.

    Linking each runner to one hub in its field gives the same components as linking all pairs.
    """
    entries = (
        starts(horse_results).filter("horse IS NOT NULL").select("race_id", "horse")
    )
    hubs = entries.groupBy("race_id").agg(F.min("horse").alias("hub"))
    components = connected_components(
        skew_join(entries, hubs, "race_id").selectExpr("horse AS a", "hub AS b")
    )
    horses = (
        entries.select("horse")
        .distinct()
        .join(components.toDF("horse", "component"), "horse", "left")
    )
    members = checkpoint(horses.withColumn("component", coalesce("component", "horse")))
    groups = members.groupBy("component").agg(
        expr("min(horse) AS group_id"), expr("count(*) AS group_size")
    )
    return skew_join(members, groups, "component").drop("component")
