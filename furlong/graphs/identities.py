"""Entity resolution: assign stable ids to horses despite misspelt, suffixed, missing and reused names.

Starts with the same name, parents and foaling year form a *profile*. Complete profiles are merged when they
share a match key from a binding rule, which requires two independent attributes. An incomplete profile gets a
single edge, to the top-ranked profile with its strongest match key, so it can never merge two distinct horses.
Each match key is aggregated to one profile, which avoids pairwise comparison of candidates.
A profile explodes into dozens of keys, so they are shuffled as hashes and only matches are joined back to the text columns.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    translate,
)

from furlong.analytics.facts import with_meeting_columns, starts
from furlong.functions.runner import age_in_years, record_counts
from furlong.functions.text import blank_to_null
from furlong.operators.balance import skew_join
from furlong.operators.components import connected_components
from furlong.sources.scratch import stage, stage_with_metrics

# Accented letters and their ASCII equivalents.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"

_COUNTRY_SUFFIX_PATTERN = r"\(\p{L}{2,3}\)\s*\z"

# Hashes of a name and its single-character deletions. Names within one edit of each other share a hash.
_DELETION_HASHES_SQL = """if(name IS NULL, array(), transform(sequence(0, length(name)),
    i -> string(xxhash64(left(name, i - 1) || substring(name, i + 1)))))"""

# One edit can turn a short name into a different word, so short names are fuzzy-matched only if sire, dam and year all agree.
_NAME_VARIANTS_SQL = "if(length(name) >= 6, slips, slice(slips, 1, 1))"


class _MatchRule(NamedTuple):
    """A rule that matches profiles which agree on ``facts`` and share an element of the array ``any_of``."""

    facts: str
    any_of: str = "array('')"
    binding: bool = False
    sought_if: str = "true"

    @property
    def by_name(self) -> bool:
        return "name" in self.facts or self.any_of in ("spellings", "slips")


# Ordered strongest first. A dam has one foal a year but a sire has many, so a binding rule can use the dam
# without the sire, but not the reverse.
_MATCH_RULES = [
    _MatchRule("name, pedigree", binding=True),
    _MatchRule("name, dam, foaled", binding=True),
    _MatchRule("dam", "spellings", binding=True),
    _MatchRule("sire, dam, foaled", "slips", binding=True),
    _MatchRule("name, sire, foaled"),
    _MatchRule("name, sire"),
    _MatchRule("name", "records"),
    _MatchRule("name, foaled"),
    _MatchRule("name", "years"),
    _MatchRule("foaled", "spellings", sought_if="dam IS NULL"),
    _MatchRule("name", sought_if="foaled IS NULL"),
    _MatchRule("pedigree", "records", sought_if="name IS NULL OR dam IS NULL"),
    _MatchRule("pedigree", "years", sought_if="name IS NULL OR dam IS NULL"),
    _MatchRule("dam, foaled", sought_if="name IS NULL"),
    _MatchRule("pedigree", sought_if="name IS NULL"),
]

# Columns used to compare two matched profiles.
_PROFILE_COLUMNS = ["complete", "count", "profile", "sire", "dam", "foaled"]

# The rule's strength, which identifies it, and a 96-bit hash of the key text.
_MATCH_KEY = ["strength", "long_hash", "short_hash"]

# This many profiles explode into about a million match keys, which a task can aggregate without spilling.
_PROFILES_PER_TASK = 20_000

# Except under the strongest rule, a match is valid only if foals of different dams do not share its key and no
# attribute present in both profiles conflicts. Reported ages increase on the birthday, so foaling years may differ by one.
_IS_CONSISTENT_SQL = """strength = 0 OR (
    (abs(foaled - holder.foaled) > 1) IS NOT TRUE
    AND (dam != holder.dam) IS NOT TRUE
    AND (startswith(sire, holder.sire) OR complete AND foaled = holder.foaled) IS NOT FALSE
    AND (by_name OR holder.complete)
    AND ambiguous IS NOT TRUE)"""


def normalise_name(lowercase_name_col: str) -> Column:
    """Normalise a lower-case name to unaccented letters and digits, removing any country suffix such as (nz)."""
    alphanumeric = regexp_replace(
        lowercase_name_col, rf"(?U){_COUNTRY_SUFFIX_PATTERN}|[^\p{{L}}\p{{N}}]", ""
    )
    return blank_to_null(translate(alphanumeric, _ACCENTED_CHARS, _UNACCENTED_CHARS))


def _build_start_profiles(horse_results: DataFrame, meetings: DataFrame) -> DataFrame:
    """Return each start with its profile and its career record, both as reported and updated with the race result."""
    normalised_starts = with_meeting_columns(
        starts(horse_results, "age", "career"), meetings
    ).withColumns(
        {
            "name": normalise_name("horse"),
            "sire": normalise_name("sire"),
            "dam": normalise_name("dam"),
            "foaled": col("season").cast("bigint") - age_in_years("age"),
            "career": record_counts("career").cast("array<bigint>"),
        }
    )
    post_race_record_sql = (
        "transform(career, (count, i) -> count + if(i = 0 OR place <=> i, 1, 0))"
    )
    return normalised_starts.selectExpr(
        "race_id",
        "raw_number",
        "horse",
        "day",
        "name",
        "sire",
        "dam",
        "foaled",
        f"array(to_json(career), to_json({post_race_record_sql})) AS records",
        # A start missing its name or dam could be any of several siblings or namesakes, so it gets its own profile.
        """md5(to_json(struct(name, sire, dam, foaled, if(name || dam IS NULL, array(race_id, raw_number), NULL))))
           AS profile""",
    )


def _rank_profiles(start_profiles: DataFrame) -> DataFrame:
    """Rank profiles so that the complete profile with the most starts has the highest ``rank``.

    A career record is evidence from a single start, so each profile is also ranked in a ``by_record`` row with a count of one.
    """
    profiles = start_profiles.groupBy(
        "profile", "name", "sire", "dam", "foaled"
    ).count()
    stacked_profiles = profiles.selectExpr(
        "* EXCEPT (count)",
        "name IS NOT NULL AND sire IS NOT NULL AND dam IS NOT NULL AND foaled IS NOT NULL AS complete",
        "stack(2, false, count, true, 1L) AS (by_record, count)",
    )
    sorted_profiles = stacked_profiles.orderBy(
        "by_record", "complete", "count", "profile"
    )
    return sorted_profiles.withColumn("rank", monotonically_increasing_id())


def _generate_match_keys(profiles: DataFrame, rules: list[_MatchRule]) -> DataFrame:
    """Generate one row per profile ``rank`` and match key. ``sought`` flags the keys the profile uses to look up matches.

    Complete profiles add a ``dam_hash`` to keys that foals of different dams could share.
    """
    key_array_exprs = [
        f"""transform({rule.any_of}, value -> struct(
                {-_MATCH_RULES.index(rule)} AS strength,
                concat({rule.facts.replace(",", ", '|',")}, '|', value) AS clue,
                if(complete, {rule.binding}, {rule.sought_if}) AS sought,
                if(complete AND {"dam" not in rule.facts}, xxhash64(dam), NULL) AS dam_hash))"""
        for rule in rules
    ]
    enriched_profiles = profiles.selectExpr(
        "*",
        # A pedigree missing its " x " separator is left unsplit in the sire column and produces the same key.
        "sire || coalesce('x' || dam, '') AS pedigree",
        "array(foaled, foaled + 1) AS years",
        f"{_DELETION_HASHES_SQL} AS slips",
        f"{_NAME_VARIANTS_SQL} AS spellings",
    )
    return (
        enriched_profiles.selectExpr(
            "rank", f"inline(concat({', '.join(key_array_exprs)}))"
        )
        .filter("clue IS NOT NULL")
        .selectExpr(
            "* EXCEPT (clue)", "xxhash64(clue) AS long_hash", "hash(clue) AS short_hash"
        )
    )


def _match_profiles(match_keys: DataFrame) -> DataFrame:
    """Pair each ``rank`` with the top-ranked profile (``holder_rank``) and ``strength`` of each key it looks up."""
    top_ranked = match_keys.groupBy(*_MATCH_KEY).agg(
        expr("max(rank) AS holder_rank"),
        expr("min(rank) FILTER (WHERE sought) < max(rank) AS is_found"),
        expr("min(dam_hash) != max(dam_hash) AS ambiguous"),
    )
    # Hint a sort-merge join: Spark's size estimate ignores the explosion into match keys and could trigger a broadcast.
    matches = skew_join(
        match_keys.filter("sought"),
        top_ranked.filter("is_found").hint("merge"),
        _MATCH_KEY,
    )
    return (
        matches.filter("rank != holder_rank")
        .select("rank", "holder_rank", "strength", "ambiguous")
        .distinct()
    )


def _build_identity_edges(start_profiles: DataFrame) -> DataFrame:
    """Build edges between profiles that refer to the same horse."""
    profiles, metrics = stage_with_metrics(
        _rank_profiles(start_profiles), count=count_if("by_record")
    )
    num_partitions = max(
        metrics["count"] // _PROFILES_PER_TASK,
        start_profiles.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned = profiles.filter("NOT by_record").repartition(num_partitions, "rank")
    career_records = skew_join(
        start_profiles.select("profile", "records"),
        profiles.filter("by_record"),
        "profile",
    )
    record_rules = [rule for rule in _MATCH_RULES if rule.any_of == "records"]
    match_keys = _generate_match_keys(
        repartitioned, [rule for rule in _MATCH_RULES if rule not in record_rules]
    ).union(_generate_match_keys(career_records, record_rules))

    target_profiles = profiles.select(
        col("rank").alias("holder_rank"), struct(*_PROFILE_COLUMNS).alias("holder")
    )
    is_name_match = col("strength").isin(
        [-index for index, rule in enumerate(_MATCH_RULES) if rule.by_name]
    )
    source_profiles = skew_join(
        _match_profiles(match_keys), profiles.select("rank", *_PROFILE_COLUMNS), "rank"
    )
    matches = skew_join(source_profiles, target_profiles, "holder_rank").withColumn(
        "by_name", is_name_match
    )
    return (
        matches.filter(_IS_CONSISTENT_SQL)
        # Complete profiles also group by target and so keep every edge. Incomplete profiles keep only their best edge.
        .groupBy(expr("profile AS a"), expr("if(complete, holder.profile, NULL)")).agg(
            expr(
                "max(struct(holder.complete, strength, holder.count, holder.profile)).profile AS b"
            )
        )
    )


def resolve_identities(horse_results: DataFrame, meetings: DataFrame) -> DataFrame:
    """Return each start with its ``horse_id``, the horse's most frequent name, and the name reported for that start.

    The id is derived from the horse's first start, so it remains stable as later races are loaded.
    """
    start_profiles = stage(_build_start_profiles(horse_results, meetings))
    components = connected_components(
        _build_identity_edges(start_profiles)
    ).withColumnRenamed("node", "profile")
    clustered_starts = stage(
        skew_join(start_profiles, components, "profile", "left").selectExpr(
            "race_id",
            "raw_number",
            "horse",
            "day",
            "coalesce(component, profile) AS component",
        )
    )
    horses = (
        clustered_starts.groupBy("component", "horse")
        .agg(
            expr("count(horse) AS uses"),
            expr("min(struct(day IS NULL, day, race_id, raw_number)) AS debut"),
        )
        .groupBy("component")
        .agg(
            expr(
                "md5(to_json(array(min(debut).race_id, min(debut).raw_number))) AS horse_id"
            ),
            expr("min_by(horse, struct(-uses, length(horse), horse)) AS usual_name"),
        )
    )
    return skew_join(clustered_starts, horses, "component").selectExpr(
        "race_id", "raw_number", "horse_id", "usual_name", "horse AS printed_name"
    )
