"""Detect benchmark items in documents using SimHash windows and multi-index hashing. No Python runs on executors.

A document is contaminated if an item-length window is sufficiently similar to that item. Similarity is the weighted
Jaccard index of their shingle multisets. Shingles that occur in more items get lower weights, so shared template
text contributes little.

1. Filter out shingles that occur in no item. They do not contribute to fingerprints, and a window with too many
   of them cannot reach the threshold, so clean text is not shuffled.
2. Use prefix sums to compute a weighted SimHash fingerprint (Charikar, 2002) for each remaining window of each
   item size.
3. Split fingerprints into blocks. If a fingerprint is within the Hamming radius of an item's, at least one block is
   within ``radius // blocks`` bits of the item's block. The index lists all such values (Norouzi, Punjani and
   Fleet, 2012), so an equi-join finds every item within the radius.
4. Verify each candidate by computing the exact similarity of the window and the item.

Items are grouped into *bands* of similar size, all searched in one pass, so a very long item adds no cost where it
does not occur. An item shorter than the shingle width is a single shingle, and texts are also shingled at its width.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    flatten,
    get,
    getbit,
    inline,
    lag,
    least,
    lit,
    log1p,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from furlong.llm.frames import (
    let,
    materialize,
    materialize_steps,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from furlong.operators.balance import BROADCAST_BYTES, sparse_left_join, bloom_semi_join

_FINGERPRINT_BITS = 64
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Weight of a shingle that occurs in at most one item. Weights are integers so that sums are exact.
_MAX_SHINGLE_WEIGHT = 64

# Upper bounds on the broadcast size of one benchmark shingle row and one index row.
_SHINGLE_BYTES, _INDEX_BYTES = 80, 128

# Maximum item size, in shingles, for the first band, and the factor by which it grows with each further band.
_FIRST_BAND, _BAND_GROWTH = 128, 16

_PREFIX_SUM_CHUNK_SIZE = 128


@dataclass(frozen=True)
class SearchConfig:
    """Match criteria and the maximum Hamming distance between candidate fingerprints.

    A verbatim copy has distance 0. A window with a similarity of exactly 0.8 differs in about 7 bits and falls
    within the default radius more than 99% of the time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 14
    blocks: int = 5

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and 0 < self.threshold <= 1
            and self.radius >= 0
            and 2 <= self.blocks <= _FINGERPRINT_BITS
        ):
            raise ValueError(f"Out of range: {self}")

    def block_bits(self) -> list[range]:
        return [
            range(
                _FINGERPRINT_BITS * block // self.blocks,
                _FINGERPRINT_BITS * (block + 1) // self.blocks,
            )
            for block in range(self.blocks)
        ]

    def flips(self) -> list[list[int]]:
        """Return, for each block, the XOR masks of all bit flips covered by the index."""
        distances = range(self.radius // self.blocks + 1)
        return [
            [
                sum(1 << bit for bit in bits)
                for distance in distances
                for bits in combinations(range(len(block)), distance)
            ]
            for block in self.block_bits()
        ]


# Detects items of 12 or more words with one word substituted, inserted or deleted. A window exactly at this
# threshold differs in about 12 bits.
TOLERANT_SEARCH = SearchConfig(shingle_words=3, threshold=0.5, radius=19)


def _broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    return broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def _lookup_by_band(values: Mapping[int, int | list[int]]) -> Column:
    """Look up the row's ``band`` in ``values``."""
    entries = ", ".join(f"{band}, {value}" for band, value in values.items())
    return expr(f"map({entries.replace('[', 'array(').replace(']', ')')})")[col("band")]


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _extract_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per ``shingle`` at each width, with its ``hash``, its ``position``, the text's ``digest`` and the
    shingle count at that width as ``size``. A text with fewer ``words`` than the width yields a single shingle.
    """
    tokenized = texts.select(
        _text_digest().alias("digest"),
        regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0),
    )
    width = explode(lit(list(widths))) if len(widths) > 1 else lit(widths[0])
    per_width = tokenized.toDF("digest", "words").withColumn("width", width)
    per_width = per_width.withColumn(
        "size", expr("greatest(size(words) - width + 1, 1)")
    )
    words = [
        expr(f"if({offset} < width, get(words, position + {offset}), NULL)")
        for offset in range(max(widths))
    ]
    return per_width.withColumn(
        "position", explode(sequence(lit(0), col("size") - 1))
    ).select(
        "digest",
        "size",
        "position",
        F.size("words").alias("words"),
        xxhash64(*words).alias("hash"),
        concat_ws(" ", *words).alias("shingle"),
    )


def _weight_benchmark_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct shingles of each distinct ``item`` text, with their count (``repeats``) and ``weight``.

    For an item shorter than the shingle width, ``band`` is its negated word count.
    """
    shingles = _extract_shingles(
        benchmark.select(text_or_empty().alias("text")).distinct(), [width]
    ).filter("shingle != ''")
    size_band_sql = f"greatest(int(ceil(log({_BAND_GROWTH}, size / {_FIRST_BAND}))), 0)"
    band = expr(f"if(words < {width}, -words, {size_band_sql}) AS band")
    item_shingles = shingles.groupBy(
        col("digest").alias("item"), band, "size", "shingle", "hash"
    ).agg(count("*").alias("repeats"))
    num_items = max(shingles.filter("position = 0").count(), 1)
    weight = ceil(
        F.round(
            _MAX_SHINGLE_WEIGHT * log1p(num_items / count("*")) / math.log1p(num_items),
            6,
        )
    )
    return item_shingles.join(
        item_shingles.groupBy("band", "hash").agg(weight.alias("weight")),
        ["band", "hash"],
    )


def _simhash_votes(shingle_hash: Column, weight: Column) -> Column:
    """Return the signed weight for each hash bit (positive if set), followed by the weight itself."""
    bits = sequence(lit(0), lit(_FINGERPRINT_BITS - 1))
    return array_append(
        transform(bits, lambda bit: (2 * getbit(shingle_hash, bit) - 1) * weight),
        weight,
    )


def _zero_votes() -> Column:
    return array_repeat(lit(0).cast("long"), _FINGERPRINT_BITS + 1)


def _add(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def _simhash_fingerprint(start_sums: Column, end_sums: Column) -> Column:
    """Build a fingerprint from two vote prefix sums, setting each bit whose sum increased."""
    return aggregate(
        sequence(lit(0), lit(_FINGERPRINT_BITS - 1)),
        lit(0).cast("long"),
        lambda acc, bit: shiftleft(acc, 1).bitwiseOR(
            (end_sums[bit] > start_sums[bit]).cast("long")
        ),
    )


def _blocks(fingerprint_col: str, config: SearchConfig) -> Column:
    values = [
        shiftright(fingerprint_col, bits.start).bitwiseAND((1 << len(bits)) - 1)
        for bits in config.block_bits()
    ]
    return posexplode(array(*values)).alias("block", "value")


def _build_item_index(item_shingles: DataFrame, config: SearchConfig) -> DataFrame:
    """For each item and fingerprint block, list every ``value`` within the per-block Hamming radius."""
    shingles = collect_list(
        struct("hash", (col("weight") * col("repeats")).alias("weight"))
    )
    votes = aggregate(
        "shingles",
        _zero_votes(),
        lambda acc, shingle: _add(
            acc, _simhash_votes(shingle["hash"], shingle["weight"])
        ),
    )
    grouped = item_shingles.groupBy("item", "size").agg(shingles.alias("shingles"))
    fingerprints = grouped.select(
        "item",
        "size",
        let(votes, lambda sums: _simhash_fingerprint(_zero_votes(), sums)).alias(
            "wanted"
        ),
    )
    flip_masks = expr(
        f"array({', '.join(f'array({", ".join(map(str, masks))})' for masks in config.flips())})"
    )
    neighbours = fingerprints.select("*", _blocks("wanted", config)).withColumn(
        "flip", explode(flip_masks[col("block")])
    )
    return neighbours.withColumn("value", expr("value ^ flip")).drop("flip")


def _group_into_passages(
    hits: DataFrame, max_item_size: Column, min_weight: Column
) -> DataFrame:
    """Group shingle hits into passages per text and band. The same words yield the same passage wherever they occur.

    A passage covers the windows that start within ``max_item_size`` positions of its ``origin``, so it spans at
    most two item lengths. ``room`` is the maximum number of shingles in a window of that text.
    """
    text_window = Window.partitionBy("digest", "band").orderBy("position")
    is_run_start = coalesce(
        col("position") - lag("position").over(text_window) >= max_item_size, lit(True)
    )
    with_run_starts = hits.withColumn("opening", when(is_run_start, col("position")))
    passage_start = col("position") - (col("position") - col("opening")) % max_item_size
    assigned_hits = (
        with_run_starts.withColumn("opening", F.max("opening").over(text_window))
        .withColumn(
            "origin", explode(array(passage_start, passage_start - max_item_size))
        )
        .filter("origin >= opening")
    )
    hit = struct(
        (col("position") - col("origin")).alias("offset"), "shingle", "hash", "weight"
    )
    passages = assigned_hits.groupBy(
        "digest", "band", "origin", least("size", max_item_size).alias("room")
    ).agg(sort_array(collect_list(hit)).alias("hits"), F.sum("weight").alias("weight"))
    eligible = passages.filter(col("weight") >= min_weight).drop("weight")
    return eligible.withColumn(
        "passage", unhex(sha2(to_json(struct("band", "room", "hits")), 256))
    )


def _vote_prefix_sums(hits: Column) -> Column:
    """Return the vote sums before each hit, then the total. Computed in chunks because appending copies the array."""

    def accumulate_hit(acc: Column, hit: Column) -> Column:
        return array_append(
            acc, _add(element_at(acc, -1), _simhash_votes(hit["hash"], hit["weight"]))
        )

    def accumulate_chunk(acc: Column, chunk_start: Column) -> Column:
        chunk_sums = aggregate(
            F.slice(hits, chunk_start, _PREFIX_SUM_CHUNK_SIZE),
            F.slice(acc, -1, 1),
            accumulate_hit,
        )
        return concat(acc, F.slice(chunk_sums, 2, _PREFIX_SUM_CHUNK_SIZE))

    return aggregate(
        sequence(lit(1), F.size(hits), lit(_PREFIX_SUM_CHUNK_SIZE)),
        array(_zero_votes()),
        accumulate_chunk,
    )


def _generate_candidate_windows(
    passages: DataFrame, sizes: Column, threshold: float
) -> DataFrame:
    """Return the ``start``, ``size``, ``window_weight`` and ``fingerprint`` of each window with enough shingle hits.

    Windows always start at a hit, since sliding a window forward to the next hit cannot reduce its similarity.
    """
    hits_before_sql = """flatten(transform(hits, (hit, n) ->
        array_repeat(n, hit.offset - coalesce(get(hits, n - 1).offset, -1))))"""

    def build_windows(prefixes: Column) -> Column:
        sums = prefixes["sums"]
        hits_before = prefixes["before"]

        def build_window(first_hit: Column, start: Column, size: Column) -> Column:
            end_hit = coalesce(get(hits_before, start + size), F.size("hits"))
            hit_weight = (
                sums[end_hit][_FINGERPRINT_BITS] - sums[first_hit][_FINGERPRINT_BITS]
            )
            weight = (
                hit_weight
                + (least(size, "room") - (end_hit - first_hit)) * _MAX_SHINGLE_WEIGHT
            ).alias("window_weight")
            fingerprint = let(
                sums[first_hit],
                lambda start_sums: let(
                    sums[end_hit],
                    lambda end_sums: _simhash_fingerprint(start_sums, end_sums),
                ),
            )
            candidate = struct(
                start.alias("start"),
                size.alias("size"),
                weight,
                fingerprint.alias("fingerprint"),
            )
            return when(hit_weight / weight >= threshold, candidate)

        def build_windows_at_hit(hit: Column, index: Column) -> Column:
            return array_compact(
                transform(sizes, lambda size: build_window(index, hit["offset"], size))
            )

        return flatten(
            transform(
                F.filter("hits", lambda hit: hit["offset"] < element_at(sizes, -1)),
                build_windows_at_hit,
            )
        )

    prefixes = struct(
        _vote_prefix_sums(col("hits")).alias("sums"),
        expr(hits_before_sql).alias("before"),
    )
    return passages.select("passage", inline(let(prefixes, build_windows)))


def _verify_candidates(
    candidates: DataFrame,
    passages: DataFrame,
    item_shingles: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return the candidates whose exact weighted ``similarity`` meets the threshold, using one sweep per passage.

    A hit counts towards a window that contains it only if the window has fewer earlier occurrences of that shingle
    than the item has in total. Those windows are consecutive, so the sweep adds the hit's weight at one start
    position and subtracts it at another.
    """
    pair_keys = ["passage", "item"]
    hits = (
        candidates.select(*pair_keys)
        .distinct()
        .join(passages, "passage")
        .select(*pair_keys, inline("hits"))
    )
    shingle_offsets = hits.groupBy(*pair_keys, "shingle").agg(
        sort_array(collect_list("offset")).alias("offsets")
    )
    weight_deltas = shingle_offsets.join(item_shingles, ["item", "shingle"]).selectExpr(
        *pair_keys,
        """inline(flatten(transform(offsets, (at, n) -> array(
            struct(greatest(at - size, get(offsets, int(n - repeats))) + 1 AS start, weight AS step),
            struct(at + 1 AS start, -weight AS step)))))""",
    )
    intersection_weight = F.sum("step").over(
        Window.partitionBy(*pair_keys).orderBy("start")
    )
    intersections = (
        candidates.unionByName(weight_deltas, allowMissingColumns=True)
        .withColumn("both", intersection_weight)
        .filter("step IS NULL")
    )
    item_weights = item_shingles.groupBy("item").agg(
        expr("sum(repeats * weight) AS item_weight")
    )
    scored = intersections.join(item_weights, "item").withColumn(
        "similarity", expr("both / (item_weight + window_weight - both)")
    )
    return scored.filter(col("similarity") >= threshold).select(
        "passage", "start", "item", "similarity"
    )


def _find_matches_by_digest(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return the ``digest`` and benchmark matches of each contaminated text."""
    item_shingles = materialize(
        _weight_benchmark_shingles(benchmark, config.shingle_words)
    )
    item_stats = item_shingles.groupBy("band", "item", "size").agg(
        expr("count(*) AS own"), expr("sum(repeats * weight) AS weight")
    )
    # The collected size lists are small: n distinct item sizes require at least n * n / 2 words.
    aggregations = (
        "count(*) AS items",
        "sum(own) AS shingles",
        "min(weight) AS lightest",
        "collect_set(size) AS sizes",
    )
    bands = item_stats.groupBy("band").agg(*map(expr, aggregations)).collect()
    sizes = _lookup_by_band(
        {0: [1]} | {band.band: sorted(band.sizes) for band in bands}
    )
    min_weight = _lookup_by_band(
        {0: 0}
        | {band.band: math.floor(config.threshold * band.lightest) for band in bands}
    )

    shingle_weights = item_shingles.select("hash", "band", "weight").distinct()
    num_shingles = sum(band.shingles for band in bands)
    shingles = _extract_shingles(
        documents,
        [config.shingle_words, *(-band.band for band in bands if band.band < 0)],
    )
    if num_shingles * _SHINGLE_BYTES > BROADCAST_BYTES:
        shingles = bloom_semi_join(
            shingles, shingle_weights.select("hash"), num_shingles
        )
    hits = (
        shingles.drop("words")
        .join(
            _broadcast_if_small(shingle_weights, num_shingles * _SHINGLE_BYTES), "hash"
        )
        .distinct()
    )
    text_passages = materialize(
        _group_into_passages(hits, element_at(sizes, -1), min_weight)
    )
    passages = text_passages.select("passage", "band", "room", "hits").dropDuplicates(
        ["passage"]
    )

    num_index_rows = sum(band["items"] for band in bands) * sum(
        map(len, config.flips())
    )
    index = _broadcast_if_small(
        _build_item_index(item_shingles, config), num_index_rows * _INDEX_BYTES
    )
    probes = _generate_candidate_windows(passages, sizes, config.threshold).select(
        "*", _blocks("fingerprint", config)
    )
    within_radius = probes.join(index, ["size", "block", "value"]).filter(
        f"bit_count(fingerprint ^ wanted) <= {config.radius}"
    )
    candidates = materialize(
        within_radius.select("passage", "start", "item", "window_weight").distinct()
    )

    def select_best_matches(matches: DataFrame, key: str) -> DataFrame:
        best_match = min_by(
            struct("similarity", "start"), struct(-col("similarity"), "start")
        )
        return (
            matches.groupBy(key, "item")
            .agg(best_match.alias("best"))
            .select(key, "item", "best.*")
        )

    passage_matches = materialize(
        select_best_matches(
            _verify_candidates(candidates, passages, item_shingles, config.threshold),
            "passage",
        )
    )
    text_matches = text_passages.join(passage_matches, "passage").withColumn(
        "start", col("origin") + col("start")
    )
    with_item_ids = select_best_matches(text_matches, "digest").join(
        benchmark.select(_text_digest().alias("item"), "item_id").distinct(), "item"
    )
    return with_item_ids.groupBy("digest").agg(
        sort_array(collect_list(struct("item_id", "similarity", "start")))
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array of the ``benchmark (item_id, text)`` items in each text.

    Each match has the ``item_id``, the ``similarity`` of the best window and that window's ``start`` word index,
    taking the earliest on a tie. Words are lowercased runs of letters and digits, so matching ignores case,
    punctuation and spacing. A text shorter than an item is treated as a single window.

    An item shorter than the shingle width must match word for word. Longer items use time and memory proportional
    to their length, and only where they occur.
    Null texts and texts without words match nothing. Duplicate rows get identical results, duplicate items are
    reported once, and a null ``item_id`` is reported as is.
    """
    digest_col = unique_column_name(documents, "digest")
    matches_col = unique_column_name(documents, "matches")
    matches_by_digest = materialize_steps(
        documents.sparkSession,
        lambda: _find_matches_by_digest(documents, benchmark, config).toDF(
            digest_col, matches_col
        ),
    )
    joined = sparse_left_join(
        documents.withColumn(digest_col, _text_digest()), matches_by_digest, digest_col
    )
    result = struct(
        col(matches_col).isNotNull().alias("contaminated"),
        coalesce(matches_col, array()).alias("matches"),
    )
    return with_struct_fields(joined, result).drop(digest_col, matches_col)
