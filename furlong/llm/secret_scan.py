"""Secret detection using regex patterns and statistical randomness tests. No Python runs on executors.

Three patterns match assignments to sensitive names, access key IDs and long hexadecimal numbers. In addition, every
long token is assigned the smallest encoding that contains its characters, and tested against the null hypothesis that
it was drawn uniformly from that alphabet. Only numbers, capitalised words and single-case words with separators are
skipped. The tests are:

* chi-squared tests on symbol frequencies and on character class frequencies (digits, uppercase and lowercase, or
  high-, medium- and low-frequency letters for letter-only alphabets);
* a runs test above and below the midpoint of the alphabet;
* a serial correlation test on adjacent symbols.

The p-values are combined with Simes's method. Rejection thresholds are computed over the whole corpus, separately for
each encoding and length band, and tokens for which the null hypothesis is not rejected are reported as ``random``.
"""

import string
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    cbrt,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    element_at,
    exp,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log10,
    log2,
    pi,
    position,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sign,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from furlong.llm.frames import let, text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEX_NUMBER = "[0-9a-f]{16,}"

# Below this length the tests have too little power to distinguish words from keys.
MIN_TOKEN_LENGTH = 16

_TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}"
_PLAIN_TOKEN = "^(?![a-z]*$|[A-Z]*$)(?:[A-Z]?[a-z+/_-]*|[A-Z+/_-]*|[0-9+/_-]*)$"

# Alphabets in ascending order of size. URL-safe base64 is normalised to standard base64.
_ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "letters": string.ascii_lowercase,
    "upper_letters": string.ascii_uppercase,
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
}
_CHARACTER_CLASSES = (
    string.digits + "+/",
    string.ascii_uppercase,
    string.ascii_lowercase,
)

# Letters grouped by their frequency in Latin-script languages.
_LETTER_CLASSES = ("aeinorst", "cdghlmpu", "bfjkqvwxyz")

# A token's *surprise* is -log10(p) quantised in steps of 1/20, which keeps the histogram small.
_STEPS_PER_DECADE, _MOST_SURPRISE = 20, 400

_CUMSUM_BLOCK_SIZE = 256


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _running_totals(values: Column) -> Column:
    """Return the cumulative sums of a non-empty array. Appending copies the array, so long ones are summed in blocks."""

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        prefix_sums = scan(
            transform(blocks, lambda block: _array_sum(block).cast("int")), lit(0)
        )
        offsets = F.slice(prefix_sums, 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(
                    scan(block, offset), 2, _CUMSUM_BLOCK_SIZE
                ),
            )
        )

    def split_into_blocks(items: Column) -> Column:
        return transform(
            sequence(lit(1), size(items), lit(_CUMSUM_BLOCK_SIZE)),
            lambda start: F.slice(items, start, _CUMSUM_BLOCK_SIZE),
        )

    return let(let(values, split_into_blocks), scan_blocks)


def _find_matches(pattern: str) -> Column:
    """Return the leftmost non-overlapping matches in the text as structs of ``value`` and ``end`` (in code points)."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text_or_empty(), pattern), 1, size(values))
        steps = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = when(size(values) > 0, _running_totals(steps)).otherwise(array())
        return zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )

    return let(regexp_extract_all(text_or_empty(), lit(pattern), 0), add_end_offsets)


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) to within 0.3% relative error (Börjesson and Sundberg, 1979)."""

    def compute_tail(value: Column) -> Column:
        abs_z = F.abs(value)
        upper_tail = exp(-abs_z * abs_z / 2) / (
            sqrt(2 * pi()) * (0.661 * abs_z + 0.339 * sqrt(abs_z * abs_z + 5.51))
        )
        return when(value >= 0, upper_tail).otherwise(1 - upper_tail)

    return let(z, compute_tail)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail probability with the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _p_values(token: Column, alphabet: Column) -> Column:
    """Return the p-values of the four randomness tests for a token, as a struct."""
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet).cast("double")

    def count_chars(text: Column, chars: str) -> Column:
        return F.length(text) - F.length(translate(text, chars, ""))

    sum_squares = _array_sum(
        transform(
            split(alphabet, ""),
            lambda symbol: F.pow(length - F.length(replace(token, symbol)), 2),
        )
    )
    symbols_p = _chi_squared_tail(
        sum_squares * alphabet_size / length - length, alphabet_size - 1
    )

    class_terms = [
        zeroifnull(
            try_divide(
                F.pow(count_chars(token, chars), 2), count_chars(alphabet, chars)
            )
        )
        for chars in _CHARACTER_CLASSES
    ]
    letter_terms = [
        F.pow(count_chars(token, chars + chars.upper()), 2) / len(chars)
        for chars in _LETTER_CLASSES
    ]
    num_classes = reduce(
        add, (sign(count_chars(alphabet, chars)) for chars in _CHARACTER_CLASSES)
    )
    is_letters = alphabet_size == len(string.ascii_lowercase)
    classes_p = _chi_squared_tail(
        when(is_letters, reduce(add, letter_terms)).otherwise(reduce(add, class_terms))
        * alphabet_size
        / length
        - length,
        when(is_letters, len(_LETTER_CLASSES)).otherwise(num_classes) - 1,
    )

    def multiply_adjacent(centred: Column) -> Column:
        num_pairs = size(centred) - 1
        return zip_with(
            F.slice(centred, 1, num_pairs),
            F.slice(centred, 2, num_pairs),
            lambda a, b: a * b,
        )

    def build_test_results(products: Column) -> Column:
        # Every alphabet has an even size, so each adjacent pair crosses the midpoint with probability 0.5.
        crossings = size(F.filter(products, lambda product: product < 0))
        runs_z = greatest(F.abs(2 * crossings - (length - 1)) - 1, lit(0)) / sqrt(
            length - 1
        )
        serial_z = (
            F.abs(_array_sum(products))
            / ((alphabet_size * alphabet_size - 1) / 12)
            / sqrt(length - 1)
        )
        return struct(
            symbols_p.alias("symbols"),
            classes_p.alias("classes"),
            least(2 * _normal_tail(runs_z), lit(1)).alias("runs"),
            least(2 * _normal_tail(serial_z), lit(1)).alias("serial"),
        )

    centred = transform(
        split(token, ""),
        lambda symbol: position(symbol, alphabet) - (alphabet_size + 1) / 2,
    )
    return let(let(centred, multiply_adjacent), build_test_results)


def _simes_p_value(p_values: Column) -> Column:
    sorted_p_values = sort_array(
        array(
            p_values["symbols"],
            p_values["classes"],
            p_values["runs"],
            p_values["serial"],
        )
    )
    return array_min(transform(sorted_p_values, lambda p, index: 4 * p / (index + 1)))


def analyse_token(token: Column, shortest: int = MIN_TOKEN_LENGTH) -> Column:
    """Return a token's ``encoding``, length ``band``, individual p-values (``tests``) and combined p-value (``p``).

    Band 0 starts at the ``shortest`` length, and the length doubles every two bands.
    """

    def analyse(normalised: Column) -> Column:
        encoding_candidates = (
            when(
                normalised.rlike(f"^[{symbols}]*$"),
                struct(lit(name).alias("name"), lit(symbols).alias("symbols")),
            )
            for name, symbols in _ENCODINGS.items()
        )
        band = floor(2 * log2((F.length(normalised) + 0.5) / shortest)).alias("band")

        def build_report(encoding: Column) -> Column:
            return let(
                _p_values(normalised, encoding["symbols"]),
                lambda p_values: struct(
                    encoding["name"].alias("encoding"),
                    band,
                    p_values.alias("tests"),
                    _simes_p_value(p_values).alias("p"),
                ),
            )

        return let(coalesce(*encoding_candidates), build_report)

    return let(translate(token, "-_", "+/"), analyse)


def _score_token(token: Column, shortest: int) -> Column:
    def compute_score(report: Column) -> Column:
        min_p = lit(10.0 ** (-_MOST_SURPRISE / _STEPS_PER_DECADE))
        surprise = floor(-_STEPS_PER_DECADE * log10(greatest(report["p"], min_p)))
        return struct(
            concat_ws(":", report["encoding"], report["band"]).alias("stratum"),
            surprise.alias("surprise"),
        )

    return let(analyse_token(token, shortest), compute_score)


def compute_rejection_thresholds(
    documents: DataFrame, rate: float = 0.02, shortest: int = MIN_TOKEN_LENGTH
) -> dict[str, int]:
    """Return the minimum surprise at which tokens are rejected as non-random, for each ``encoding:band`` stratum.

    The stricter of two criteria applies. First, the Benjamini-Hochberg procedure keeps the false discovery rate (the
    fraction of rejected tokens that are random) below ``rate``. The rate halves with each band, since longer tokens
    give the tests more power and are more likely to be keys. Second, half of all random tokens have p-values above
    0.5, which gives an upper estimate of their number (Storey, 2002). At most a fraction ``rate`` of the reported
    tokens may be in excess of that estimate.
    """
    tokens = documents.select(
        explode(regexp_extract_all(text_or_empty(), lit(_TOKEN % shortest), 0)).alias(
            "token"
        )
    )
    # Deduplicate so that each token counts as one hypothesis, however many documents contain it.
    candidate_tokens = tokens.filter(~col("token").rlike(_PLAIN_TOKEN)).distinct()
    scores = candidate_tokens.select(
        inline(array(_score_token(col("token"), shortest)))
    )
    histogram = scores.groupBy("stratum", "surprise").count()

    stratum_window = Window.partitionBy("stratum")
    total = F.sum("count").over(stratum_window)
    cumulative_count = F.sum("count").over(stratum_window.orderBy("surprise"))
    p = F.pow(10.0, -col("surprise") / _STEPS_PER_DECADE)
    fdr_level = rate / F.pow(2.0, substring_index("stratum", ":", -1).cast("int"))
    high_p_count = F.sum(when(p > 0.5, col("count")).otherwise(0)).over(stratum_window)
    # A margin of two standard errors plus two tokens prevents chance rejections in small strata.
    max_random_count = 2 * (high_p_count + 2 * sqrt(high_p_count) + 2)
    is_rejected = (
        p <= fdr_level * (total - cumulative_count + col("count")) / total
    ) | ((1 - rate) * cumulative_count > max_random_count)
    thresholds = (
        histogram.withColumn("dismissed", is_rejected)
        .filter("dismissed")
        .groupBy("stratum")
        .min("surprise")
    )
    return dict(thresholds.collect())


def find_secrets(
    documents: DataFrame, rate: float = 0.02, shortest: int = MIN_TOKEN_LENGTH
) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end)`` spans, sorted by start and then by kind.

    Offsets are in code points, end exclusive. The kinds are ``assign`` (a sensitive name assigned a value of at least
    12 characters), ``access``, ``hex`` and ``random``; spans of different kinds may overlap. ``rate`` is the false
    discovery rate for ``compute_rejection_thresholds``, and ``shortest`` is the minimum token length to test. Null or
    empty text has no spans, and duplicate rows get identical spans. No ID column is required, and no text is shuffled.
    """
    thresholds = compute_rejection_thresholds(documents, rate, shortest)
    threshold_map = create_map(
        *(lit(part) for entry in thresholds.items() for part in entry)
    ).cast("map<string, long>")

    def is_random(token: Column) -> Column:
        def is_below_threshold(score: Column) -> Column:
            return coalesce(
                score["surprise"] < try_element_at(threshold_map, score["stratum"]),
                lit(True),
            )

        return when(token.rlike(_PLAIN_TOKEN), False).otherwise(
            let(_score_token(token, shortest), is_below_threshold)
        )

    def has_long_value(assignment: Column) -> Column:
        return (
            F.length(regexp_extract(assignment, _ASSIGNMENT, 2)) >= _MIN_ASSIGNED_LENGTH
        )

    def build_spans(kind: str, matches: Column) -> Column:
        def to_span(match: Column) -> Column:
            start = match["end"] - F.length(match["value"])
            return struct(
                start.alias("start"),
                lit(KINDS.index(kind)).alias("kind"),
                match["end"].alias("end"),
            )

        return transform(matches, to_span)

    spans = concat(
        build_spans(
            "assign",
            F.filter(
                _find_matches(_ASSIGNMENT), lambda match: has_long_value(match["value"])
            ),
        ),
        build_spans("access", _find_matches(_ACCESS_KEY)),
        build_spans("hex", _find_matches(_HEX_NUMBER)),
        build_spans(
            "random",
            F.filter(
                _find_matches(_TOKEN % shortest),
                lambda match: is_random(match["value"]),
            ),
        ),
    )

    def resolve_kind_name(span: Column) -> Column:
        kind = lit(list(KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return documents.withColumn(
        "secrets", transform(sort_array(spans), resolve_kind_name)
    )
