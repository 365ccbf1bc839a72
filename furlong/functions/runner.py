"""Parsers for the runner-level fields of a form guide."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    expr,
    greatest,
    instr,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    replace,
    substring_index,
    transform,
    upper,
)

from furlong.functions.numbers import extract_number, integer, number
from furlong.functions.text import (
    Text,
    null_to_empty,
    remove,
    remove_whitespace,
    strip,
    strip_end,
)

_RUNNING_NUMBER_PATTERN = r"(?U)\A\s*([+-]?[0-9]+)[eE]?\s*\z"
_WEIGHT_PATTERN = r"\(([0-9]+(?:\.[0-9]+)?)kg(?: cd ([0-9]+(?:\.[0-9]+)?)kg)?\)"
_RECORD_PATTERN = r"\s*+[0-9]++\s*+:\s*+[0-9]++\s*+-\s*+[0-9]++\s*+-\s*+[0-9]++\s*+"
_STANDARD_RECORD_PATTERN = r"[0-9]+: [0-9]+-[0-9]+-[0-9]+"
_LAST_RACE_PATTERN = (
    r"(?U)\A\s*(?:([0-9]+)|[A-Z]+)/([0-9]+)\s+([0-9]+)m,\s*([0-9]+)d\s*\z"
)

RECORD_PARTS = ("starts", "wins", "seconds", "thirds")

# Single-letter form codes. The multi-character codes are (HT), (G) and D/A.
_FORM_LETTERS = "tdshnbo"
FORM_FLAGS = [f"has_{code}" for code in (*_FORM_LETTERS, "ht", "g", "da")]

# Form line finish codes, from best to worst: 0 means tenth or worse, and F (like L) means did not finish.
_FINISHES_BY_SCORE = "1234567890F"


def running_number(text: Text) -> Column:
    """Parse the saddlecloth number, dropping the emergency suffix ``e``: 14 for ``14e``."""
    return extract_number(text, _RUNNING_NUMBER_PATTERN, 1, "int")


def is_emergency(text: Text) -> Column:
    """Return whether the raw running number ends in a lowercase ``e``; false if it is null."""
    return null_to_empty(text).endswith("e")


def age_in_years(text: Text) -> Column:
    """Parse the age in years: 4 for ``4yo``."""
    return integer(remove(text, "yo"))


def allotted_weight(text: Text) -> Column:
    """58 for ``(58kg)`` and for ``(58kg cd 56.5kg)``."""
    return extract_number(text, _WEIGHT_PATTERN, 1)


def parse_carried_weight(text: Text) -> Column:
    """The weight after an apprentice's claim, if there is one: 56.5 for ``(58kg cd 56.5kg)``."""
    return coalesce(extract_number(text, _WEIGHT_PATTERN, 2), allotted_weight(text))


def lengths(text: Text) -> Column:
    """Parse a margin in lengths: 2.5 for ``2.5L``, null for non-numeric margins such as ``NK``."""
    return number(strip_end(text, "L"))


def quoted_odds(text: Text) -> Column:
    """Parse odds quoted in dollars: 4.8 for ``$4.80``."""
    return number(strip(text, "$"))


def price(starting_price: Text) -> Column:
    """Parse a starting price, returning null unless it is valid for betting (greater than 1)."""
    return nullif(greatest(number(starting_price), lit(1.0)), lit(1.0))


def record_counts(column: str) -> Column:
    """Parse a form record such as ``12: 3-2-1`` into an array of the four ``RECORD_PARTS``, or null if malformed.

    Every runner has 25 records, so the standard format takes a fast path that splits on delimiters, at half
    the cost of regex extraction.
    """
    return expr(rf"""try_cast(CASE
            WHEN `{column}` = '0: 0-0-0' THEN array('0', '0', '0', '0')
            WHEN `{column}` RLIKE r'\A{_STANDARD_RECORD_PATTERN}\z' THEN array(
                substring_index(`{column}`, ':', 1),
                substring_index(substring_index(`{column}`, '-', 1), ' ', -1),
                substring_index(substring_index(`{column}`, '-', 2), '-', -1),
                substring_index(`{column}`, '-', -1))
            WHEN `{column}` RLIKE r'(?U)\A{_RECORD_PATTERN}\z' THEN regexp_extract_all(`{column}`, '[0-9]+', 0)
        END AS array<int>)""")


def parse_last_race(text: Text) -> dict[str, Column]:
    """``3/9 1400m, 21d``: third in a field of nine over 1400 metres, 21 days ago. A letter is no place."""
    parts = ("place", "field_size", "distance", "days_ago")
    return {
        part: extract_number(text, _LAST_RACE_PATTERN, group, "int")
        for group, part in enumerate(parts, start=1)
    }


def normalise_form_codes(form_letters: Text) -> Column:
    """Normalise form letters for ``extract_form_flags``: lowercase, without whitespace and never null."""
    return lower(remove_whitespace(null_to_empty(nullif(form_letters, lit("None")))))


def extract_form_flags(codes: Text) -> dict[str, Column]:
    """Return the ten 0/1 ``FORM_FLAGS``. Single-letter codes match anywhere except inside ``(ht)``."""
    letters = remove(codes, "(ht)")
    conditions = [contains(letters, lit(letter)) for letter in _FORM_LETTERS] + [
        regexp_like(codes, lit(r"(?<![\p{L}\p{N}_])ht(?![\p{L}\p{N}_])")),
        contains(codes, lit("(g)")),
        contains(codes, lit("d/a")),
    ]
    return {
        flag: condition.cast("int")
        for flag, condition in zip(FORM_FLAGS, conditions, strict=True)
    }


def parse_finish_scores(form_line: Text) -> Column:
    """Parse a form line such as ``12x30f`` into an array of scores from 1 to 11, oldest run first."""
    finishes = replace(upper(null_to_empty(form_line)), lit("L"), lit("F"))
    runs = regexp_extract_all(finishes, lit(f"[{_FINISHES_BY_SCORE}]"), 0)
    return transform(runs, lambda run: instr(lit(_FINISHES_BY_SCORE), run))


def count_runs_since_spell(form_line: Text) -> Column:
    """Count the runs after the last spell (``x``) in a form line, or all runs if there is no spell."""
    return regexp_count(
        substring_index(upper(null_to_empty(form_line)), "X", -1), lit("[0-9FL]")
    )
