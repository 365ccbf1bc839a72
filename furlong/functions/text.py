"""String helpers for empty values, whitespace, case normalisation and splitting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_like,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
)

Text = Column | str

# Every character with the Unicode White_Space property. Spark's built-in trim removes only plain spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def blank_to_null(text: Text) -> Column:
    """Convert an empty string to null. Whitespace-only strings are left unchanged."""
    return nullif(text, lit(""))


def null_to_empty(text: Text) -> Column:
    """Convert null to an empty string."""
    return coalesce(text, lit(""))


def strip(text: Text, characters: str = WHITE_SPACE) -> Column:
    """Remove ``characters`` from both ends."""
    return btrim(text, lit(characters))


def strip_end(text: Text, characters: str) -> Column:
    """Remove ``characters`` from the end."""
    return rtrim(text, lit(characters))


def remove(text: Text, substring: str) -> Column:
    """Remove every occurrence of ``substring``."""
    return replace(text, lit(substring))


def remove_whitespace(text: Text) -> Column:
    """Remove all whitespace."""
    return regexp_replace(text, r"(?U)\s+", "")


def fold_case(text: Text) -> Column:
    """Normalise a name for comparison: lowercase it without trimming, or return null if it is empty."""
    return lower(blank_to_null(text))


def fully_matches(text: Text, pattern: str) -> Column:
    r"""Return whether ``pattern`` matches the entire string, with ``\s`` matching Unicode whitespace."""
    return regexp_like(text, lit(rf"(?U)\A(?:{pattern})\z"))


def before_first(text: Text, separator: str) -> Column:
    """Return the substring before the first ``separator``, or the entire string if there is none."""
    return substring_index(text, separator, 1)


def after_first(text: Text, separator: str) -> Column:
    """Return the substring after the first ``separator``, or null if there is none."""
    return get(split(text, rf"\Q{separator}\E", 2), 1)
