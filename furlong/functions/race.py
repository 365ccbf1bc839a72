"""Parsers for race times and the entry conditions in a race's free-text class."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, regexp_substr, upper

from furlong.functions.numbers import extract_number
from furlong.functions.text import Text, fold_case, remove_whitespace

_CLOCK_PATTERN = r"([0-9]+):([0-9]+\.[0-9]+)"
_SECTIONAL_PATTERN = rf"(?U){_CLOCK_PATTERN}\s+at\s+([0-9]+)m"

# Lowercase regex for each condition. The leftmost match is used, with ties going to the earlier alternative.
CONDITION_PATTERNS = {
    "age_restriction": (
        r"[2-5][-\s&/]*y[-\s]*o\+?|(?:2\s*&\s*3|3\s*&\s*4|(?:3,)?4\s*&\s*5)[-\s]*y[-\s]*o|open"
    ),
    "sex_restriction": (
        r"fillies(?:\s*&\s*mares)?|mares|colts(?:\s*,?\s*horses)?\s*&\s*geldings|c,g&e|[ce]&g"
    ),
    "race_type": (
        r"weight\s*for\s*age|wfa|sw\s*\+\s*p|\bsw\b|set\s*weights|handicap|highweight|quality|hurdle"
        r"|steeple|special\s*conditions|trophy\s*race"
    ),
    "race_class": (
        r"group\s*[123]|lr|listed|class\s*(?:[0-9]{1,2}|[ab])|(?:bm|rtg)[0-9]{2,3}\+?"
        r"|benchmark\s*(?:[0-9]{2,3}|nt)|bmnt|0\s*-\s*[0-9]{2,3}|re?st\.?\s*[0-9]{2,3}"
        r"|open\s*trophy\s*race|maiden|restricted|trophy\s*race(?:\([0-9]\))?"
    ),
}


def _extract_seconds(text: Text, pattern: str) -> Column:
    return extract_number(text, pattern, 1) * 60 + extract_number(text, pattern, 2)


def parse_clock_seconds(text: Text) -> Column:
    """Parse a race time into seconds: 70.25 for ``1:10.25``. Minutes and fractional seconds are both required."""
    return _extract_seconds(text, _CLOCK_PATTERN)


def parse_sectional_seconds(text: Text) -> Column:
    """34.5 for ``0:34.50 at 600m``; null unless the distance is given too."""
    return _extract_seconds(text, _SECTIONAL_PATTERN)


def parse_sectional_metres(text: Text) -> Column:
    """600 for ``0:34.50 at 600m``."""
    return extract_number(text, _SECTIONAL_PATTERN, 3, "int")


def parse_race_condition(event_class: Text, condition: str) -> Column:
    """Extract a ``CONDITION_PATTERNS`` condition as an uppercase token without spaces, defaulting to ``OPEN``."""
    matched = regexp_substr(
        lower(event_class), lit("(?U)" + CONDITION_PATTERNS[condition])
    )
    return coalesce(upper(remove_whitespace(matched)), lit("OPEN"))


def going(track_condition: Text) -> Column:
    """Return the track condition in lowercase, or null if it is empty or ``N/A``."""
    return nullif(fold_case(track_condition), lit("n/a"))
