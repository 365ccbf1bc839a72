"""Parsers for numbers, currency amounts and percentages. Unparseable input yields null, never NaN or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, upper, when

from furlong.functions.text import (
    Text,
    blank_to_null,
    fully_matches,
    null_to_empty,
    remove,
    strip,
)

# A plain cast is too lenient: it accepts "5f", "1d" and "NaN" as numbers.
_DECIMAL_PATTERN = r"\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+"

# The form grid's earnings format and the multiplier for each suffix.
_ABBREVIATED_MONEY_PATTERN = r"(?U)\A\$?\s*([0-9]+(?:\.[0-9]+)?)\s*+([KM]?)\s*\z"
_SUFFIX_FACTORS = {"K": 1_000.0, "M": 1_000_000.0}

# Placeholders that the form grid uses for a missing percentage.
_MISSING_PERCENTAGE_VALUES = ["", "-", "–", "—", "None"]


def _parse_stripped_double(text: Text) -> Column:
    """Cast to double. The cast already skips ASCII whitespace, so ``strip`` runs only in the rare case it fails."""
    return coalesce(
        null_to_empty(text).try_cast("double"), strip(text).try_cast("double")
    )


def number(text: Text) -> Column:
    """Parse a finite decimal number, ignoring surrounding whitespace."""
    value = _parse_stripped_double(text)
    return when(
        fully_matches(text, _DECIMAL_PATTERN), when(F.abs(value) < math.inf, value)
    )


def to_exact_int(value: Column) -> Column:
    """Cast a double to int if it is a whole number that fits in 32 bits; return null otherwise."""
    truncated = value.try_cast("int")
    return when(truncated == value, truncated)


def integer(text: Text) -> Column:
    """Parse a whole number that fits in 32 bits, ignoring surrounding whitespace."""
    return when(
        fully_matches(text, _DECIMAL_PATTERN),
        to_exact_int(_parse_stripped_double(text)),
    )


def extract_number(
    text: Text, pattern: str, group: int, data_type: str = "double"
) -> Column:
    """Extract a capture group from the first match of ``pattern`` and cast it to ``data_type``."""
    return blank_to_null(regexp_extract(text, pattern, group)).try_cast(data_type)


def ordinal(text: Text) -> Column:
    """Parse the leading digits without trimming: 3 for ``3rd``, null for ``FF`` or ``=3rd``."""
    return extract_number(text, r"\A[0-9]+", 0, "int")


def parse_dollars(text: Text) -> Column:
    """Parse an unabbreviated dollar amount, such as ``$31,000``."""
    return number(remove(remove(text, "$"), ","))


def abbreviated_dollars(text: Text) -> Column:
    """Parse a non-negative dollar amount that may be abbreviated, such as ``$3,440``, ``$45K`` or ``$1.25m``."""
    normalised = upper(remove(strip(text), ","))
    factors = [
        when(normalised.contains(suffix), factor)
        for suffix, factor in _SUFFIX_FACTORS.items()
    ]
    amount = extract_number(normalised, _ABBREVIATED_MONEY_PATTERN, 1) * coalesce(
        *factors, lit(1.0)
    )
    return nullif(amount, lit(math.inf))


def fraction(text: Text) -> Column:
    """Parse a percentage and divide it by 100. Return 0 if it is missing and null if it is unparseable."""
    normalised = remove(strip(null_to_empty(text)), "%")
    return when(normalised.isin(_MISSING_PERCENTAGE_VALUES), 0.0).otherwise(
        number(normalised) / 100
    )
