"""Replace personal data (PII) with format-preserving pseudonyms using a keyed Feistel permutation.

Only valid values are replaced, and their pseudonyms are also valid: card numbers pass the Luhn check and dates are
real calendar dates. The mapping is one-to-one and depends only on the key, so equal values get the same pseudonym
across documents and runs, and no lookup table is built or shuffled. Cycle walking keeps the permutation within
each format's domain (Black and Rogaway, 2002).
"""

import hashlib
import math
import re
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import regex
from pyspark.sql import DataFrame

from furlong.llm.batches import map_rows
from furlong.llm.frames import text_bytes, with_struct_fields

_FEISTEL_ROUNDS = 10

# Supported date range, for both detected dates and their pseudonyms.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)

_MONTHS = "January February March April May June July August September October November December".split()

# Valid IPv4 octet values, keyed by number of digits.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Exclude sequences of years: they look like card numbers, and one in ten passes the Luhn check.
_NOT_YEARS_LOOKAHEAD = r"(?!(?:(?:19|20)\d\d[ -]){3})"

_MIN_IBAN_LENGTH = 15

_MONTH = f"(?i:{'|'.join(f'{name[:3]}(?:{name[3:]})?' for name in _MONTHS)}|Sept)"
_DAY = r"\d\d?(?i:st|nd|rd|th)?"
_DATE_PART = re.compile(rf"(\d+)((?i:st|nd|rd|th))?|({_MONTH})\b")

# An email's local part is the whole run of allowed characters before the @, in any script. Each run is tried
# only once, from its start.
_ALPHANUMERIC_CHARS = r"\p{L}\p{M}\p{N}"
_EMAIL_PUNCTUATION = r"._%+'’\-"
_DOMAIN = rf"(?:[{_ALPHANUMERIC_CHARS}\-]++\.)+\p{{L}}[\p{{L}}\p{{M}}]+"
_EMAIL = regex.compile(
    rf"(?:\G|(?<![{_ALPHANUMERIC_CHARS}{_EMAIL_PUNCTUATION}]))[{_EMAIL_PUNCTUATION}]*+([{_ALPHANUMERIC_CHARS}{_EMAIL_PUNCTUATION}]++@{_DOMAIN})"
)

# Patterns for the non-email PII types. If two match at the same position, the first takes precedence.
_PII_PATTERNS = {
    "iban": r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [A-Z0-9]{1,3})?)",
    "card": _NOT_YEARS_LOOKAHEAD
    + r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
    "ip_address": r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"\+1\d{10}|(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[2-9](?:[ .-]?\d){7,14}",
    "date": (
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}|\d\d?-\d\d?-\d{4}"
        rf"|{_MONTH}\.? {_DAY},? \d{{4}}|{_DAY}(?: of |[ -]){_MONTH}\.?(?:,? |-)\d{{4}}"
    ),
}
_PII_ALTERNATION = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in _PII_PATTERNS.items()
)

# A match must not be adjacent to letters or digits, except that a time component may follow a date.
_PII_REGEX = re.compile(
    rf"(?<![A-Za-z0-9])(?:{_PII_ALTERNATION})(?:(?![A-Za-z0-9])|(?=T\d\d:))", re.ASCII
)

# Every PII match contains at least one of these bytes.
_PREFILTER_BYTES = b"0123456789@"

_SYMBOL = regex.compile(f"[{_ALPHANUMERIC_CHARS}]")

# One digest must cover half of a value, so longer values are permuted in chunks of this many symbols.
_SYMBOLS_PER_CHUNK = 64

# Non-ASCII letters are permuted among those of the same category and case within a block of this many code points.
_UNICODE_BLOCK_SIZE = 128


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation of ``range(n)`` for any ``n``. Set ``inverse`` to decrypt."""

    key: bytes
    inverse: bool = False

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute ``value``, using a separate permutation for each ``tweak`` and ``domain_size``."""
        modulus = math.isqrt(domain_size - 1) + 1
        keyed_hash = hashlib.blake2b(
            f"{tweak}:{domain_size}:".encode(), key=hashlib.blake2b(self.key).digest()
        )

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(b"%d:%d" % (round_index, half))
            return int.from_bytes(state.digest())

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_FEISTEL_ROUNDS):
                if self.inverse:
                    left, right = (
                        right - round_function(_FEISTEL_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            if (value := left * modulus + right) < domain_size:
                return value

    def permute_choices(
        self, values: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``values``, one from each of ``alphabets``, as a single mixed-radix integer."""
        rank = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(value)
        rank = self.permute(rank, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_card(digits: str) -> bool:
    return int(digits) > 0 and passes_luhn(digits)


def _is_iban(symbols: str) -> bool:
    return (
        int("".join(str(int(symbol, 36)) for symbol in symbols[4:] + symbols[:4])) % 97
        == 1
    )


def _is_ssn(digits: str) -> bool:
    return (
        "000" < digits[:3] < "900"
        and digits[:3] != "666"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )


def _is_nanp_phone(digits: str) -> bool:
    return digits[0] >= "2" and digits[3] >= "2"


def _fold_case(symbol: str) -> str:
    """Lowercase ``symbol`` only if the result is a single character that uppercases back to it."""
    return (
        symbol.lower()
        if len(symbol.lower()) == 1 and symbol.lower().upper() == symbol
        else symbol
    )


def _get_alphabet(symbol: str) -> str:
    """Return the possible replacements for a symbol normalised by ``_fold_case``."""

    def classify(char: str) -> tuple:
        return (
            unicodedata.category(char),
            _fold_case(char) == char,
            _fold_case(char.upper()) == char != char.upper(),
        )

    if symbol.isascii():
        return string.digits if symbol.isdigit() else string.ascii_lowercase
    block_start = ord(symbol) - ord(symbol) % _UNICODE_BLOCK_SIZE
    return "".join(
        char
        for char in map(chr, range(block_start, block_start + _UNICODE_BLOCK_SIZE))
        if classify(char) == classify(symbol)
    )


def _permute_symbols(symbols: str, cipher: FeistelCipher, tweak: str) -> str:
    alphabets = {symbol: _get_alphabet(symbol) for symbol in set(symbols)}
    permuted = []
    for start in range(0, len(symbols), _SYMBOLS_PER_CHUNK):
        chunk = symbols[start : start + _SYMBOLS_PER_CHUNK]
        permuted += cipher.permute_choices(
            chunk, [alphabets[symbol] for symbol in chunk], f"{tweak}{start or ''}"
        )
    return "".join(permuted)


def _permute_preserving_format(
    value: str,
    cipher: FeistelCipher,
    tweak: str,
    kept: int = 0,
    valid: Callable[[str], bool] = bool,
) -> str | None:
    """Permute all but the first ``kept`` symbols, cycle walking until the result passes ``valid``.

    Digits map to digits and letters to letters. Separators and case are preserved and do not affect the
    permutation. Return None if the input is invalid.
    """
    symbols = "".join(map(_fold_case, _SYMBOL.findall(value)))
    if not valid(symbols):
        return None
    prefix, suffix = symbols[:kept], symbols[kept:]
    while True:
        suffix = _permute_symbols(suffix, cipher, f"{tweak}:{prefix}")
        if valid(prefix + suffix):
            break
    replacements = iter(prefix + suffix)
    return _SYMBOL.sub(
        lambda match: (
            next(replacements)
            if _fold_case(match[0]) == match[0]
            else next(replacements).upper()
        ),
        value,
    )


def _pseudonymise_email(value: str, cipher: FeistelCipher) -> str:
    local_part, _, domain = value.partition("@")
    return f"{_permute_preserving_format(local_part, cipher, f'email:{domain.lower()}')}@{domain}"


def _pseudonymise_phone(value: str, cipher: FeistelCipher) -> str | None:
    national_number = value.removeprefix("+1")
    if national_number.startswith("+"):
        return _permute_preserving_format(value, cipher, "phone", kept=3)
    permuted = _permute_preserving_format(
        national_number, cipher, "phone", valid=_is_nanp_phone
    )
    if not permuted and value[0] in "+(":
        # Clearly formatted as a phone number, but with an invalid area or exchange code: map it to another such number.
        permuted = _permute_preserving_format(
            national_number,
            cipher,
            "phone",
            valid=lambda digits: not _is_nanp_phone(digits),
        )
    return permuted and value.removesuffix(national_number) + permuted


def _pseudonymise_ip_address(value: str, cipher: FeistelCipher) -> str | None:
    parts = value.split(".")
    octets = [int(octet) for octet in parts]
    octet_ranges = [_OCTET_RANGES[len(octet)] for octet in parts]
    if all(
        octet in octet_range
        for octet, octet_range in zip(octets, octet_ranges, strict=True)
    ):
        return ".".join(
            map(str, cipher.permute_choices(octets, octet_ranges, "ip_address"))
        )
    return None


def _permute_day(day: date, cipher: FeistelCipher) -> date:
    return _FIRST_DAY + timedelta(
        cipher.permute(
            (day - _FIRST_DAY).days, (_LAST_DAY - _FIRST_DAY).days + 1, "date"
        )
    )


def _month_number(name: str) -> int:
    return [month[:3] for month in _MONTHS].index(name[:3].title()) + 1


def _format_date_part(part: re.Match, number: int, width: int) -> str:
    """Format ``number`` in the style and case of ``part``: a full or abbreviated month, an ordinal, or digits."""
    _, ordinal, month_name = part.groups()
    if month_name:
        new_name = (
            _MONTHS[number - 1]
            if month_name.title() in _MONTHS
            else _MONTHS[number - 1][:3]
        )
        return (
            new_name.upper()
            if month_name.isupper()
            else new_name.lower() if month_name.islower() else new_name
        )
    if ordinal:
        suffix = {1: "st", 2: "nd", 3: "rd"}.get(
            number % 10 * (number // 10 != 1), "th"
        )
        return f"{number}{suffix.upper() if ordinal.isupper() else suffix}"
    return str(number).zfill(width)


def _pseudonymise_date(
    value: str, cipher: FeistelCipher, day_first: bool
) -> str | None:
    parts = list(_DATE_PART.finditer(value))
    numbers = [_month_number(part[3]) if part[3] else int(part[1]) for part in parts]
    is_ambiguous = bool(re.match(r"\d\d?[/-]\d", value))
    # A number above 12 in the month position must be the day.
    is_swapped = is_ambiguous and numbers[1 if day_first else 0] > 12
    if len(parts[0][1] or "") == 4:
        field_order = ("year", "month", "day")
    elif parts[0][3] or (is_ambiguous and day_first == is_swapped):
        field_order = ("month", "day", "year")
    else:
        field_order = ("day", "month", "year")
    try:
        day = date(**dict(zip(field_order, numbers, strict=True)))
    except ValueError:
        return None
    if not _FIRST_DAY <= day <= _LAST_DAY:
        return None
    day = _permute_day(day, cipher)
    while is_swapped and day.day <= 12:
        day = _permute_day(day, cipher)
    width = 2 if all(part[0].isdigit() and len(part[0]) > 1 for part in parts) else 1
    fields = iter(field_order)
    return _DATE_PART.sub(
        lambda part: _format_date_part(part, getattr(day, next(fields)), width), value
    )


def _pseudonymise_value(
    kind: str, value: str, cipher: FeistelCipher, day_first: bool
) -> str | None:
    """Return the pseudonym for ``value``, or None if it matches the pattern for ``kind`` but fails validation."""
    match kind:
        case "iban":
            return _permute_preserving_format(
                value, cipher, kind, kept=2, valid=_is_iban
            )
        case "card":
            return _permute_preserving_format(
                value, cipher, kind, kept=1, valid=_is_card
            )
        case "ip_address":
            return _pseudonymise_ip_address(value, cipher)
        case "ssn":
            return _permute_preserving_format(value, cipher, kind, valid=_is_ssn)
        case "phone":
            return _pseudonymise_phone(value, cipher)
        case _:
            return _pseudonymise_date(value, cipher, day_first)


def _candidate_values(match: re.Match) -> Iterator[str]:
    """Yield the full match and, for an IBAN, shorter prefixes, since its trailing groups may be unrelated words."""
    groups = match[0].split(" ")
    yield match[0]
    while (
        match.lastgroup == "iban"
        and len("".join(groups := groups[:-1])) >= _MIN_IBAN_LENGTH
    ):
        yield " ".join(groups)


def _find_non_email_replacements(
    text: str, position: int, end: int, cipher: FeistelCipher, day_first: bool
) -> Iterator[tuple]:
    """Yield replacements in a span with no email addresses. Invalid matches are rescanned for nested values."""
    while match := _PII_REGEX.search(text, position, end):
        position = match.start() + 1
        for value in _candidate_values(match):
            if pseudonym := _pseudonymise_value(
                match.lastgroup, value, cipher, day_first
            ):
                position = match.start() + len(value)
                yield match.lastgroup, match.start(), position, pseudonym
                break


def _find_replacements(
    text: str, cipher: FeistelCipher, day_first: bool
) -> Iterator[tuple[str, int, int, str]]:
    """Yield ``(kind, start, end, pseudonym)`` for each PII value in ``text``."""
    position = 0
    for match in _EMAIL.finditer(text) if "@" in text else ():
        yield from _find_non_email_replacements(
            text, position, match.start(1), cipher, day_first
        )
        yield "email", *match.span(1), _pseudonymise_email(match[1], cipher)
        position = match.end()
    yield from _find_non_email_replacements(
        text, position, len(text), cipher, day_first
    )


def _pseudonymise_text(raw: bytes, cipher: FeistelCipher, day_first: bool) -> tuple:
    text = raw.decode(errors="replace")
    if not any(byte in raw for byte in _PREFILTER_BYTES):
        return text, []
    parts = []
    spans = []
    last_end = 0
    length_delta = 0
    for kind, start, end, pseudonym in _find_replacements(text, cipher, day_first):
        parts += [text[last_end:start], pseudonym]
        spans.append(
            (kind, start + length_delta, start + length_delta + len(pseudonym))
        )
        last_end = end
        length_delta = length_delta + len(pseudonym) - (end - start)
    return "".join([*parts, text[last_end:]]), spans


def pseudonymise(
    documents: DataFrame, key: bytes, day_first: bool = False, restore: bool = False
) -> DataFrame:
    """Replace PII in ``text`` and add ``pseudonyms``: each replacement's kind and code point span in the new text.

    Detects card numbers, IBANs, US social security numbers, phone numbers, IPv4 addresses, dates from 1900 to
    2099, and email local parts of any length and script. In scripts without spaces, the local part also captures
    the preceding words. A card's first digit, country codes and email domains are preserved.
    ``day_first`` controls how ambiguous dates such as ``03/04/2021`` are parsed. A date that is valid only in the
    other order maps to another such date, so its pseudonym is only guaranteed to be consistent with dates written
    the same way. On rare occasions, a value may map to itself by chance.

    With ``restore``, the same key recovers the original values, so protect it like the data itself. Zero padding and
    month abbreviations may differ in restored dates, and a card or IBAN is misread if adjacent character groups
    happen to complete a valid checksum. Null text becomes an empty string, and duplicate rows get identical output.
    """
    if not key:
        raise ValueError("The key must not be empty")
    cipher = FeistelCipher(key, inverse=restore)
    schema = "text string, pseudonyms array<struct<kind string, start int, end int>>"
    return with_struct_fields(
        documents,
        map_rows(
            lambda raw: _pseudonymise_text(raw, cipher, day_first), schema, text_bytes()
        ),
    )
