"""Tests that pseudonyms are format-preserving, consistent and reversible with the key. All values are synthetic or published examples."""

import hashlib
import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from furlong.llm import queries
from furlong.llm.inputs import PSEUDONYM_KEY_CONFIG, get_pseudonym_key
from furlong.llm.pseudonyms import FeistelCipher, passes_luhn, pseudonymise
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted

KEY = b"made up for the tests"

PII_VALUES = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "078-05-1120": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+1 (017) 555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.44": "ip_address",
    "Jo.Doe7@Example.com": "email",
    "jo.doe7@example.com": "email",
    "2020-02-29": "date",
    "02/29/2020": "date",
    "29.02.2020": "date",
    "25/12/1980": "date",
}

NON_PII_VALUES = [
    "4111111111111112",
    "0000000000000000",
    "GB83 WEST 1234 5698 7654 32",
    "666-05-1120",
    "102-555-0143",
    "192.0.2.256",
    "192.0.02.1",
    "1.2.3.4.5",
    "2021-02-29",
    "1492-10-12",
    "13/13/2020",
    " ".join(map(str, range(1950, 2030))),
    "a4111111111111111f",
    "version 4.0, 12 of 345, @name",
    "9" * 100_000,
    "a" * 100_000 + "@",
]


def rewritten(spark, texts, key=KEY, **options) -> list[str]:
    return [
        row["text"]
        for row in collect_sorted(pseudonymise(documents(spark, texts), key, **options))
    ]


def shape(value: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


@given(st.integers(1, 150), st.binary(max_size=80))
def test_feistel_cipher_is_invertible_permutation_of_any_range(size, key):
    permuted = [
        FeistelCipher(key).permute(value, size, "tweak") for value in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert (
        FeistelCipher(key, inverse=True).permute(permuted[-1], size, "tweak")
        == size - 1
    )


def test_pseudonyms_preserve_format_and_round_trip(spark):
    texts = [f"🙂 é ({value}), {value}." for value in PII_VALUES]
    rows = collect_sorted(pseudonymise(documents(spark, texts), KEY))
    for row, text, (value, kind) in zip(rows, texts, PII_VALUES.items(), strict=True):
        first, second = (
            row["text"][span["start"] : span["end"]] for span in row["pseudonyms"]
        )
        assert first == second != value
        assert shape(row["text"]) == shape(text)
        assert {span["kind"] for span in row["pseudonyms"]} == {kind}
    assert rewritten(spark, [row["text"] for row in rows], restore=True) == texts
    assert not {row["text"] for row in rows} & set(
        rewritten(spark, texts, b"another key")
    )


def test_pseudonyms_are_consistent_across_formats(spark):
    date_formats = {
        "2020-02-29": "%Y-%m-%d",
        "2/29/2020": "%m/%d/%Y",
        "February 29, 2020": "%B %d, %Y",
    }
    date_formats |= {
        "29 February 2020": "%d %B %Y",
        "2020-02-29T00:00:00Z": "%Y-%m-%dT00:00:00Z",
    }
    pseudonyms = dict(
        zip(
            [*PII_VALUES, *date_formats],
            rewritten(spark, [*PII_VALUES, *date_formats]),
            strict=True,
        )
    )
    assert (
        pseudonyms["4111-1111-1111-1111"].replace("-", "")
        == pseudonyms["4111111111111111"]
    )
    assert passes_luhn(pseudonyms["4111111111111111"]) and pseudonyms[
        "4111111111111111"
    ].startswith("4")
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0143"]) == "1" + pseudonyms[
        "202.555.0143"
    ].replace(".", "")
    assert (
        pseudonyms["Jo.Doe7@Example.com"].lower() == pseudonyms["jo.doe7@example.com"]
    )
    [parsed_date] = {
        datetime.strptime(pseudonyms[text], pattern)
        for text, pattern in date_formats.items()
    }
    assert rewritten(spark, ["29/02/2020"], day_first=True) == [
        f"{parsed_date:%d/%m/%Y}"
    ]


def test_detects_pii_adjacent_to_numbers_or_words(spark):
    templates = {
        "4111 1111 1111 1111": "since 2021 {} was used",
        "4111-1111-1111-1111": "order 7730 {}",
        "BE68 5390 0754 7034": "pay {} EUR 50",
        "ES91 2100 0418 4502 0005 1332": "{} 2021 BIC",
    }
    texts = [template.format(value) for value, template in templates.items()]
    standalone = rewritten(spark, list(templates))
    in_context = rewritten(spark, texts)
    assert not set(standalone) & set(templates)
    assert in_context == [
        template.format(pseudonym)
        for pseudonym, template in zip(standalone, templates.values(), strict=True)
    ]
    assert rewritten(spark, in_context, restore=True) == texts


@pytest.mark.parametrize(
    ("day_first", "pattern"), [(False, "%d/%m/%Y"), (True, "%m/%d/%Y")]
)
def test_date_valid_only_in_opposite_day_month_order_preserves_that_order(
    spark, day_first, pattern
):
    texts = [datetime(1980, 12, day).strftime(pattern) for day in range(13, 32)]
    pseudonyms = rewritten(spark, texts, day_first=day_first)
    assert len(set(pseudonyms) - set(texts)) == len(texts)
    assert (
        min(datetime.strptime(pseudonym, pattern).day for pseudonym in pseudonyms) > 12
    )
    assert rewritten(spark, pseudonyms, day_first=day_first, restore=True) == texts


def test_replaces_entire_email_local_part_for_any_script_and_length(spark):
    local_parts = [
        "josé.garcía",
        "o'brien",
        "jo",
        "jose\u0301phine",
        "Иван.Straße",
        "用户名",
    ]
    local_parts += ["a" * 70, "b" * 30 + "." + "c" * 5000]
    texts = [
        f"write to '{local_part}@münchen.de' or {local_part.upper()}@example.com+{local_part}@example.com"
        for local_part in local_parts
    ]
    rows = collect_sorted(pseudonymise(documents(spark, texts), KEY))
    for row, local_part in zip(rows, local_parts, strict=True):
        first, uppercase, last = (
            row["text"][span["start"] :].partition("@")[0] for span in row["pseudonyms"]
        )
        assert len(first) == len(last) == len(local_part) and (
            "ß" in local_part or uppercase == last.upper()
        )
        for original, replacement in zip(
            re.split("[.']", local_part), re.split("[.']", first), strict=True
        ):
            assert original[:3] != replacement[:3] and original[-3:] != replacement[-3:]
    assert rewritten(spark, [row["text"] for row in rows], restore=True) == texts


def test_dates_preserve_month_and_day_format(spark):
    def format_variants(value: date) -> list[str]:
        ordinal = f"{value.day}{ {1: 'st', 21: 'st', 31: 'st', 2: 'nd', 22: 'nd', 3: 'rd', 23: 'rd'}.get(value.day, 'th') }"
        month_name_variants = [
            f"{value:%b} {value.day}, {value:%Y}",
            f"{value:%B} {value.day} {value:%Y}".lower(),
            f"{ordinal} of {value:%B %Y}",
        ]
        return [
            f"{value}",
            f"{value:%m-%d-%Y}",
            f"{value.day}-{value:%b-%Y}".upper(),
            f"{value:%b}. {ordinal}, {value:%Y}",
            *month_name_variants,
        ]

    pseudonyms = rewritten(spark, format_variants(date(1980, 1, 5)))
    assert (
        pseudonyms
        == format_variants(date.fromisoformat(pseudonyms[0]))
        != format_variants(date(1980, 1, 5))
    )
    assert rewritten(spark, pseudonyms, restore=True) == format_variants(
        date(1980, 1, 5)
    )


def reference_feistel(value: int, size: int, tweak: str) -> int:
    modulus = math.ceil(math.sqrt(size))
    halves = [value // modulus, value % modulus]
    for round_index in range(10):
        digest = hashlib.blake2b(
            f"{tweak}:{size}:{round_index}:{halves[-1]}".encode(),
            key=hashlib.blake2b(KEY).digest(),
        )
        halves.append((halves[-2] + int(digest.hexdigest(), 16)) % modulus)
    value = halves[-2] * modulus + halves[-1]
    return value if value < size else reference_feistel(value, size, tweak)


def test_cards_and_dates_match_word_by_word_reference(spark):
    def is_card(digits: str) -> bool:
        return (
            sum(
                map(
                    int,
                    "".join(
                        str(int(digit) * (2 - index % 2))
                        for index, digit in enumerate(digits)
                    ),
                )
            )
            % 10
            == 0
        )

    def pseudonymise_word(word: str) -> str:
        if word.count("-") == 2:
            epoch = date(1900, 1, 1).toordinal()
            days = date.fromisoformat(word).toordinal() - epoch
            return str(
                date.fromordinal(epoch + reference_feistel(days, 73_049, "date"))
            )
        if word.isdigit() and is_card(word):
            while not is_card(
                word := f"{word[0]}{reference_feistel(int(word[1:]), 10**15, f'card:{word[0]}'):015d}"
            ):
                pass
        return word

    words = " ".join(
        f"4{n * 7919**3:015d} on {date.fromordinal(700_000 + 311 * n)}"
        for n in range(200)
    ).split()
    assert rewritten(spark, [" ".join(words)]) == [
        " ".join(map(pseudonymise_word, words))
    ]


def test_values_failing_validation_are_unchanged(spark):
    texts = NON_PII_VALUES + EDGE_CASE_TEXTS
    assert rewritten(spark, texts) == [text or "" for text in texts]


def test_empty_key_raises_and_default_key_warns(spark):
    with pytest.raises(ValueError):
        pseudonymise(documents(spark, []), b"")
    with pytest.warns(UserWarning, match=PSEUDONYM_KEY_CONFIG):
        get_pseudonym_key(spark)


def test_query_replaces_all_pii_in_sample_data(spark, keyed, sample_dir, sample_texts):
    pii_pattern = (
        r"[\w.]+@[a-z0-9.]+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b(?:\d+\.){3}\d+|\b\d{16}\b"
    )
    rows = collect_sorted(queries.pii_pseudonyms(spark, sample_dir), "doc_id")
    assert sum(row["n_replaced"] for row in rows) > 0
    for row, text in zip(rows, (text or "" for text in sample_texts), strict=True):
        values = [
            value
            for value in re.findall(pii_pattern, text)
            if not value.isdigit() or passes_luhn(value)
        ]
        assert row["n_replaced"] == len(values)
        assert not any(value in row["text"] for value in values)
        assert re.sub(pii_pattern, "", row["text"]) == re.sub(pii_pattern, "", text)
