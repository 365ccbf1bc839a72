"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import os
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from furlong.llm import bpe, queries
from furlong.llm.inputs import load_word_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's we'LL 'tis ''s don't 1234 ½x² a_b...!!!",
    "<|endoftext|>a<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|≯ <|endoftext",
    *(
        "a" * size + " " + "!" * size + " " + "ha" * size
        for size in (1, 2, 3, 7, 8, 33, 5001)
    ),
    generate_prose(1, 3000).replace(" ", ""),
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_word_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )


def encode_with_library(library: Tokenizer, texts: list[str | None]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text("aehn's!1 ́Σ"), min_size=1, max_size=20))
def test_encode_matches_library_for_arbitrary_text(vocabulary, library, texts):
    assert bpe.encode_texts(
        pa.array(texts), vocabulary
    ).to_pylist() == encode_with_library(library, texts)


def test_encode_matches_library_across_unicode_planes(vocabulary, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 29),
        *range(0xE000, sys.maxunicode, 101),
    ]
    texts = [
        f"A{chr(code_point)}b {chr(code_point)}{chr(code_point)}!"
        for code_point in code_points
    ]
    assert bpe.encode_texts(
        pa.array(texts), vocabulary
    ).to_pylist() == encode_with_library(library, texts)


@pytest.mark.parametrize("packed", [False, True])
def test_dataframe_round_trip_matches_library(spark, vocabulary, library, packed):
    rows = collect_sorted(
        bpe.decode(bpe.encode(documents(spark, TEXTS), vocabulary, packed), vocabulary)
    )
    for row, ids in zip(rows, encode_with_library(library, TEXTS), strict=True):
        assert row["token_ids"] == (
            struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        )
        assert (row["n_tokens"], row["decoded"]) == (
            len(ids),
            library.decode(ids, skip_special_tokens=False),
        )


def test_decode_as_text_returns_normalized_text(spark, vocabulary):
    encoded = bpe.encode(
        documents(spark, ["Don't\tSTOP,  cafe\u0301 漢字🙂 42</w>", None]),
        vocabulary,
        packed=True,
    )
    texts = [
        row["decoded"]
        for row in collect_sorted(bpe.decode(encoded, vocabulary, as_text=True))
    ]
    assert texts == ["don 't stop , café 漢字 🙂 4 2 </ w >", ""]


def test_decode_skips_null_and_unknown_ids(spark, vocabulary, library):
    encoded = spark.sql(
        "SELECT * FROM VALUES (0, array(320, NULL, -1, 99999, 49407)), (1, NULL) AS t(place, token_ids)"
    )
    expected = [library.decode([320, 99999, 49407], skip_special_tokens=False), ""]
    assert [
        row["decoded"] for row in collect_sorted(bpe.decode(encoded, vocabulary))
    ] == expected


def test_load_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary.load("byte_bpe_50k.json")


def test_round_trip_query_matches_library_on_sample_data(
    spark, library, sample_dir, sample_texts
):
    rows = collect_sorted(queries.bpe_round_trip(spark, sample_dir), "doc_id")
    for row, ids in zip(rows, encode_with_library(library, sample_texts), strict=True):
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), decoded)
        ]
        assert [row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]] == [
            len(ids),
            *digests,
        ]
