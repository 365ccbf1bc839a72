"""Byte-pair encoding (BPE) using a pair occurrence index, and the corresponding decoder.

Each task stores the distinct pieces (pre-tokens) of its texts in a single linked list of symbols. An index maps the
rank of each mergeable pair to all its positions. Merges are applied in ascending rank order, at all positions at
once, and only pairs adjacent to a merge are added to the index. The cost therefore scales with the number of merges
performed, regardless of piece length.
"""

import heapq
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit
from pyspark.sql.types import BinaryType
from tokenizers import Regex, normalizers, pre_tokenizers

from furlong.llm.batches import (
    as_objects,
    lengths_to_offsets,
    map_chunks,
    flatten_bytes,
    concat_ranges,
    split_words,
)
from furlong.llm.frames import text_bytes, with_struct_fields

# Bytes of text per pair index. Larger chunks deduplicate more pieces but use more memory.
_INDEX_BYTES = 6 << 20

# Words of printable Latin characters, whose case, class and composition are the same in every Unicode version.
_NORMALISED_WORD_PATTERN = re.compile("[!-~¡-ɏ]+")

_NORMALISER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode table: visible Latin-1 characters map to themselves, the rest to U+0100 onwards."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + remapped_bytes.index(byte)) if byte in remapped_bytes else chr(byte)
        for byte in range(256)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary that uses an end-of-word suffix, lowercases text and drops whitespace."""

    # Token strings and the raw bytes they represent, both indexed by token id.
    tokens: pa.Array
    token_bytes: pa.Array
    special: dict[str, int]
    piece_pattern: str
    # Token id of each byte within a piece (row 0) and at the end of a piece (row 1).
    byte_symbols: np.ndarray
    # One row per merge rank: left id, right id and merged id.
    merges: np.ndarray

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file from ``directory`` (default: the ``TOKENIZER_DIR`` environment variable).

        The file is read once on the driver, and the lookup tables are serialised with the tasks.
        """
        config = json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )
        model = config["model"]
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        if not (
            model["type"] == "BPE"
            and model.get("end_of_word_suffix")
            and (config["normalizer"] or {}).get("normalizers") == _NORMALISER
            and [step["type"] for step in steps] == ["Split", "ByteLevel"]
            and config["decoder"] is None
        ):
            raise ValueError(
                f"{filename} is not a lower-casing byte-level BPE tokenizer with word ends"
            )
        ids = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        ).reshape(-1, 3)
        merge_rank_by_id = np.full(len(ids), -1)
        merge_rank_by_id[merges[:, 2]] = np.arange(len(merges))
        if (
            merge_rank_by_id[merges[:, :2]].max(axis=1) >= np.arange(len(merges))
        ).any():
            raise ValueError(
                f"{filename} has a merge that comes before the merge of one of its parts"
            )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (ids | special_tokens).items()
        }
        tokens = [id_to_token[token_id] for token_id in range(len(id_to_token))]
        eow_suffix = model["end_of_word_suffix"]
        unicode_to_byte = {
            ord(char): byte for byte, char in enumerate(_build_byte_alphabet())
        }
        return cls(
            tokens=pa.array(tokens),
            token_bytes=pa.array(
                [
                    token.replace(eow_suffix, " ")
                    .translate(unicode_to_byte)
                    .encode("latin-1")
                    for token in tokens
                ]
            ),
            special=special_tokens,
            piece_pattern=steps[0]["pattern"]["Regex"],
            byte_symbols=np.array(
                [
                    [ids[byte + suffix] for byte in _build_byte_alphabet()]
                    for suffix in ("", eow_suffix)
                ],
                dtype=np.int32,
            ),
            merges=merges,
        )


class _PairIndex:
    """A doubly linked list of symbols, with pair positions indexed by merge rank. Stale positions are skipped."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
    ):
        self.merges = vocabulary.merges
        # Both ends of every piece link to one sentinel slot. It and deleted slots hold a symbol that never merges.
        self.gone = len(vocabulary.tokens)
        sentinel = len(symbols)
        self.symbols = np.append(symbols, np.int32(self.gone))
        self.following = np.arange(1, sentinel + 2, dtype=np.int32)
        self.previous = self.following - 2
        self.following[offsets - 1] = self.previous[offsets] = sentinel
        keys = self._key(self.merges[:, 0], self.merges[:, 1])
        self.ranks = np.argsort(keys)
        self.keys = np.append(keys[self.ranks], np.iinfo(np.int64).max)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self._add(np.flatnonzero(self.following != sentinel).astype(np.int32))

    def merge_all(self) -> np.ndarray:
        """Apply all matching merges in rank order and return a mask of the slots that still hold a symbol."""
        while self.active:
            rank = heapq.heappop(self.active)
            left, right, merged_id = self.merges[rank].tolist()
            positions = np.concatenate(self.positions.pop(rank))
            positions = positions[
                (self.symbols[positions] == left)
                & (self.symbols[self.following[positions]] == right)
            ]
            if len(positions):
                self._merge(
                    self._leftmost(positions) if left == right else positions, merged_id
                )
        return self.symbols[:-1] != self.gone

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.gone + 1) + right

    def _leftmost(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs, left to right, within each run of a repeated symbol."""
        positions = np.unique(positions)
        index = np.arange(len(positions))
        is_run_start = np.concatenate(
            [[True], self.following[positions[:-1]] != positions[1:]]
        )
        return positions[(index - np.maximum.accumulate(index * is_run_start)) % 2 == 0]

    def _merge(self, positions: np.ndarray, merged_id: int) -> None:
        right_positions = self.following[positions]
        next_positions = self.following[right_positions]
        self.symbols[positions], self.symbols[right_positions] = merged_id, self.gone
        self.following[positions], self.previous[next_positions] = (
            next_positions,
            positions,
        )
        self._add(np.concatenate([self.previous[positions], positions]))

    def _add(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at the given positions."""
        keys = self._key(
            self.symbols[positions], self.symbols[self.following[positions]]
        )
        order = np.argsort(keys)
        positions, keys = positions[order], keys[order]
        offsets = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
        unique_keys = keys[offsets[:-1]]
        slots = np.searchsorted(self.keys, unique_keys)
        hits = np.flatnonzero(self.keys[slots] == unique_keys)
        matches = zip(
            self.ranks[slots[hits]].tolist(),
            offsets[hits].tolist(),
            offsets[hits + 1].tolist(),
            strict=True,
        )
        for rank, start, end in matches:
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(positions[start:end])


def _pre_tokenise(words: np.ndarray, vocabulary: Vocabulary) -> pa.ListArray:
    """Normalise each word and split it into pieces. Merges never cross piece boundaries."""
    find_pieces = regex.compile(vocabulary.piece_pattern).findall
    # Words outside the Latin fast path need the Unicode tables the vocabulary was built with; Python's differ.
    normaliser = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    splitter = pre_tokenizers.Split(
        Regex(vocabulary.piece_pattern), "removed", invert=True
    )

    def split_word(word: str) -> list[str]:
        if word in vocabulary.special:
            return [word]
        if _NORMALISED_WORD_PATTERN.fullmatch(word):
            return find_pieces(word.lower())
        return [
            piece
            for piece, _ in splitter.pre_tokenize_str(normaliser.normalize_str(word))
        ]

    return pa.array(
        [split_word(word.decode(errors="replace")) for word in words],
        pa.list_(pa.string()),
    )


def _gather_token_ids(
    indices: np.ndarray, group_offsets: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Concatenate the id segments selected by ``indices``. Return the ids and each group's offsets into them."""
    lengths = np.diff(offsets)[indices]
    return (
        ids[concat_ranges(offsets[indices], lengths)],
        lengths_to_offsets(lengths)[group_offsets],
    )


def _encode_pieces(
    pieces: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    special_indices = pc.index_in(pieces, pa.array(vocabulary.special, pa.string()))
    # Replace each special token with a one-byte placeholder so it occupies one slot and is never merged.
    data, offsets = flatten_bytes(pc.if_else(special_indices.is_valid(), " ", pieces))
    byte_values = np.frombuffer(data, np.uint8)
    symbols = vocabulary.byte_symbols[0][byte_values]
    symbols[offsets[1:] - 1] = vocabulary.byte_symbols[1][byte_values[offsets[1:] - 1]]
    special_ids = pa.array(vocabulary.special.values(), pa.int32()).take(
        special_indices.drop_null()
    )
    symbols[offsets[:-1][special_indices.is_valid().to_numpy(zero_copy_only=False)]] = (
        special_ids
    )
    pair_index = _PairIndex(symbols, offsets, vocabulary)
    has_symbol = pair_index.merge_all()
    return pair_index.symbols[:-1][has_symbol], lengths_to_offsets(has_symbol)[offsets]


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return each text's token ids. Each distinct word is split once, and each distinct piece is encoded once."""
    for token in vocabulary.special:
        texts = pc.replace_substring(texts, token, f" {token} ")
    words, text_offsets = split_words(texts)
    words = words.dictionary_encode()
    pieces_by_word = _pre_tokenise(as_objects(words.dictionary), vocabulary)
    pieces = pieces_by_word.flatten().dictionary_encode()
    encoded = _encode_pieces(pieces.dictionary, vocabulary)
    encoded = _gather_token_ids(
        pieces.indices.to_numpy(), pieces_by_word.offsets.to_numpy(), *encoded
    )
    ids, offsets = _gather_token_ids(words.indices.to_numpy(), text_offsets, *encoded)
    return pa.ListArray.from_arrays(offsets, ids)


def decode_ids(
    ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary, as_text: bool = False
) -> pa.Array:
    in_vocabulary = (ids >= 0) & (ids < len(vocabulary.tokens))
    id_to_token = vocabulary.token_bytes if as_text else vocabulary.tokens
    tokens = pa.ListArray.from_arrays(
        lengths_to_offsets(in_vocabulary)[offsets], id_to_token.take(ids[in_vocabulary])
    )
    if as_text:
        return pa.array(
            [
                text.decode(errors="replace").rstrip(" ")
                for text in as_objects(pc.binary_join(tokens, b""))
            ]
        )
    return pc.binary_join(tokens, " ")


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, without shuffling, truncating, padding or inserting special tokens.

    ``token_ids`` is an array or, with ``packed``, binary little-endian 32-bit integers that training data loaders
    can memory-map. With ``decoded``, the same pass also adds the output of ``decode``. A special token that appears
    literally in a text is encoded as that token. Null or blank text produces no tokens.
    """

    def tokenize(texts: pa.Array) -> Iterator:
        id_lists = encode_texts(texts, vocabulary)
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        yield (
            [
                doc_tokens.tobytes()
                for doc_tokens in np.split(ids.astype("<u4"), offsets[1:-1])
            ]
            if packed
            else id_lists
        )
        yield np.diff(offsets)
        if decoded:
            yield decode_ids(ids, offsets, vocabulary)

    schema_ddl = (
        f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
        + ", decoded string" * decoded
    )
    return with_struct_fields(
        documents, map_chunks(tokenize, schema_ddl, text_bytes(), limit=_INDEX_BYTES)
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, as_text: bool = False
) -> DataFrame:
    """Decode array or packed ``token_ids`` into ``decoded``: space-separated tokens with end-of-word suffixes.

    With ``as_text``, the column holds the normalised text instead, with one space between pieces. Null and
    out-of-vocabulary ids are skipped, and a null ``token_ids`` decodes to an empty string.
    """

    def decode_packed(packed: pa.Array) -> list[pa.Array]:
        data, offsets = flatten_bytes(packed)
        return [
            decode_ids(np.frombuffer(data, "<u4"), offsets // 4, vocabulary, as_text)
        ]

    def decode_lists(id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        return [
            decode_ids(
                ids,
                lengths_to_offsets(id_lists.value_lengths().to_numpy()),
                vocabulary,
                as_text,
            )
        ]

    if encoded.select("token_ids").schema[0].dataType == BinaryType():
        decoded = map_chunks(
            decode_packed, "decoded string", coalesce("token_ids", lit(b""))
        )
    else:
        decoded = map_chunks(
            decode_lists, "decoded string", coalesce("token_ids", array())
        )
    return with_struct_fields(encoded, decoded)
