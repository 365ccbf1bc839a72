"""Naive Python reference implementations used to verify the corpus operators."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import xxhash

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None, lower: bool = False) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
        )
    )


def windows(items: Sequence, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def mark_repeated_windows(sequences: list[Sequence], width: int) -> list[list[bool]]:
    """Flag each item covered by a sliding window that occurs more than once across all sequences."""
    counts = Counter(window for items in sequences for window in windows(items, width))
    result = []
    for items in sequences:
        covered_end, flags = 0, []
        for start in range(len(items)):
            if start + width <= len(items) and counts[items[start : start + width]] > 1:
                covered_end = start + width
            flags.append(start < covered_end)
        result.append(flags)
    return result


def spans(flags: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    )
    return [(run[0], run[-1] + 1) for run in runs]


def rule_counts(text: str | None) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    repeated_count = sum(mark_repeated_windows([tokens], 3)[0])
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(count - 1 for count in Counter(lines).values()),
        "n_repeat_words": repeated_count,
        "base_failed": len(tokens) < 50 or 100 * repeated_count > 50 * len(tokens),
    }


def simhash(text: str | None) -> int:
    tokens = words(text, lower=True)
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in windows(tokens, 3) or [tokens]
    ]
    return (
        int(
            "".join(
                "01"[2 * bits.count("1") > len(hashes)]
                for bits in zip(*hashes, strict=True)
            ),
            2,
        )
        if tokens
        else 0
    )


def hamming_groups(fingerprints: set[int], radius: int) -> list[set[int]]:
    unvisited, groups = set(fingerprints), []
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                candidate
                for candidate in unvisited
                if (member ^ candidate).bit_count() <= radius
            }
            unvisited -= neighbors
            group += neighbors
        groups.append(set(group))
    return groups


def unigram_scores(
    texts: list[str | None], training_texts: list[str | None]
) -> list[dict]:
    def tokenize(text: str | None) -> tuple:
        return (*words(text, lower=True), None)

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()
    return [
        {
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in counts for token in tokenize(text)),
            "train_tokens": total,
            "base_score": math.fsum(
                math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokenize(text)
            ),
        }
        for text in texts
    ]


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    matches = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda span: span[1])


def best_similarities(
    texts: list[str | None], items: list[str], width: int = 5
) -> list[list[float]]:
    """Return each item's maximum weighted Jaccard similarity over same-sized windows of each text."""

    def get_shingles(text: str | None) -> list[tuple]:
        tokens = tuple(re.findall(r"[^\W_]+", (text or "").lower()))
        return windows(tokens, width) or [tokens]

    doc_freq = Counter(
        shingle for item in set(items) for shingle in set(get_shingles(item))
    )

    def sum_weights(bag: Counter) -> int:
        idf_weights = (
            math.log1p(len(set(items)) / max(doc_freq[shingle], 1))
            / math.log1p(len(set(items)))
            for shingle in bag.elements()
        )
        return sum(math.ceil(round(64 * weight, 6)) for weight in idf_weights)

    def get_max_similarity(text_shingles: list[tuple], item_bag: Counter) -> float:
        window_bags = map(
            Counter, windows(text_shingles, item_bag.total()) or [text_shingles]
        )
        return max(
            (
                sum_weights(bag & item_bag) / sum_weights(bag | item_bag)
                if bag & item_bag
                else 0.0
            )
            for bag in window_bags
        )

    return [
        [
            get_max_similarity(get_shingles(text), Counter(get_shingles(item)))
            for item in items
        ]
        for text in texts
    ]
