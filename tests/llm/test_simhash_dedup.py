"""Check SimHash fingerprints, pivot-table pair search and duplicate groups against brute-force references."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from furlong.llm import queries
from furlong.llm.simhash_dedup import (
    find_similar_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import slow
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose


def min_group_ids(texts: list, ids: list, radius: int = 2) -> list[int | None]:
    fingerprints = [slow.simhash(text) for text in texts]
    min_id_by_fingerprint = {}
    for group in slow.hamming_groups(set(fingerprints), radius):
        member_ids = [
            doc_id
            for doc_id, fp in zip(ids, fingerprints)
            if fp in group and doc_id is not None
        ]
        min_id_by_fingerprint |= dict.fromkeys(group, min(member_ids, default=None))
    return [min_id_by_fingerprint[fp] for fp in fingerprints]


@pytest.mark.parametrize(("radius", "cell_size"), [(2, 48), (2, 2), (3, 5), (0, 1)])
def test_finds_each_similar_pair_once_regardless_of_cell_size(spark, radius, cell_size):
    rng, values = random.Random(radius), set()
    for _ in range(12):
        centre, noise_bits = rng.getrandbits(64), rng.sample(
            range(64), rng.choice([7, 12, 64])
        )
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(noise_bits, rng.randrange(4)))
            for _ in range(50)
        }
    signed = sorted(value - (value >> 63 << 64) for value in values)
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    df = spark.createDataFrame(pa.table({"fingerprint": signed * 2}))
    assert (
        sorted(map(tuple, find_similar_pairs(df, radius, cell_size).collect()))
        == expected
    )


def test_grouping_is_transitive_and_handles_null_and_duplicate_ids(spark):
    words = generate_prose(1, 1500).split()
    chain = [" ".join(words[start : start + 1000]) for start in range(0, 120, 2)]
    texts = [
        *chain,
        *EDGE_CASE_TEXTS,
        "ONE",
        "no id at all",
        generate_prose(2, 50),
        generate_prose(3, 50),
    ]
    ids = [*range(100, 100 - len(chain) - len(EDGE_CASE_TEXTS), -1), None, None, 5, 5]
    rows = collect_sorted(group_near_duplicates(documents(spark, texts, ids)))
    assert [row["fingerprint"] % 2**64 for row in rows] == [
        slow.simhash(text) for text in texts
    ]
    assert [row["component_id"] for row in rows] == min_group_ids(texts, ids)
    pairs = combinations(rows[: len(chain)], 2)
    within_group_xors = [
        (a["fingerprint"] ^ b["fingerprint"]) % 2**64
        for a, b in pairs
        if a["component_id"] == b["component_id"]
    ]
    assert max(map(int.bit_count, within_group_xors)) > 2


def test_keeps_exactly_one_row_per_group(spark):
    first, second, third = (generate_prose(seed, 200) for seed in range(3))
    texts = [
        first,
        first.replace(" ", "\n"),
        first,
        second,
        second,
        third,
        third,
        None,
        "",
    ]
    rows = collect_sorted(
        drop_near_duplicates(
            documents(spark, texts, [9, 4, None, 4, 4, None, None, 2, 1])
        )
    )
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (4, texts[1]),
        (4, second),
        (None, third),
        (1, ""),
    ]


def test_simhash_dedup_query_matches_reference(
    spark, sample_dir, sample_documents, sample_texts
):
    rows = collect_sorted(queries.simhash_near_dedup(spark, sample_dir), "doc_id")
    assert [row["fingerprint"] for row in rows] == [
        f"{slow.simhash(text):016x}" for text in sample_texts
    ]
    assert [row["component_id"] for row in rows] == min_group_ids(
        sample_texts, [row["doc_id"] for row in sample_documents]
    )
