"""Tests for conversation repair against an exhaustive edit search. All turns, valid or corrupted, are synthetic."""

from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import lit

from furlong.llm.conversation_repair import repair_conversations, build_repair_report
from furlong.llm.repair_tables import DOOMED, END, START, TRUNCATED, BlockTables
from tests.llm import slow_repair
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, group_rows

BLOCKS = BlockTables()
ROLES = ["tool", "system", "user", "assistant"]


def table(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def trace_repair(symbols) -> tuple[int, str]:
    *transitions, last_transition = BLOCKS.trace(symbols, END, START)
    transitions.append(last_transition.completed())
    return sum(transition.cost for transition in transitions), "".join(
        transition.edits for transition in transitions
    )


def symbols_to_turns(symbols) -> list[tuple[str, str]]:
    texts = [
        "" if symbol == DOOMED else f"{index}{'.' * (symbol < TRUNCATED)}"
        for index, symbol in enumerate(symbols)
    ]
    return [
        (ROLES[symbol % TRUNCATED], text)
        for symbol, text in zip(symbols, texts, strict=True)
    ]


def test_all_short_conversations_get_minimum_cost_edit_script():
    for symbols in (
        symbols
        for length in (1, 2, 3)
        for symbols in product(range(DOOMED + 1), repeat=length)
    ):
        assert (
            trace_repair(symbols)
            == slow_repair.find_min_cost_repair(
                symbols_to_turns(symbols), try_all=True
            )[:2]
        )


def test_tie_breaking_is_consistent_across_block_boundaries():
    rng = Random(1)
    for _ in range(400):
        symbols = rng.choices(
            rng.sample(range(DOOMED + 1), rng.randint(1, 9)), k=rng.randint(4, 30)
        )
        assert (
            trace_repair(symbols)
            == slow_repair.find_min_cost_repair(symbols_to_turns(symbols))[:2]
        )


def test_repair_matches_worked_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello! \n"),
        (1, 2, "user", "What is"),
        (1, 2, "user", "What is"),
        (1, 5, "user", "A unit of length."),
        (1, 6, "user", "Thanks."),
    ]
    repaired = collect_sorted(repair_conversations(table(spark, rows)), "position")
    assert [
        (row["fault"], row["illegal"], row["edits"], row["cost"]) for row in repaired
    ] == [
        (None, False, "K", 0),
        (None, True, "IK", 2),
        # Keeping this row and inserting an assistant turn would cost the same, but the tie-break prefers D over K.
        ("truncated", False, "D", 3),
        ("duplicate", True, "D", 3),
        (None, True, "K", 0),
        (None, True, "R", 2),
    ]
    assert repaired[1]["repaired"] == [
        {"role": "user", "text": ""},
        {"role": "assistant", "text": "Hello! \n"},
    ]
    assert repaired[3]["repaired"] == []
    assert repaired[5]["repaired"] == [{"role": "assistant", "text": "Thanks."}]


@pytest.mark.parametrize("segment_rows", [7, 4096])
def test_edge_case_rows_and_skewed_conversation_match_brute_force(
    spark, many_slices, segment_rows
):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 50_000),
        "Yes.\t\r\n",
        "No?\xa0",
        *(f"{generate_prose(seed, 2)}!" for seed in range(150)),
    ]
    rows = [
        {
            "conv_id": rng.choice(
                [7, rng.choice([None, *range(60)]), rng.randrange(60)]
            ),
            "turn": rng.choice([None, -3, *[rng.randrange(80)] * 4]),
            "role": rng.choice([None, "", "User", "agent", *ROLES, *ROLES[2:] * 4]),
            "text": rng.choice(rng.choice([texts, texts, texts[:12]])),
        }
        for _ in range(900)
    ]
    rows += rows[:40]
    conversations = group_rows(rows, "conv_id") | {(99,): []}
    expected = [
        {"conv_id": conv_id, **slow_repair.build_conversation_report(turns)}
        for (conv_id,), turns in conversations.items()
    ]
    known_ids_df = spark.createDataFrame([(7,), (None,), (99,), (99,)], "conv_id long")
    assert_same_rows(
        build_repair_report(
            repair_conversations(table(spark, rows), segment_rows), known_ids_df
        ),
        expected,
    )


def test_preserves_extra_columns_and_extreme_turn_numbers_do_not_overflow(spark):
    turns_df = with_conflicting_columns(
        table(spark, [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hi.")])
    )
    repaired_df = repair_conversations(turns_df.withColumn("COST", lit("mine")))
    assert repaired_df.columns == [
        *turns_df.columns,
        "position",
        "fault",
        "illegal",
        "edits",
        "cost",
        "repaired",
    ]
    assert {
        row[name]
        for row in collect_sorted(repaired_df, "position")
        for name in CONFLICTING_COLUMN_NAMES
    } == {"mine"}
    assert tuple(build_repair_report(repaired_df).first())[:-1] == (
        1,
        None,
        0,
        0,
        0,
        0,
        0,
        "KK",
    )


def test_empty_input_returns_empty_report(spark):
    assert build_repair_report(repair_conversations(table(spark, []))).collect() == []
