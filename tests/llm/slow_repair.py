"""Naive Python reference implementation of conversation repair, used to verify the block-table implementation."""

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise
from operator import add

_WHITE_SPACE = " \t\n\v\f\r"
_WELL_FORMED = re.compile("(s?(ua)+)?")
_VALID_PREFIX = re.compile("s?(ua)*u?")


def detect_turn_faults(turns: list[tuple[str, str]]) -> Iterator[str | None]:
    seen = set()
    for role, text in turns:
        if not text.strip(_WHITE_SPACE):
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if text.rstrip(_WHITE_SPACE)[-1] in ".!?" else "truncated"
        seen.add((role, text))


def _role_initials(turns: tuple) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def _expand_with_insertions(scripts: list[tuple]) -> list[tuple]:
    insertions = [
        (),
        ("user",),
        ("assistant",),
        ("user", "assistant"),
        ("assistant", "user"),
    ]
    return [
        (
            cost + 2 * len(roles),
            edits + "I" * len(roles),
            (*turns, *((role, "") for role in roles)),
        )
        for cost, edits, turns in scripts
        for roles in insertions
    ]


def find_min_cost_repair(
    turns: list[tuple[str, str]], try_all: bool = False
) -> tuple[int, str, tuple]:
    """Return the cost, edits and repaired turns. Unless ``try_all``, prune to the best edit script per last role."""
    scripts = [(0, "", ())]
    for (role, text), fault in zip(turns, detect_turn_faults(turns), strict=True):
        choices = [(3, "D", ())]
        if fault in (None, "truncated"):
            role_edits = [(0, "K", role), (2, "R", "user"), (2, "R", "assistant")]
            choices += [
                (cost + bool(fault), edit, ((new_role, text),))
                for cost, edit, new_role in role_edits
            ]
        candidates = [
            tuple(map(add, script, choice))
            for script in _expand_with_insertions(scripts)
            for choice in choices
        ]
        scripts = [
            script
            for script in candidates
            if _VALID_PREFIX.fullmatch(_role_initials(script[2]))
        ]
        if not try_all:
            scripts = list(
                {
                    _role_initials(script[2][-1:]): script
                    for script in sorted(scripts, reverse=True)
                }.values()
            )
    return min(
        script
        for script in _expand_with_insertions(scripts)
        if _WELL_FORMED.fullmatch(_role_initials(script[2]))
    )


def build_conversation_report(rows: list[dict]) -> dict:
    """Build the fault and repair report for a single conversation."""
    sorted_rows = sorted(
        (
            row["turn"] is not None,
            row["turn"] or 0,
            row["role"] or "",
            row["text"] or "",
        )
        for row in rows
    )
    turns = [row[2:] for row in sorted_rows]
    turn_numbers = {row["turn"] for row in rows} - {None}
    cost, edits, repaired = find_min_cost_repair(turns)
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            fault: list(detect_turn_faults(turns)).count(fault)
            for fault in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            pair not in map(tuple, ("su", "ua", "au"))
            for pair in pairwise(_role_initials(turns))
        ),
        "cost": cost,
        "audit": edits,
        "repaired_sha256": hashlib.sha256(
            "\n".join(map(":".join, repaired)).encode()
        ).hexdigest(),
    }
