"""Four-Russians tables for the minimum-cost edits that make a conversation's role initials match ``(s?(ua)+)?``.

A *cost vector* holds the minimum cost of the remaining rows for each state of the pattern's automaton. Only the
differences between its entries affect a decision, and they are bounded, so there are few *normalised* vectors.

The *table* of a range of rows has one entry for each possible cost vector after the range. The entry gives the
exit state of the optimal edits for each entry state, followed by the id of the cost vector before the range. Tables
of adjacent ranges compose, so the same lookup works for a row, a block of rows and a segment of blocks.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple, Self

import numpy as np

# A row's symbol is its role initial's index here, plus ``TRUNCATED`` if truncated, or ``DOOMED`` if it must be deleted.
ROLE_INITIALS = "?sua"
TRUNCATED, DOOMED, _PADDING = 4, 8, 9
_NUM_SYMBOLS = 10

_BLOCK_ROWS = 4

# Costs of keeping a row, replacing its role, deleting it and inserting one, and the penalty for retaining a truncated row.
_EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
_TRUNCATION_COST = 1

# Automaton states, their transitions by role initial, and the initial that an inserted or replaced role gets in each.
START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_TRANSITIONS = (
    {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    {"u": _AFTER_USER},
    {"a": _AFTER_ASSISTANT},
    {"u": _AFTER_USER},
)
_EXPECTED_ROLES = "uuau"

# Id of the cost vector after a conversation's last row.
END = 0


class Transition(NamedTuple):
    """A sequence of edits with its cost, the role initials of the resulting turns, and its final state."""

    state: int
    cost: int = 0
    edits: str = ""
    initials: str = ""

    def then(self, edit: str, initial: str = "", penalty: int = 0) -> Self:
        state = _TRANSITIONS[self.state][initial] if initial else self.state
        return Transition(
            state,
            self.cost + _EDIT_COSTS[edit] + penalty,
            self.edits + edit,
            self.initials + initial,
        )

    def inserting(self) -> Self:
        return self.then("I", _EXPECTED_ROLES[self.state])

    def completed(self) -> Self:
        """Append the insertions needed to reach an accepting state."""
        return (
            self
            if self.state in (START, _AFTER_ASSISTANT)
            else self.inserting().completed()
        )


def _moves(state: int, symbol: int) -> Iterator[Transition]:
    """Yield every transition that consumes one row, with up to two insertions before it.

    A third insertion would only return to the state reached after the first.
    """
    if symbol == _PADDING:
        yield Transition(state)
        return
    initial = ROLE_INITIALS[symbol % TRUNCATED]
    penalty = _TRUNCATION_COST * (symbol >= TRUNCATED)
    for prefix in (
        Transition(state),
        Transition(state).inserting(),
        Transition(state).inserting().inserting(),
    ):
        yield prefix.then("D")
        if symbol != DOOMED:
            yield prefix.then("R", _EXPECTED_ROLES[prefix.state], penalty)
            if initial in _TRANSITIONS[prefix.state]:
                yield prefix.then("K", initial, penalty)


def _best_transition(
    state: int, symbol: int, suffix_costs: Sequence[int]
) -> Transition:
    """Return the transition with the lowest total cost, breaking ties lexicographically by edit string.

    No candidate's edits are a prefix of another's, so the local tie-break also gives the smallest edit string overall.
    """
    return min(
        _moves(state, symbol), key=lambda t: (t.cost + suffix_costs[t.state], t.edits)
    )


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compose the tables of two consecutive row ranges. Leading axes are broadcast."""
    first_entries = np.take_along_axis(first, second[..., -1:], axis=-2)
    return np.concatenate(
        [
            np.take_along_axis(second, first_entries[..., :-1], axis=-1),
            first_entries[..., -1:],
        ],
        axis=-1,
    )


def iter_segment_boundaries(
    tables: Sequence[np.ndarray], vector_id: int, state: int
) -> Iterator[tuple[int, int]]:
    """Yield each segment's suffix cost vector id and entry state, given the final ``vector_id`` and initial ``state``."""
    suffix_vector_ids = []
    for table in reversed(tables):
        suffix_vector_ids.append(vector_id)
        vector_id = table.item(vector_id, -1)
    for table, suffix_vector_id in zip(
        tables, reversed(suffix_vector_ids), strict=True
    ):
        yield suffix_vector_id, state
        state = table.item(suffix_vector_id, state)


def unpack_tables(packed: bytes, n_tables: int) -> list[np.ndarray]:
    """Deserialise ``n_tables`` tables from their concatenated bytes."""
    return list(np.frombuffer(packed, np.uint8).reshape(n_tables, -1, len(_STATES) + 1))


class BlockTables:
    """Precomputed lookup tables for every symbol and every block of four symbols."""

    def __init__(self):
        cost_vectors = [tuple(Transition(state).completed().cost for state in _STATES)]
        self._moves: list[list[list[Transition]]] = [[] for _ in range(_NUM_SYMBOLS)]
        entries: list[list[list[int]]] = [[] for _ in range(_NUM_SYMBOLS)]
        # The list is a worklist: it grows during iteration until no symbol produces a new cost vector.
        for suffix_costs in cost_vectors:
            for symbol in range(_NUM_SYMBOLS):
                transitions = [
                    _best_transition(state, symbol, suffix_costs) for state in _STATES
                ]
                costs = [t.cost + suffix_costs[t.state] for t in transitions]
                normalised_costs = tuple(cost - min(costs) for cost in costs)
                if normalised_costs not in cost_vectors:
                    cost_vectors.append(normalised_costs)
                self._moves[symbol].append(transitions)
                entries[symbol].append(
                    [
                        *(t.state for t in transitions),
                        cost_vectors.index(normalised_costs),
                    ]
                )
        self._of_symbol = self._of_block = np.array(entries, dtype=np.uint8)
        for n_axes in range(1, _BLOCK_ROWS):
            last_row = np.expand_dims(self._of_symbol, tuple(range(n_axes)))
            self._of_block = combined(np.expand_dims(self._of_block, n_axes), last_row)

    @staticmethod
    def _blocks(symbols: Sequence[int]) -> list[tuple[int, ...]]:
        return list(
            batched(
                [*symbols, *[_PADDING] * (-len(symbols) % _BLOCK_ROWS)], _BLOCK_ROWS
            )
        )

    def table(self, symbols: Sequence[int]) -> np.ndarray:
        """Build the table for one or more rows, using one lookup per block."""
        return reduce(
            combined, (self._of_block[block] for block in self._blocks(symbols))
        )

    def trace(
        self, symbols: Sequence[int], vector_id: int, state: int
    ) -> list[Transition]:
        """Return the optimal transition for each row, given the final ``vector_id`` and the initial ``state``.

        Lookups give the cost vector and state at each block boundary. Each block is then expanded backward from its
        end, so that tie-breaking accounts for the cost of all subsequent rows.
        """
        blocks, transitions = self._blocks(symbols), []
        for block, boundary in zip(
            blocks,
            iter_segment_boundaries(
                [self._of_block[block] for block in blocks], vector_id, state
            ),
        ):
            row_boundaries = iter_segment_boundaries(
                [self._of_symbol[symbol] for symbol in block], *boundary
            )
            transitions += [
                self._moves[symbol][suffix_vector_id][entry_state]
                for symbol, (suffix_vector_id, entry_state) in zip(
                    block, row_boundaries
                )
            ]
        return transitions[: len(symbols)]
