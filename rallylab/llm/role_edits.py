"""Find the minimum-cost edits that make a conversation match ``(system? (user assistant)+)?``, using run-length DP.

Each row is encoded as a two-letter *symbol*: its role initial (``s``, ``u``, ``a`` or ``x`` for any other) and its
fault code (``b``, ``d``, ``t`` or ``-``). A symbol maps to a transition cost matrix over the pattern's four states,
and a run of equal symbols to a min-plus power of that matrix. A run therefore takes one step per set bit of its length.
"""

import re
from dataclasses import dataclass
from functools import cache, lru_cache, reduce
from itertools import accumulate
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Indexed by state: the expected role, the state it leads to, and the insertions needed to end the conversation.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_FINAL_EDITS = ("", "II", "I", "")

_INFINITE_COST = 1 << 61
_RUN_PATTERN = re.compile(r"(..)\1*")
_SEGMENT_CACHE_SIZE = 1 << 14

Vector = tuple[int, ...]
Matrix = tuple[Vector, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping a row is free, and ``truncated`` is a penalty per retained truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost at least 1, and a truncated row at least 0."
            )


class Path(NamedTuple):
    """An edit sequence, encoded by the initials of Delete, Insert, Keep and Rerole, with its cost and end state."""

    audit: str
    cost: int
    state: int

    def then(self, other: "Path") -> "Path":
        return Path(self.audit + other.audit, self.cost + other.cost, other.state)


def step_back(ahead: Vector, matrix: Matrix) -> Vector:
    """Propagate the per-state cost-to-go ``ahead`` backward through ``matrix``, normalized to a minimum of zero."""
    totals = [min(map(sum, zip(row, ahead))) for row in matrix]
    return tuple(total - min(totals) for total in totals)


def _min_plus_product(first: Matrix, second: Matrix) -> Matrix:
    return tuple(
        tuple(
            min(_INFINITE_COST, *map(sum, zip(row, column))) for column in zip(*second)
        )
        for row in first
    )


def _split_into_segments(symbols: str) -> list[tuple[str, int]]:
    """Split each run of equal symbols into segments of ``2 ** level`` rows, returned as (symbol, level) pairs."""
    runs = [(run[1], len(run[0]) // 2) for run in _RUN_PATTERN.finditer(symbols)]
    return [
        (symbol, level)
        for symbol, length in runs
        for level in range(length.bit_length())
        if length >> level & 1
    ]


class RoleEditor:
    """Finds minimum-cost edits, memoizing matrix powers and per-segment paths.

    Ties are broken by taking the audit string that sorts first in ASCII order.
    """

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self.at_end = tuple(len(edits) * costs.insert for edits in _FINAL_EDITS)
        self._power = cache(self._power)
        self._unroll = lru_cache(_SEGMENT_CACHE_SIZE)(self._unroll)

    def _moves(self, symbol: str, state: int) -> list[Path]:
        """List the paths that consume one row. One insertion suffices, as a second restores the same expected role."""
        (role, fault), costs, moves = symbol, self._costs, []
        penalty = costs.truncated if fault == "t" else 0
        for prefix in (Path("", 0, state), Path("I", costs.insert, _NEXT_STATE[state])):
            moves.append(prefix.then(Path("D", costs.delete, prefix.state)))
            if fault in "bd":
                continue
            moves.append(
                prefix.then(
                    Path("R", costs.rerole + penalty, _NEXT_STATE[prefix.state])
                )
            )
            if role == _EXPECTED_ROLE[prefix.state][0]:
                moves.append(prefix.then(Path("K", penalty, _NEXT_STATE[prefix.state])))
            elif role == "s" and prefix.state == START:
                moves.append(prefix.then(Path("K", penalty, AFTER_SYSTEM)))
        return moves

    def _power(self, symbol: str, level: int) -> Matrix:
        if level:
            return _min_plus_product(*[self._power(symbol, level - 1)] * 2)
        moves_by_state = [self._moves(symbol, state) for state in STATES]
        return tuple(
            tuple(
                min(
                    (move.cost for move in moves if move.state == target),
                    default=_INFINITE_COST,
                )
                for target in STATES
            )
            for moves in moves_by_state
        )

    def _unroll(self, symbol: str, level: int, state: int, ahead: Vector) -> Path:
        if not level:
            return min(
                self._moves(symbol, state),
                key=lambda move: (move.cost + ahead[move.state], move.audit),
            )
        first_half = self._unroll(
            symbol, level - 1, state, step_back(ahead, self._power(symbol, level - 1))
        )
        return first_half.then(self._unroll(symbol, level - 1, first_half.state, ahead))

    def transition(self, symbols: str) -> Matrix:
        """Return the minimum cost of consuming ``symbols`` for each pair of start and end states."""
        return reduce(
            _min_plus_product,
            (self._power(*segment) for segment in _split_into_segments(symbols)),
        )

    def cheapest(
        self, symbols: str, state: int = START, ahead: Vector | None = None
    ) -> Path:
        """Return the minimum-cost edits for ``symbols``, starting from ``state``.

        ``ahead`` is the per-state cost-to-go after these rows, or None if they end the conversation.
        """
        segments = _split_into_segments(symbols)
        powers = [self._power(*segment) for segment in reversed(segments[1:])]
        costs_to_go = list(
            accumulate(powers, step_back, initial=tuple(ahead or self.at_end))
        )
        path = Path("", 0, state)
        for segment, cost_to_go in zip(segments, reversed(costs_to_go)):
            path = path.then(self._unroll(*segment, path.state, cost_to_go))
        return (
            path
            if ahead
            else path.then(
                Path(_FINAL_EDITS[path.state], self.at_end[path.state], path.state)
            )
        )


def repaired_turns(
    symbols: str, audit: str, state: int
) -> list[tuple[int | None, str | None]]:
    """Replay ``audit`` and return each output turn's source row index (None if inserted) and role (None if kept)."""
    turns, row_index = [], 0
    for edit in audit:
        if edit != "D":
            turns.append(
                (
                    None if edit == "I" else row_index,
                    None if edit == "K" else _EXPECTED_ROLE[state],
                )
            )
            state = (
                AFTER_SYSTEM
                if edit == "K" and symbols[2 * row_index] == "s"
                else _NEXT_STATE[state]
            )
        row_index += edit != "I"
    return turns
