"""Helpers for selecting between a row's 1P and 2P columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rallylab import rules


def explode_sides() -> Column:
    """Return a generator expression that explodes each row into two, one per side."""
    return F.explode(F.array(*map(F.lit, rules.SIDES)))


def select_by_side(values: dict, side_col: str = "side") -> Column:
    """Return the entry of ``values`` for the side in ``side_col``."""
    return F.when(F.col(side_col) == "1P", values["1P"]).otherwise(values["2P"])


def side_column(pattern: str, side_col: str = "side") -> Column:
    """Select the side's column: ``side_column("agent_{}")`` is ``agent_1p`` on 1P rows and ``agent_2p`` on 2P rows."""
    return select_by_side(
        {"1P": F.col(pattern.format("1p")), "2P": F.col(pattern.format("2p"))}, side_col
    )


def opponent_column(pattern: str, side_col: str = "side") -> Column:
    """Select the opponent's column; see :func:`side_column`."""
    return select_by_side(
        {"1P": F.col(pattern.format("2p")), "2P": F.col(pattern.format("1p"))}, side_col
    )


def side_index() -> Column:
    """Return the index of the row's ``side`` in ``rules.SIDES``."""
    return select_by_side({"1P": 0, "2P": 1})


def opposite_side(side_col: str) -> Column:
    return select_by_side({"1P": "2P", "2P": "1P"}, side_col)


def round_winner(outcome_col: str = "outcome") -> Column:
    """Return the side that won the round, or null for a draw or an unfinished round."""
    return F.when(F.col(outcome_col) == rules.WIN["1P"], "1P").when(
        F.col(outcome_col) == rules.WIN["2P"], "2P"
    )


def points_for_side(side: str, outcome_col: str = "outcome") -> Column:
    """Return 1 if the outcome awards ``side`` (1P or 2P) a point, else 0. A draw awards a point to both."""
    return F.col(outcome_col).isin(rules.WIN[side], rules.DRAW).cast("int")
