"""Expressions for a player's rank, match status and win rate, derived from final scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rallylab import rules


def player_rank(score: Column, opponent_score: Column) -> Column:
    """Return 1 for the winner and for both players in a draw, and 2 for the loser."""
    return F.when(score < opponent_score, 2).otherwise(1)


def player_status(score: Column, opponent_score: Column) -> Column:
    return (
        F.when(score > opponent_score, rules.MATCH_WON)
        .when(score < opponent_score, rules.MATCH_LOST)
        .otherwise(rules.DRAW)
    )


def wilson_lower_bound(wins: Column, num_matches: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval for a win rate. Small samples give a low bound."""
    win_rate = wins / num_matches
    margin = z * F.sqrt(
        (win_rate * (1 - win_rate) + z * z / 4 / num_matches) / num_matches
    )
    return (win_rate + z * z / 2 / num_matches - margin) / (1 + z * z / num_matches)
