"""Extract shots from rallies and report on their outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions import motion
from rallylab.functions.court import is_hard, vertical_speed
from rallylab.functions.numbers import try_cast_int, wide
from rallylab.functions.sides import (
    select_by_side,
    explode_sides,
    opposite_side,
    side_column,
    round_winner,
)
from rallylab.operators import flight
from rallylab.operators.motion import PADDLE_COLUMNS
from rallylab.operators.releases import CURRENT_RULE_BOOK, RELEASE, RuleBook
from rallylab.operators.replies import with_replies
from rallylab.operators.rounds import ROUND_KEY, build_round_spans, steps, with_rounds
from rallylab.operators.scoring import get_round_ends
from rallylab.operators.sequences import (
    join_next_span,
    join_spans,
    with_running_aggregates,
    run_length_encode,
)
from rallylab.operators.settings import AGENT_COLUMNS, with_agent_name
from rallylab.workspace import materialize

SHOT_COLUMNS = (
    *("match_id", "seq", "round_no", "shot_no", "kind", "hitter", "speed"),
    *("end_seq", "shot_result", "wall_hits", "blocker_hits"),
)


def _find_shot_events(
    frames: DataFrame, settings: DataFrame, extra_cols: Sequence[str], book: RuleBook
) -> DataFrame:
    """Return frames with a serve or a ball velocity change. ``shot`` is null unless a player hit the ball."""
    event_frames_df = steps(frames, *flight.SCENE_COLUMNS, "serving_side").where(
        flight.velocity_changed() | motion.is_serve()
    )
    setting_names = [
        "difficulty",
        *[name for name in (*AGENT_COLUMNS, RELEASE) if name in extra_cols],
    ]
    game_rules = book.rules()
    with_rounds_df = with_rounds(
        event_frames_df, frames, *book.dated(settings, *setting_names)
    )
    contacts_df = flight.with_slices(
        flight.with_contacts(with_rounds_df, game_rules), game_rules
    )
    shot_kind = F.when(motion.is_serve(), "SERVE").when(F.col("is_return"), "RETURN")
    shot = F.struct(
        "seq",
        shot_kind.alias("kind"),
        F.coalesce("hit_object", "serving_side").alias("hitter"),
        try_cast_int(vertical_speed()).alias("speed"),
        "round_end_seq",
        "outcome",
        *extra_cols,
    )
    return contacts_df.select(
        *ROUND_KEY,
        "seq",
        F.when(shot_kind.isNotNull(), shot).alias("shot"),
        "wall_bounce",
        (F.col("hit_object") == flight.BLOCKER).alias("blocked"),
    )


def extract_shots(
    frames: DataFrame,
    settings: DataFrame,
    *extra_cols: str,
    book: RuleBook = CURRENT_RULE_BOOK
) -> DataFrame:
    """Return one row per serve or return, with ``SHOT_COLUMNS``, the ``receiver`` and the round's ``outcome``.

    ``extra_cols`` selects additional columns from the frame in which the ball was hit: the scene columns,
    ``frame``, ``live``, ``slice_kind``, ``difficulty``, the agent columns and the ``RELEASE`` from ``book``.
    """
    is_shot = F.col("shot").isNotNull()
    events_df = materialize(_find_shot_events(frames, settings, extra_cols, book))
    numbered_events_df = with_running_aggregates(
        events_df, ROUND_KEY, "seq", sums={"nth": is_shot.cast("int")}
    )

    # A shot's frame belongs to two ball flights: it ends the previous flight and starts the next.
    is_flight_start = F.col("opens")
    flights_df = (
        numbered_events_df.withColumn(
            "opens", F.explode(F.array_distinct(F.array(F.lit(False), is_shot)))
        )
        .groupBy(
            *ROUND_KEY,
            (F.col("nth") - (is_shot & ~is_flight_start).cast("int"))
            .cast("int")
            .alias("shot_no"),
        )
        .agg(
            F.first(F.when(is_flight_start, F.col("shot")), ignorenulls=True).alias(
                "shot"
            ),
            F.max(F.when(~is_flight_start, F.col("shot.seq"))).alias("next_seq"),
            F.max(F.when(~is_flight_start, F.col("shot.hitter"))).alias("next_hitter"),
            F.count_if(~is_flight_start & F.col("wall_bounce")).alias("wall_hits"),
            F.count_if(~is_flight_start & F.col("blocked")).alias("blocker_hits"),
        )
        .where(F.col("shot_no") > 0)
        .select("*", "shot.*")
    )
    shot_result = (
        F.when(F.col("next_hitter") != F.col("hitter"), "RETURNED")
        .when(F.col("next_hitter").isNotNull(), "REBOUND")
        .when(round_winner() == F.col("hitter"), "WON")
        .when(round_winner().isNotNull(), "LOST")
        .when(F.col("outcome") == rules.DRAW, "DRAW")
        .otherwise("OPEN")
    )
    shots_df = flights_df.withColumns(
        {"end_seq": F.coalesce("next_seq", "round_end_seq"), "shot_result": shot_result}
    )
    return shots_df.select(
        *SHOT_COLUMNS, opposite_side("hitter").alias("receiver"), "outcome", *extra_cols
    )


def shot_result_in(*results: str) -> Column:
    return F.col("shot_result").isin(*results)


def compute_return_rates(
    frames: DataFrame, settings: DataFrame, book: RuleBook = CURRENT_RULE_BOOK
) -> DataFrame:
    """Compute returns, misses and mean miss distance per receiving agent and ball speed."""
    _, *setting_names = book.dated(settings, *AGENT_COLUMNS)
    received_shots_df = with_agent_name(
        extract_shots(frames, settings, *setting_names, book=book).where(
            shot_result_in("RETURNED", "WON")
        ),
        "receiver",
    )
    round_ends_df = get_round_ends(frames, "ball_x", *PADDLE_COLUMNS).withColumnRenamed(
        "seq", "end_seq"
    )
    miss_distance = F.abs(
        wide("ball_x")
        - side_column("platform_{}_x", "receiver")
        - book.rules().centred_ball_offset
    )
    return (
        received_shots_df.join(round_ends_df, ["match_id", "end_seq"], "left")
        .groupBy("agent", "speed")
        .agg(
            F.count("*").alias("faced"),
            F.count_if(shot_result_in("RETURNED")).alias("returned"),
            F.count_if(shot_result_in("WON")).alias("missed"),
            F.avg(shot_result_in("RETURNED").cast("int")).alias("return_rate"),
            F.avg(F.when(shot_result_in("WON"), miss_distance)).alias(
                "mean_miss_distance"
            ),
        )
    )


def summarize_slice_outcomes(
    frames: DataFrame, settings: DataFrame, book: RuleBook = CURRENT_RULE_BOOK
) -> DataFrame:
    """Summarize shot results per difficulty and slice kind, with the lift in win share over flat returns."""
    slice_stats_df = (
        extract_shots(frames, settings, "difficulty", "slice_kind", book=book)
        .where(F.col("slice_kind").isNotNull() & ~shot_result_in("OPEN"))
        .groupBy("difficulty", "slice_kind")
        .agg(
            F.count("*").alias("shots"),
            *[
                F.count_if(shot_result_in(result)).alias(result.lower())
                for result in ("WON", "LOST", "RETURNED")
            ],
            F.avg(shot_result_in("WON").cast("int")).alias("win_share"),
            F.avg("speed").alias("mean_speed"),
        )
    )
    flat_win_share = F.max(
        F.when(F.col("slice_kind") == "FLAT", F.col("win_share"))
    ).over(Window.partitionBy("difficulty"))
    return slice_stats_df.withColumn("lift", F.try_divide("win_share", flat_win_share))


def summarize_serve_outcomes(
    frames: DataFrame,
    actions: DataFrame,
    settings: DataFrame,
    book: RuleBook = CURRENT_RULE_BOOK,
) -> DataFrame:
    """Summarize completed rounds by difficulty and the first serve's side, direction and whether it was forced."""
    serve_cols = ("difficulty", "serving_side", "frame", "ball_vx")
    first_serves_df = (
        extract_shots(frames, settings, *serve_cols, book=book)
        .where((F.col("kind") == "SERVE") & F.col("outcome").isin(*rules.OUTCOMES))
        .groupBy(*ROUND_KEY)
        .agg(
            F.min(F.struct("seq", "outcome", "shot_result", *serve_cols)).alias("serve")
        )
        .select("match_id", "serve.*")
    )
    server_won = round_winner().eqNullSafe(F.col("serving_side"))
    return (
        with_replies(
            first_serves_df,
            actions.where(F.col("action").isin(*rules.SERVES)),
            to_previous=True,
        )
        .groupBy(
            "difficulty",
            F.col("serving_side").alias("server"),
            motion.serve_direction().alias("direction"),
            motion.is_forced_serve().alias("forced"),
        )
        .agg(
            F.count("*").alias("rounds"),
            F.count_if(server_won).alias("server_wins"),
            F.count_if(round_winner() != F.col("serving_side")).alias("receiver_wins"),
            F.count_if(F.col("outcome") == rules.DRAW).alias("draws"),
            F.count_if(shot_result_in("WON")).alias("aces"),
            F.avg(server_won.cast("int")).alias("server_win_rate"),
            F.avg("frame").alias("mean_wait"),
        )
    )


def summarize_blocker_outcomes(
    frames: DataFrame, settings: DataFrame, book: RuleBook = CURRENT_RULE_BOOK
) -> DataFrame:
    """Summarize each agent's blocker hit rate and its blocked and unblocked shot results on hard difficulty."""
    is_blocked = F.col("blocker_hits") > 0
    is_won = shot_result_in("WON")
    shots_df = extract_shots(frames, settings, "difficulty", *AGENT_COLUMNS, book=book)
    return (
        with_agent_name(shots_df.where(is_hard() & ~shot_result_in("OPEN")), "hitter")
        .groupBy("agent")
        .agg(
            F.count("*").alias("shots"),
            F.count_if(is_blocked).alias("blocked"),
            F.avg(is_blocked.cast("int")).alias("blocked_share"),
            F.count_if(is_blocked & is_won).alias("blocked_won"),
            F.count_if(is_blocked & shot_result_in("LOST")).alias("blocked_lost"),
            F.count_if(is_blocked & shot_result_in("REBOUND")).alias("blocked_saved"),
            F.count_if(~is_blocked & is_won).alias("clear_won"),
            F.avg(F.when(is_blocked, is_won.cast("int"))).alias("blocked_win_share"),
            F.avg(F.when(~is_blocked, is_won.cast("int"))).alias("clear_win_share"),
        )
    )


def find_longest_rounds(
    frames: DataFrame,
    settings: DataFrame,
    top_n: int = 10,
    book: RuleBook = CURRENT_RULE_BOOK,
) -> DataFrame:
    """Return the ``top_n`` completed rounds by return count for each difficulty.

    Spark applies the limit on ``place`` within every task before the shuffle, so the window stays small.
    """
    spans_df = materialize(
        build_round_spans(frames, *book.dated(settings, "difficulty", *AGENT_COLUMNS))
    )
    velocity_changes_df = join_spans(
        steps(frames, *flight.SCENE_COLUMNS).where(flight.velocity_changed()), spans_df
    )
    return_counts_df = (
        flight.with_contacts(velocity_changes_df, book.rules())
        .where("is_return")
        .groupBy(*ROUND_KEY)
        .count()
    )
    rank_window = Window.partitionBy("difficulty").orderBy(
        F.desc("return_count"), F.desc("round_length"), *ROUND_KEY
    )
    return (
        spans_df.where(F.col("outcome").isin(*rules.OUTCOMES))
        .groupBy(*ROUND_KEY, "round_length", "outcome", "difficulty", *AGENT_COLUMNS)
        .agg(F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"))
        .join(return_counts_df, ROUND_KEY, "left")
        .withColumn("return_count", F.coalesce("count", F.lit(0)))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            "difficulty",
            "place",
            *ROUND_KEY,
            "return_count",
            "round_length",
            "outcome",
            "first_seq",
            "last_seq",
            *AGENT_COLUMNS,
        )
    )


def compute_reaction_times(
    frames: DataFrame, settings: DataFrame, book: RuleBook = CURRENT_RULE_BOOK
) -> DataFrame:
    """Summarize each agent's delay, in frames, between the opponent's shot and its own first paddle movement."""
    received_shots_df = with_agent_name(
        extract_shots(frames, settings, *AGENT_COLUMNS, book=book), "receiver"
    ).select("match_id", F.col("receiver").alias("side"), "agent", "seq", "end_seq")
    paddle_step = select_by_side(
        {side: motion.paddle_step(side) for side in rules.SIDES}
    )
    movement_spans_df = run_length_encode(
        steps(frames, *PADDLE_COLUMNS)
        .withColumn("side", explode_sides())
        .where(paddle_step != 0),
        "side",
    )
    next_seq = F.try_add("seq", F.lit(1))
    first_move_seq = F.when(
        F.col("next_start").isNotNull(), F.greatest("next_start", next_seq)
    )
    return (
        join_next_span(
            materialize(received_shots_df),
            materialize(movement_spans_df),
            ["match_id", "side"],
            F.coalesce(next_seq, "seq"),
        )
        .withColumn(
            "delay",
            F.when(
                first_move_seq.between(next_seq, F.col("end_seq")),
                first_move_seq - F.col("seq"),
            ),
        )
        .groupBy("agent")
        .agg(
            F.count("*").alias("shots"),
            F.count("delay").alias("reactions"),
            F.avg("delay").alias("mean_delay"),
            F.median("delay").alias("median_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
