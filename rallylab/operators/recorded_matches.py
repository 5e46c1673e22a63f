"""Recognising one match in several recordings, although each has lost some lines and repeats others.

Recorders share no clock or counter. So a match is known by min-hashes of its frames, which a few lost lines hardly
change, and a frame's place is worked out from the game's own frame numbers instead of from the lines before it.
Both functions take one recording, as :func:`~rallylab.operators.recordings.rebuild_matches` gives it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.numbers import wide
from rallylab.operators.relational import (
    with_columns_evaluated_once,
    get_latest_records,
)
from rallylab.operators.sequences import (
    reverse_position,
    with_running_aggregates,
    with_previous,
)
from rallylab.schemas import FRAME_VALUES
from rallylab.workspace import materialize

GAMEPLAY_COLUMNS = [name for name in FRAME_VALUES if name != "ts"]

# A match has 16 marks, and is the same as one with which it shares three quarters of them.
MIN_SHARED_FINGERPRINTS = 12
_FINGERPRINT_SLOTS = range(-8, 8)


def _md5_hash64(*values: Column | str) -> Column:
    """The first 64 bits of the MD5 of the values joined by commas, which any tool can compute again."""
    return F.conv(F.substring(F.md5(F.concat_ws(",", *values)), 1, 16), 16, -10).cast(
        "long"
    )


def summarize_recorded_matches(records: DataFrame) -> DataFrame:
    """Per ``match_no``: its start, size and result, its ``marks``, and an ``own_id`` made of these.

    Frames with the ball in flight are preferred, because all matches wait alike. Bots may play the very same match
    many times, so a mark also says how often its min-hash has occurred so far. No two matches of a recording then share
    a mark, and joining on marks pairs the n-th copy with the n-th instead of all with all.
    """
    hashes = [F.col("digest").bitwiseXOR(slot << 60) for slot in _FINGERPRINT_SLOTS]
    lowest = [
        F.coalesce(F.min(F.when(F.col("ball_served"), value)), F.min(value))
        for value in hashes
    ]
    matches = materialize(
        with_columns_evaluated_once(records, digest=_md5_hash64(*GAMEPLAY_COLUMNS))
        .groupBy("match_no")
        .agg(
            F.array(*lowest).alias("lowest"),
            F.min("ts").alias("started_at"),
            F.count("*").alias("records"),
            *[F.max(name).alias(name) for name in ("score_1p", "score_2p")],
            F.bool_or("match_end").alias("finished"),
        )
    )
    slots = matches.select("match_no", F.posexplode("lowest").alias("slot", "value"))
    counted = with_running_aggregates(
        slots, ["slot", "value"], "match_no", sums={"nth": F.lit(1)}
    )
    mark = _md5_hash64("slot", "value", "nth")
    marks = counted.groupBy("match_no").agg(
        F.collect_list(mark).alias("marks"), F.bit_xor(mark).alias("own_id")
    )
    return matches.drop("lowest").join(marks, "match_no")


def align_frames(records: DataFrame) -> DataFrame:
    """One record per frame, with the ``seq`` that it would have had with no line lost or repeated.

    A round begins where the server changes, or where a ball waits after the end of a round. If that end is lost, it
    is taken to be the only line lost there. Of records that claim one place the first counts.
    """
    rows = with_previous(
        records.withColumn("match_id", F.col("match_no")), *FRAME_VALUES, "action"
    )
    ended = F.col("prev_status") != rules.ALIVE
    opens = (F.col("serving_side") != F.col("prev_serving_side")) | (
        ended & ~F.col("ball_served")
    )
    passed = F.when(opens, wide("prev_frame") + F.when(ended, 1).otherwise(2)).alias(
        "passed"
    )
    stored = materialize(
        rows.select(
            F.col("match_id").alias("match_no"), "seq", *FRAME_VALUES, "action", passed
        )
    )
    placed = with_running_aggregates(
        stored, ["match_no"], "seq", sums={"round_start": F.col("passed")}
    ).withColumns(
        {
            "earliness": reverse_position("seq"),
            "seq": F.col("round_start") + F.col("frame"),
        }
    )
    return get_latest_records(placed, ["match_no", "seq"], "earliness").select(
        "match_no", "seq", *FRAME_VALUES, "action"
    )
