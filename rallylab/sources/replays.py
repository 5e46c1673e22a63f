"""Parse and render replay screens: objects in screen coordinates, with the score and the velocity as captions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.chunks import chunk_id
from rallylab.functions.court import expected_status, is_hard
from rallylab.operators.relational import (
    with_columns_evaluated_once,
    get_latest_records,
    repartition_if_small,
)
from rallylab.operators.scoring import with_scores
from rallylab.operators.sequences import deduplicate_by_seq
from rallylab.operators.settings import with_settings_skew_safe
from rallylab.schemas import TABLE_SCHEMAS
from rallylab.sources.compression import text_writer
from rallylab.sources.tables import VersionedFolder

# Maps each screen object's image id to (column prefix in the frames table, width, height).
_SCREEN_OBJECTS = {
    "ball": ("ball", rules.BALL_SIZE, rules.BALL_SIZE),
    "board_1p": ("platform_1p", rules.PADDLE_WIDTH, rules.PADDLE_HEIGHT),
    "board_2p": ("platform_2p", rules.PADDLE_WIDTH, rules.PADDLE_HEIGHT),
    "obstacle": ("blocker", rules.BLOCKER_WIDTH, rules.BLOCKER_HEIGHT),
}
_POSITION_COLUMNS = [
    f"{prefix}_{axis}" for prefix, _, _ in _SCREEN_OBJECTS.values() for axis in "xy"
]

# Maps each caption to its regex and the output columns for its capture groups.
_CAPTION_PATTERNS = {
    "caption_1p": (r"\A1P: ([0-9]{1,9})\z", ["score_1p"]),
    "caption_2p": (r"\A2P: ([0-9]{1,9})\z", ["score_2p"]),
    "caption_speed": (
        r"\ASpeed: \((-?[0-9]{1,9}), (-?[0-9]{1,9})\)\z",
        ["ball_vx", "ball_vy"],
    ),
}


def _find_screen_object(image_id: str) -> Column:
    return F.get(
        "object_list",
        (F.array_position("object_list.image_id", image_id) - 1).cast("int"),
    )


def _first_caption(pattern: str) -> Column:
    return F.get(
        F.filter("foreground.content", lambda content: content.rlike(pattern)), 0
    )


def with_caption_numbers(screens: DataFrame) -> DataFrame:
    """Add both scores and the velocity, each parsed from the first matching caption, or null if none matches."""
    matched_captions = F.struct(
        *[
            _first_caption(pattern).alias(caption)
            for caption, (pattern, _) in _CAPTION_PATTERNS.items()
        ]
    )
    extracted_columns = {
        name: F.regexp_extract(f"captions.{caption}", pattern, group).cast("int")
        for caption, (pattern, column_names) in _CAPTION_PATTERNS.items()
        for group, name in enumerate(column_names, start=1)
    }
    return (
        with_columns_evaluated_once(screens, captions=matched_captions)
        .withColumns(extracted_columns)
        .drop("captions")
    )


def last_screens(screens: DataFrame) -> DataFrame:
    """Return the last screen of each match, with the scores and velocity parsed from its captions."""
    return with_caption_numbers(get_latest_records(screens, ["match_id"], "seq"))


def to_court_coordinates(positions: DataFrame) -> DataFrame:
    """Convert screen coordinates to court coordinates. The blocker is set to (0, 0) unless the difficulty is hard."""
    court_x_columns = {
        f"{prefix}_x": F.try_subtract(f"{prefix}_x", F.lit(rules.SCREEN_OFFSET_X))
        for prefix, _, _ in _SCREEN_OBJECTS.values()
    }
    blocker_columns = {
        name: F.when(is_hard(), F.col(name)).otherwise(0)
        for name in ("blocker_x", "blocker_y")
    }
    return positions.withColumns(court_x_columns).withColumns(blocker_columns)


def recover_frames(screens: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one row per screen with court positions, velocity, scores and the derived status."""
    screen_positions = {
        f"{prefix}_{axis}": _find_screen_object(image_id)[axis]
        for image_id, (prefix, _, _) in _SCREEN_OBJECTS.items()
        for axis in "xy"
    }
    value_columns = [
        "ball_x",
        "ball_y",
        "ball_vx",
        "ball_vy",
        *_POSITION_COLUMNS[2:],
        "score_1p",
        "score_2p",
    ]
    parsed = with_caption_numbers(
        repartition_if_small(screens, "match_id", chunk_id())
    ).withColumns(screen_positions)
    deduplicated = deduplicate_by_seq(parsed, "frame", *value_columns)
    status = F.when(
        F.col("ball_y").isNotNull() & F.col("ball_vy").isNotNull(), expected_status()
    )
    court_frames = to_court_coordinates(
        with_settings_skew_safe(deduplicated, settings, "difficulty", log=screens)
    )
    return court_frames.select(
        "match_id", "seq", "frame", status.alias("status"), *value_columns
    )


def count_unreadable(recovered_frames: DataFrame) -> DataFrame:
    """Return one row with the total screen count and the counts missing a position, a score or the velocity."""

    def count_missing(*columns: str) -> Column:
        return F.count_if(F.exists(F.array(*columns), F.isnull))

    return recovered_frames.agg(
        F.count("*").alias("screens"),
        count_missing(*_POSITION_COLUMNS).alias("without_position"),
        count_missing("score_1p", "score_2p").alias("without_score"),
        count_missing("ball_vx", "ball_vy").alias("without_velocity"),
    )


def render_screens(frames: DataFrame, settings: DataFrame) -> DataFrame:
    """Render one replay screen per frame. The obstacle is placed below the screen unless the difficulty is hard."""
    frame_states = deduplicate_by_seq(
        frames, "frame", "ball_vx", "ball_vy", *_POSITION_COLUMNS
    )
    frame_states = with_settings_skew_safe(
        with_scores(frame_states, frames), settings, "difficulty", log=frames
    ).withColumns(
        {
            "blocker_x": F.when(is_hard(), F.col("blocker_x")),
            "blocker_y": F.when(is_hard(), F.col("blocker_y")).otherwise(
                rules.PARKED_BLOCKER_Y
            ),
        }
    )
    objects = [
        F.struct(
            F.lit(image_id).alias("image_id"),
            F.try_add(f"{prefix}_x", F.lit(rules.SCREEN_OFFSET_X)).alias("x"),
            F.col(f"{prefix}_y").alias("y"),
            F.lit(width).alias("width"),
            F.lit(height).alias("height"),
        )
        for image_id, (prefix, width, height) in _SCREEN_OBJECTS.items()
    ]
    score_texts = [
        F.concat(F.lit(f"{side}: "), f"score_{side.lower()}") for side in rules.SIDES
    ]
    speed_text = F.concat(
        F.lit("Speed: ("), "ball_vx", F.lit(", "), "ball_vy", F.lit(")")
    )
    captions = [
        F.struct(text.alias("content"))
        for text in (*score_texts, speed_text, speed_text)
    ]
    return frame_states.select(
        "match_id",
        "seq",
        "frame",
        F.array(*objects).alias("object_list"),
        F.array(*captions).alias("foreground"),
    )


def flatten_screens(screens: DataFrame) -> DataFrame:
    """Flatten the output of :func:`render_screens` into screen position and caption text columns."""
    return screens.select(
        "match_id",
        "seq",
        "frame",
        *[
            _find_screen_object(image_id)[axis].alias(f"{image_id}_{axis}")
            for image_id in _SCREEN_OBJECTS
            for axis in "xy"
        ],
        *[
            F.get("foreground.content", index).alias(caption)
            for index, caption in enumerate(_CAPTION_PATTERNS)
        ],
    )


def write_screens(screens: DataFrame, path: str) -> str:
    """Overwrite the JSON Lines records at ``path``, gzipping large outputs, and return the new version's directory."""
    return VersionedFolder(screens.sparkSession, path).commit(text_writer(screens).json)


def read_screens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["replays"]).json(path)
