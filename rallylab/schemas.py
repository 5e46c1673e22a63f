"""Schema definitions for the log tables."""

FRAME_TYPES = {
    "match_id": "bigint",
    "seq": "bigint",
    "ts": "timestamp",
    "frame": "int",
    "status": "string",
    "ball_x": "int",
    "ball_y": "int",
    "ball_vx": "int",
    "ball_vy": "int",
    "ball_served": "boolean",
    "serving_side": "string",
    "platform_1p_x": "int",
    "platform_1p_y": "int",
    "platform_2p_x": "int",
    "platform_2p_y": "int",
    "blocker_x": "int",
    "blocker_y": "int",
}
FRAME_KEY = ["match_id", "seq"]
FRAME_COLUMNS = tuple(FRAME_TYPES)
FRAME_VALUES = tuple(name for name in FRAME_TYPES if name not in FRAME_KEY)
FRAME_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FRAME_TYPES.items()
)

# Fields of a raw observation from the game: scalars, and [x, y] pairs mapped to their flattened columns.
SCENE_SCALARS = ("frame", "status", "ball_served", "serving_side")
SCENE_PAIRS = {
    "ball": ("ball_x", "ball_y"),
    "ball_speed": ("ball_vx", "ball_vy"),
    "platform_1P": ("platform_1p_x", "platform_1p_y"),
    "platform_2P": ("platform_2p_x", "platform_2p_y"),
    "blocker": ("blocker_x", "blocker_y"),
}

ATTACHMENT_TYPE = "array<struct<player_num: string, rank: int, score: int, status: string, ball_speed: array<int>>>"

TABLE_SCHEMAS = {
    "match_settings": (
        "match_id bigint, started_at timestamp, difficulty string, game_over_score int, init_vel int, fps int, "
        "agent_1p string, agent_2p string"
    ),
    "frames": FRAME_SCHEMA,
    "actions": "match_id bigint, seq bigint, side string, action string, ts timestamp",
    "key_presses": "match_id bigint, seq bigint, side string, keymap string, pressed array<string>",
    "scene_lines": "line_id bigint, file_name string, received_at timestamp, line string",
    "training_lines": "line_id bigint, file_name string, side string, line string",
    "replays": (
        "match_id bigint, seq bigint, frame int, "
        "object_list array<struct<image_id: string, x: int, y: int, width: int, height: int>>, "
        "foreground array<struct<content: string>>"
    ),
    "result_docs": (
        f"doc_id bigint, match_id bigint, ended_at timestamp, frame_used int, status string, attachment {ATTACHMENT_TYPE}"
    ),
}
