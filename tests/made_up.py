"""Synthetic log rows for tests, including deliberately corrupted ones."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rallylab import rules
from rallylab.schemas import FRAME_COLUMNS, FRAME_TYPES, SCENE_PAIRS, SCENE_SCALARS

START_TIME = datetime(2025, 3, 3, 23, 59, 55, tzinfo=timezone.utc)
INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

_INT = pa.int32()
_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "int": _INT,
    "bigint": _LONG,
    "string": _TEXT,
    "timestamp": _TIME,
    "boolean": pa.bool_(),
}
_KEY_FIELDS = {"match_id": _LONG, "seq": _LONG}
_SCREEN_OBJECT_TYPE = pa.struct(
    {"image_id": _TEXT, **dict.fromkeys(("x", "y", "width", "height"), _INT)}
)
_PLAYER_ENTRY_TYPE = pa.struct(
    {
        "player_num": _TEXT,
        "rank": _INT,
        "score": _INT,
        "status": _TEXT,
        "ball_speed": pa.list_(_INT),
    }
)
_SCHEMAS = {
    "match_settings": {"match_id": _LONG, "started_at": _TIME, "difficulty": _TEXT}
    | dict.fromkeys(("game_over_score", "init_vel", "fps"), _INT)
    | dict.fromkeys(("agent_1p", "agent_2p"), _TEXT),
    "frames": {
        name: _ARROW_TYPES[data_type] for name, data_type in FRAME_TYPES.items()
    },
    "actions": {**_KEY_FIELDS, "side": _TEXT, "action": _TEXT, "ts": _TIME},
    "key_presses": {
        **_KEY_FIELDS,
        "side": _TEXT,
        "keymap": _TEXT,
        "pressed": pa.list_(_TEXT),
    },
    "scene_lines": {
        "line_id": _LONG,
        "file_name": _TEXT,
        "received_at": _TIME,
        "line": _TEXT,
    },
    "training_lines": {
        "line_id": _LONG,
        "file_name": _TEXT,
        "side": _TEXT,
        "line": _TEXT,
    },
    "replays": {
        **_KEY_FIELDS,
        "frame": _INT,
        "object_list": pa.list_(_SCREEN_OBJECT_TYPE),
    }
    | {"foreground": pa.list_(pa.struct({"content": _TEXT}))},
    "result_docs": {
        "doc_id": _LONG,
        "match_id": _LONG,
        "ended_at": _TIME,
        "frame_used": _INT,
        "status": _TEXT,
    }
    | {"attachment": pa.list_(_PLAYER_ENTRY_TYPE)},
}


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(_SCHEMAS[table_name])), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for table_name in _SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def frame(seq: int, **changes) -> dict:
    """Build a frame row that defaults to match 1, in play, with the ball in midcourt."""
    values = (
        1,
        seq,
        timestamp_at(seq % 10**6 / 60),
        seq % 10**6,
        rules.ALIVE,
        95,
        250,
        7,
        7,
        True,
        "1P",
        80,
        420,
        80,
        70,
        0,
        0,
    )
    return dict(zip(FRAME_COLUMNS, values)) | changes


def settings(match_id: int = 1, **changes) -> dict:
    return {
        "match_id": match_id,
        "started_at": START_TIME,
        "agent_1p": "rf",
        "agent_2p": "rule",
    } | changes


def make_reply(seq: int, side: str, action: str | None, **changes) -> dict:
    return {"match_id": 1, "seq": seq, "side": side, "action": action} | changes


def make_document(
    doc_id: int, match_id: int, score_1p: int, score_2p: int, **changes
) -> dict:
    entries = [
        {
            "player_num": side,
            "rank": 1 if score >= opponent_score else 2,
            "score": score,
            "status": (
                "GAME_PASS"
                if score > opponent_score
                else "GAME_OVER" if score < opponent_score else "GAME_DRAW"
            ),
            "ball_speed": [7, -7],
        }
        for side, score, opponent_score in (
            ("1P", score_1p, score_2p),
            ("2P", score_2p, score_1p),
        )
    ]
    base_fields = {
        "doc_id": doc_id,
        "match_id": match_id,
        "ended_at": timestamp_at(doc_id),
        "frame_used": 52,
        "status": "FINISH",
    }
    return base_fields | {"attachment": entries} | changes


def make_league_tables(results: list[tuple]) -> dict[str, list[dict]]:
    """Build the settings and result tables from (agent_1p, agent_2p, score_1p, score_2p) tuples."""
    return {
        "match_settings": [
            settings(i, agent_1p=agent_1p, agent_2p=agent_2p)
            for i, (agent_1p, agent_2p, _, _) in enumerate(results)
        ],
        "result_docs": [
            make_document(i, i, *scores) for i, (_, _, *scores) in enumerate(results)
        ],
    }


def make_scene(row: dict) -> dict:
    return {name: row[name] for name in SCENE_SCALARS} | {
        name: [row[x], row[y]] for name, (x, y) in SCENE_PAIRS.items()
    }


def _format_timestamp(row: dict) -> str | None:
    return row["ts"] and row["ts"].strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def make_json_line(row: dict, **changes) -> str:
    return json.dumps(
        {
            "match_id": row["match_id"],
            "seq": row["seq"],
            "ts": _format_timestamp(row),
            **make_scene(row),
            **changes,
        }
    )


def make_csv_line(row: dict, action: str = "NONE", **changes) -> str:
    fields = row | {"ts": _format_timestamp(row)} | changes
    return ",".join(
        ["" if fields[name] is None else str(fields[name]) for name in FRAME_COLUMNS]
        + [action]
    )


def make_line_rows(lines: list[str], side: str = "1P", first_id: int = 0) -> list[dict]:
    """Wrap raw lines as rows for either ``scene_lines`` or ``training_lines``."""
    numbered_lines = enumerate(lines, first_id)
    return [
        {
            "line_id": i,
            "file_name": "log",
            "received_at": timestamp_at(i),
            "side": side,
            "line": line,
        }
        for i, line in numbered_lines
    ]


def _make_dirty_match(rng: random.Random, match_id: int, num_frames: int) -> list[dict]:
    """Generate frames by random walk, so that events, rule violations and corrupt records are all frequent."""
    row = frame(
        rng.choice([0, 0, 0, 5, -70]),
        match_id=match_id,
        frame=0,
        ts=timestamp_at(rng.randrange(4) * 86_400),
    )
    rows = []
    for _ in range(num_frames):
        rand = rng.random
        round_ended = row["status"] != rules.ALIVE or rand() < 0.01
        row = row | {
            "seq": row["seq"]
            + (1 if rand() < 0.95 else rng.choice([2, 3, 70, 10**12])),
            "ts": row["ts"]
            + timedelta(
                microseconds=rng.choice(
                    [16_667] * 20
                    + [25_000, 25_001, 60_000] * 3
                    + [0, -40_000, 10**6, 10**6 + 1]
                )
            ),
            "frame": (
                0
                if round_ended and rand() < 0.8
                else row["frame"]
                + (1 if rand() < 0.96 else rng.choice([2, 97, 98, 149]))
            ),
            "status": (
                rules.ALIVE
                if rand() < 0.95
                else rng.choice([*rules.OUTCOMES * 3, "GAME_OVER"])
            ),
            "ball_served": not round_ended
            and (rand() < 0.99 if row["ball_served"] else rand() < 0.4),
            "serving_side": (
                rng.choice([*rules.SIDES * 5, ' 1P,"', ""])
                if round_ended
                else row["serving_side"]
            ),
            "blocker_x": rng.choice([0, 0, 5, 10, 165, 170, 80, 85]),
            "blocker_y": 240,
            "ball_x": rng.choice([0, 7, 95, 95, 100, 183, 190]),
            "ball_y": rng.choice(
                [59, 80, 80, 85, 150, 225, 262, 300, 405, 410, 410, 431]
            ),
        }
        for column in ("platform_1p_x", "platform_2p_x"):
            row[column] = (
                rng.choice([0, 160, 80, 80, 80])
                if round_ended
                else row[column] + rng.choice([0, 0, 0, 0, 5, -5])
            )
        for column in ("ball_vx", "ball_vy"):
            row[column] = rng.choice(
                [row[column]] * 6
                + [-row[column], -row[column], rng.choice([0, 7, 7, 8, -10, 41])]
            )
        logged_row = dict(row)
        if rand() < 0.06:
            logged_row[rng.choice(["ts", "blocker_x", "blocker_y"])] = None
        if rand() < 0.03:
            outlier_columns = [
                "frame",
                "ball_x",
                "ball_y",
                "ball_vx",
                "ball_vy",
                "platform_1p_x",
                "platform_2p_y",
                "blocker_x",
            ]
            logged_row[rng.choice(outlier_columns)] = rng.choice(
                [INT_MAX, INT_MIN, -999, 9999]
            )
        rows.append(logged_row)
    return rows


def _make_dirty_screen(rng: random.Random, row: dict) -> dict:
    image_ids = rng.choices(
        ["ball", "board_1p", "board_2p", "obstacle", "Ball", None], k=rng.randrange(8)
    )
    objects = [
        {
            "image_id": image_id,
            "x": rng.choice([None, 20, 480]),
            "y": rng.choice([None, 59, 250, 431]),
        }
        for image_id in image_ids
    ]
    texts = [
        "1P: 3",
        "1P: 1",
        "2P: 0",
        "2P: 003",
        "1P: 2\n",
        "2P: -1",
        "1P: 1234567890",
        "2P: ٣",
        None,
    ]
    texts += ["Speed: (7, -7)", "Speed: (-41, 41)", "Speed: (7,-7)"]
    captions = [{"content": text} for text in rng.choices(texts, k=rng.randrange(12))]
    array_fields = (
        {"object_list": [*objects, None], "foreground": [None, *captions]}
        if rng.random() < 0.95
        else {}
    )
    return {
        column: row[column] for column in ("match_id", "seq", "frame")
    } | array_fields


def _make_dirty_document(rng: random.Random, doc_id: int) -> dict:
    doc = make_document(
        doc_id, rng.randrange(300), rng.choice([0, 1, 3, 3]), rng.choice([0, 0, 3])
    )
    doc["ended_at"] = timestamp_at(
        rng.randrange(12) * 86_400 + rng.choice([0, 4, 5, 9])
    )
    entry_1p, entry_2p = doc["attachment"]
    corruptions = [
        {"status": "FAIL"},
        {"status": None},
        {"frame_used": None},
        {"attachment": None},
    ]
    corrupt_attachments = [
        [],
        [entry_1p],
        [entry_2p, entry_1p],
        [entry_1p, entry_1p],
        [entry_1p, None],
        [entry_1p, entry_2p, entry_2p],
    ]
    for override in (
        {"score": None},
        {"score": -1},
        {"rank": None},
        {"status": "pass"},
        {"ball_speed": [1]},
        {"ball_speed": None},
    ):
        corrupt_attachments.append([entry_1p | override, entry_2p])
    corruptions += [{"attachment": entries} for entries in corrupt_attachments]
    return doc | (rng.choice(corruptions) if rng.random() < 0.3 else {})


def make_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all log tables with out-of-order and duplicate rows.

    The data is skewed: match 0 holds over a third of the frames.
    """
    rng = random.Random(seed)
    all_frames = [
        row
        for match_id in range(30)
        for row in _make_dirty_match(rng, match_id, 2500 if match_id == 0 else 140)
    ]

    def sample_frames(fraction: float) -> list[dict]:
        return [row for row in all_frames if rng.random() < fraction]

    def duplicate_and_shuffle(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    def make_action(row: dict, side: str) -> dict:
        repeated_command = rules.COMMANDS[row["seq"] // 90 % 3]
        action = (
            repeated_command
            if side == "2P" and rng.random() < 0.99
            else rng.choice([*rules.COMMANDS * 2, "RESET", "none", "", None])
        )
        delay = timedelta(
            microseconds=rng.choice(
                [-1, 0, 10**6, 10**6 + 1, *rng.sample(range(40_000), 8)]
            )
        )
        return make_reply(
            row["seq"],
            side,
            action,
            match_id=row["match_id"],
            ts=row["ts"] and row["ts"] + delay,
        )

    def make_key_press(row: dict, side: str) -> dict:
        keys = rng.choices(
            [*rules.KEYS_1P_AGENT, *rules.KEYS_1P_LOCAL, *rules.KEYS_2P, "A", None],
            k=rng.randrange(4),
        )
        keyboard_state = {
            "keymap": rng.choice(["agent", "local", "Local"]),
            "pressed": rng.choice([keys, keys, None]),
        }
        return {
            "match_id": row["match_id"],
            "seq": row["seq"],
            "side": side,
        } | keyboard_state

    def maybe_truncate(text: str) -> str:
        return text if rng.random() < 0.9 else text[: rng.randrange(len(text))]

    agent_names = [
        "rf",
        "rf",
        "rule",
        "rule",
        "Rule",
        "bot Ａ",
        "bot \U0001f3d3",
        "",
        None,
    ]
    setting_choices = {
        "difficulty": ["HARD", "HARD", "HARD", "EASY", "NORMAL", "hard", None],
        "game_over_score": [None, 0, 0, 1, 2, 3, -1, INT_MIN, 16],
        "init_vel": [None, 7, 7, 8, INT_MAX],
        "fps": [None, 60, 60, 30],
        "agent_1p": agent_names,
        "agent_2p": agent_names,
    }
    long_match_settings = settings(0, difficulty="HARD", game_over_score=45)
    other_settings = [
        settings(
            i, **{name: rng.choice(values) for name, values in setting_choices.items()}
        )
        for i in range(3, 290)
    ]
    scene_frames = sample_frames(0.1) + [
        row | {"status": rng.choice([rules.ALIVE, rules.DRAW])}
        for row in sample_frames(0.05)
    ]
    sides = ("1P", "2P", "3P")
    actions = [
        make_action(row, side)
        for side, fraction in zip(sides, (0.9, 1, 0.02))
        for row in sample_frames(fraction)
    ]
    key_presses = [
        make_key_press(row, side) for side in sides for row in sample_frames(0.1)
    ]
    # Matches whose only logged activity is a single row from one side.
    actions += [
        make_action(frame(0, match_id=40), "1P"),
        make_action(frame(0, match_id=41), "3P"),
    ]
    key_presses += [make_key_press(frame(0, match_id=42), "2P")]
    single_frame = frame(0, match_id=43, ts=None, status=rules.DRAW)
    return {
        "match_settings": [long_match_settings, *other_settings],
        "frames": duplicate_and_shuffle(
            [
                single_frame,
                *[row for row in sample_frames(0.98) if row["match_id"] != 29],
            ]
        ),
        "actions": duplicate_and_shuffle(actions),
        "key_presses": duplicate_and_shuffle(key_presses),
        "scene_lines": make_line_rows(
            [
                maybe_truncate(make_json_line(row))
                for row in duplicate_and_shuffle(scene_frames)
            ]
        ),
        "training_lines": [
            line | {"side": rng.choice(sides)}
            for line in make_line_rows(
                [
                    maybe_truncate(
                        make_csv_line(row, rng.choice([*rules.COMMANDS, ""]))
                    )
                    for row in duplicate_and_shuffle(sample_frames(0.2))
                ]
            )
        ],
        "replays": duplicate_and_shuffle(
            [_make_dirty_screen(rng, row) for row in sample_frames(0.1)]
        ),
        "result_docs": rng.sample(
            [_make_dirty_document(rng, doc_id) for doc_id in range(500)], 500
        ),
    }
