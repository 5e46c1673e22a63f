"""Game constants. Lengths are in pixels, the y axis points down and positions refer to top-left corners."""

from dataclasses import dataclass

# Players: 1P defends the bottom of the court, 2P the top.
SIDES = ("1P", "2P")

# Frame statuses. Every status except ALIVE ends a round.
ALIVE = "GAME_ALIVE"
WIN = {"1P": "GAME_1P_WIN", "2P": "GAME_2P_WIN"}
DRAW = "GAME_DRAW"
OUTCOMES = (WIN["1P"], WIN["2P"], DRAW)

# Values used in match results.
FINISHED = "FINISH"
MATCH_WON = "GAME_PASS"
MATCH_LOST = "GAME_OVER"
NO_WINNER = "No one"

# Commands, in class label order. RESET is the reply to a round's last frame and is not a command.
MOVE_LEFT = "MOVE_LEFT"
MOVE_RIGHT = "MOVE_RIGHT"
NONE = "NONE"
SERVE_TO_LEFT = "SERVE_TO_LEFT"
SERVE_TO_RIGHT = "SERVE_TO_RIGHT"
COMMANDS = (MOVE_LEFT, MOVE_RIGHT, NONE, SERVE_TO_LEFT, SERVE_TO_RIGHT)
MOVES = (MOVE_LEFT, MOVE_RIGHT)
SERVES = (SERVE_TO_LEFT, SERVE_TO_RIGHT)
RESET = "RESET"

# Keyboard layouts. When several keys are held, the first one listed takes precedence.
KEYS_1P_AGENT = {
    "UP": SERVE_TO_LEFT,
    "DOWN": SERVE_TO_RIGHT,
    "LEFT": MOVE_LEFT,
    "RIGHT": MOVE_RIGHT,
}
KEYS_1P_LOCAL = {
    "PERIOD": SERVE_TO_LEFT,
    "SLASH": SERVE_TO_RIGHT,
    "LEFT": MOVE_LEFT,
    "RIGHT": MOVE_RIGHT,
}
KEYS_2P = {"q": SERVE_TO_LEFT, "e": SERVE_TO_RIGHT, "a": MOVE_LEFT, "d": MOVE_RIGHT}

# Dimensions and positions of the court and its objects.
COURT_WIDTH, COURT_HEIGHT = 200, 500
PADDLE_WIDTH, PADDLE_HEIGHT = 40, 10
BLOCKER_WIDTH, BLOCKER_HEIGHT = 30, 20
BALL_SIZE = 10
PADDLE_Y = {"1P": 420, "2P": 70}
PADDLE_START_X = 80
BLOCKER_Y = 240
BLOCKER_SPAWN_XS = range(-400, -200, 20)
SCREEN_OFFSET_X = 400
PARKED_BLOCKER_Y = 1000

# Motion, in pixels per frame, and timing, in frames.
PADDLE_SPEED = 5
BLOCKER_SPEED = 5
SLICE_BOOST = 3
DRAW_SPEED = 40
SPEEDUP_PERIOD = 100
FORCED_SERVE_FRAME = 150

# Match settings: allowed values, inclusive ranges and defaults.
EASY, NORMAL, HARD = "EASY", "NORMAL", "HARD"
DIFFICULTIES = (EASY, NORMAL, HARD)
SETTING_RANGES = {"game_over_score": (1, 15), "init_vel": (1, 30)}
SETTING_DEFAULTS = {
    "difficulty": NORMAL,
    "game_over_score": 3,
    "init_vel": 7,
    "fps": 60,
}

# Default agent names for the learned agent and the rule baseline.
LEARNED_AGENT = "rf"
BASELINE_AGENT = "rule"


def _half(length):
    return length // 2 if isinstance(length, int) else (length / 2).cast("int")


@dataclass(frozen=True)
class Rules:
    """Game parameters that can change between releases. Fields that vary per row hold Columns instead of ints."""

    court_width: int = COURT_WIDTH
    court_height: int = COURT_HEIGHT
    paddle_width: int = PADDLE_WIDTH
    paddle_height: int = PADDLE_HEIGHT
    paddle_y_1p: int = PADDLE_Y["1P"]
    paddle_y_2p: int = PADDLE_Y["2P"]
    paddle_speed: int = PADDLE_SPEED
    blocker_width: int = BLOCKER_WIDTH
    blocker_height: int = BLOCKER_HEIGHT
    blocker_speed: int = BLOCKER_SPEED
    ball_size: int = BALL_SIZE
    slice_boost: int = SLICE_BOOST
    draw_speed: int = DRAW_SPEED
    speedup_period: int = SPEEDUP_PERIOD

    def __post_init__(self):
        for name, value in vars(self).items():
            if isinstance(value, int) and value < (
                min_value := 0 if name == "slice_boost" else 1
            ):
                raise ValueError(f"{name} must be at least {min_value}.")

    @property
    def ball_max_x(self) -> int:
        return self.court_width - self.ball_size

    @property
    def paddle_max_x(self) -> int:
        return self.court_width - self.paddle_width

    @property
    def blocker_max_x(self) -> int:
        return self.court_width - self.blocker_width

    @property
    def midcourt_ball_x(self) -> int:
        return _half(self.ball_max_x)

    @property
    def paddle_centre(self) -> int:
        return _half(self.paddle_width)

    @property
    def centred_ball_offset(self) -> int:
        return self.paddle_centre - _half(self.ball_size)

    @property
    def paddle_y(self) -> dict[str, int]:
        return {"1P": self.paddle_y_1p, "2P": self.paddle_y_2p}

    @property
    def ball_rest_y(self) -> dict[str, int]:
        return {
            "1P": self.paddle_y_1p - self.ball_size,
            "2P": self.paddle_y_2p + self.paddle_height,
        }

    @property
    def ball_out_y(self) -> dict[str, int]:
        return {
            "1P": self.paddle_y_1p + self.paddle_height,
            "2P": self.paddle_y_2p - self.ball_size,
        }


CURRENT = Rules()

# Constants derived from the geometry.
BALL_MAX_X = CURRENT.ball_max_x
PADDLE_MAX_X = CURRENT.paddle_max_x
BLOCKER_MAX_X = CURRENT.blocker_max_x
CENTRED_BALL_OFFSET = CURRENT.centred_ball_offset
BALL_REST_Y = CURRENT.ball_rest_y
BALL_OUT_Y = CURRENT.ball_out_y
