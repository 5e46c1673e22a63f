"""Feature extraction from raw frames, implemented as an MLlib pipeline stage so that it is saved with the model."""

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.operators.examples import with_features


class FrameFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the eight feature columns to frames. Training-time params, including defaults, are saved with the model.

    Unless ``blockerAsLogged`` is set, the blocker is only used where ``difficulty`` is HARD. If that column is
    missing, the logged blocker values are used as is, since the game itself only reports a blocker in HARD matches.
    """

    side = Param(
        Params._dummy(),
        "side",
        "1P or 2P; if unset, that in the column side",
        TypeConverters.toString,
    )
    courtWidth = Param(
        Params._dummy(),
        "courtWidth",
        "distance between the side walls",
        TypeConverters.toInt,
    )
    courtHeight = Param(
        Params._dummy(),
        "courtHeight",
        "distance between the end walls",
        TypeConverters.toInt,
    )
    paddleYs = Param(
        Params._dummy(),
        "paddleYs",
        "where the ball lands for 1P and 2P",
        TypeConverters.toListInt,
    )
    blockerAsLogged = Param(
        Params._dummy(),
        "blockerAsLogged",
        "ignore the difficulty",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            courtWidth=rules.COURT_WIDTH,
            courtHeight=rules.COURT_HEIGHT,
            paddleYs=[rules.PADDLE_Y[side] for side in rules.SIDES],
            blockerAsLogged=False,
        )
        self._set(**params)

    def for_side(self, side: str | None) -> "FrameFeatures":
        """Return a copy of this transformer for ``side``. With None, the copy reads each row's ``side`` column."""
        params = {
            param.name: value
            for param, value in self.extractParamMap().items()
            if param.name != "side"
        }
        return FrameFeatures(**params, side=side) if side else FrameFeatures(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        get_param = self.getOrDefault
        paddle_y_1p, paddle_y_2p = get_param("paddleYs")
        game = rules.Rules(
            get_param("courtWidth"),
            get_param("courtHeight"),
            paddle_y_1p=paddle_y_1p,
            paddle_y_2p=paddle_y_2p,
        )
        df = (
            dataset.withColumn("side", F.lit(get_param("side")))
            if self.isSet("side")
            else dataset
        )
        blocker_as_logged = (
            get_param("blockerAsLogged") or "difficulty" not in df.columns
        )
        return with_features(df, game=game, blocker_as_logged=blocker_as_logged)
