"""Models that predict shot outcomes: the ball's landing position and the probability of a miss."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.court import predict_ball_x, frames_to_paddle, vertical_speed
from rallylab.functions.numbers import clamp, wide
from rallylab.operators.examples import FEATURE_INPUTS, TRAIN, with_features, with_split
from rallylab.operators.landing import TRAJECTORY, approaches
from rallylab.operators.shots import shot_result_in, extract_shots
from rallylab.workspace import cached, run_concurrently, materialize


def _is_blocker_ahead() -> Column:
    """Return 1 if there is a blocker and the ball has not yet passed it vertically, else 0."""
    is_ahead = (wide("blocker_y") - F.col("ball_y")) * F.signum(
        "ball_vy"
    ) > -rules.BLOCKER_HEIGHT
    return ((F.col("blocker_y") != 0) & is_ahead).cast("double")


def _landing_features() -> dict[str, Column]:
    """Return linear correction terms for the landing formula, all derived from the eight base features."""
    size_adjusted_x = predict_ball_x(frames_to_paddle())
    return {
        "size_shift": size_adjusted_x - F.col("pred_landing_x"),
        "centre_pull": rules.BALL_MAX_X / 2 - size_adjusted_x,
        "blocker_pull": _is_blocker_ahead() * (rules.BALL_MAX_X / 2 - size_adjusted_x),
        "blocker_drag": _is_blocker_ahead() * (F.col("ball_x") - size_adjusted_x),
    }


def evaluate_landing_models(frames: DataFrame, settings: DataFrame) -> DataFrame:
    """Fit a landing position model per side, and report its RMSE alongside that of the landing formula.

    The model is a ridge regression on the formula's residual, fitted in a single pass. All-zero coefficients
    reproduce the formula, so the model cannot be worse than the formula on the training set.
    """
    features = _landing_features()
    approaches_df = approaches(
        frames, settings, *[name for name in FEATURE_INPUTS if name not in TRAJECTORY]
    )
    examples = with_split(with_features(approaches_df)).select(
        "side",
        "split",
        (F.col("arrival_x") - F.col("pred_landing_x")).alias("label"),
        *[column.alias(name) for name, column in features.items()],
    )

    def fit_side(side: str) -> PipelineModel:
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LinearRegression(regParam=0.01),
        ]
        return Pipeline(stages=stages).fit(train_df.where(F.col("side") == side))

    with cached(examples):
        train_df = examples.where(F.col("split") == TRAIN)
        sides = [row.side for row in train_df.select("side").distinct().collect()]
        scored_df = examples.where(F.col("side").isin(*sides)).withColumn(
            "correction", F.lit(0.0)
        )
        for side, model in zip(
            sides, run_concurrently(frames.sparkSession, fit_side, sides)
        ):
            correction = F.when(F.col("side") == side, F.col("prediction")).otherwise(
                F.col("correction")
            )
            scored_df = (
                model.transform(scored_df)
                .withColumn("correction", correction)
                .drop("features", "prediction")
            )
        return materialize(
            scored_df.groupBy("side", "split").agg(
                F.count("*").alias("examples"),
                F.sqrt(F.avg(F.pow("label", 2))).alias("formula_rmse"),
                F.sqrt(F.avg(F.pow(F.col("label") - F.col("correction"), 2))).alias(
                    "model_rmse"
                ),
            )
        )


def _risk_features() -> dict[str, Column]:
    """Return shot difficulty features derived from the receiver's eight base features.

    Each feature is clamped to limit the effect of outliers in the logs.
    """
    frames_left = frames_to_paddle("receiver")
    arrival_x = predict_ball_x(frames_left)
    distance = F.abs(arrival_x - F.col("platform_x") - rules.CENTRED_BALL_OFFSET)
    features = {
        "distance": distance,
        "out_of_reach": distance - frames_left * rules.PADDLE_SPEED,
        "off_centre": F.abs(arrival_x - rules.BALL_MAX_X / 2),
        "formula_error": F.abs(arrival_x - F.col("pred_landing_x")),
        "off_ball": F.abs(
            wide("ball_x") - F.col("platform_x") - rules.CENTRED_BALL_OFFSET
        ),
        "pace": vertical_speed(),
        "spin": F.abs(wide("ball_vx")) - vertical_speed(),
        "blocker_ahead": _is_blocker_ahead(),
        "unmoved": (F.col("platform_x") == rules.PADDLE_START_X).cast("double"),
        "at_bottom": (F.col("receiver") == "1P").cast("double"),
    }
    return {
        name: clamp(column, 0, rules.COURT_WIDTH) for name, column in features.items()
    }


def miss_risks(frames: DataFrame, settings: DataFrame) -> DataFrame:
    """Estimate each shot's miss probability with a logistic regression on the frame in which it was hit."""
    features = _risk_features()
    shots_df = extract_shots(
        frames, settings, "live", "difficulty", *FEATURE_INPUTS
    ).where(shot_result_in("RETURNED", "WON") & F.col("live"))
    output_columns = ["match_id", "seq", "receiver", "split", "missed"]
    labelled_df = with_split(with_features(shots_df, "receiver")).withColumns(
        {"missed": shot_result_in("WON"), **features}
    )
    examples = materialize(labelled_df.select(*output_columns, *features))

    train_df = examples.where(F.col("split") == TRAIN).withColumn(
        "label", F.col("missed").cast("double")
    )
    if train_df.select("missed").distinct().count() < 2:
        return examples.select(
            *output_columns, F.lit(None).cast("double").alias("risk")
        )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    return model.transform(examples).select(
        *output_columns, vector_to_array("probability")[1].alias("risk")
    )
