"""K-means clustering of agent play styles and miss patterns."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylab import rules
from rallylab.functions.numbers import clamp, wide
from rallylab.operators.landing import CLIP_FRAMES
from rallylab.operators.rounds import ROUND_KEY
from rallylab.workspace import materialize

_POINTS_PER_TASK = 500_000
_MAX_ITERATIONS = 2_000
_MAX_SEEDS = 20
_HALF_COURT_WIDTH = rules.COURT_WIDTH / 2


def kmeans(
    points_df: DataFrame, feature_cols: Sequence[str], num_clusters: int
) -> tuple[DataFrame, list[list[float]]]:
    """Add each row's ``cluster`` and its ``distance`` from the centroid, and return the result with the centroids.

    Produces ``num_clusters`` non-empty clusters, or one per distinct point if there are fewer distinct points.
    The result is deterministic for a given input.
    """
    points_df = materialize(points_df)
    num_rows, num_distinct = points_df.agg(
        F.count("*"), F.count_distinct(*feature_cols)
    ).first()
    if num_distinct < 2:
        centroids = [list(point) for point in points_df.select(*feature_cols).take(1)]
        return (
            points_df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)}),
            centroids,
        )

    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    sorted_df = points_df.repartition(
        1 + num_rows // _POINTS_PER_TASK, *points_df.columns
    ).sortWithinPartitions(*feature_cols)
    k = min(num_clusters, num_distinct)
    for seed in range(_MAX_SEEDS):
        estimator = KMeans(
            k=k,
            seed=seed,
            initSteps=2 + seed,
            maxIter=_MAX_ITERATIONS,
            tol=0.0,
            predictionCol="cluster",
        )
        model = estimator.fit(assembler.transform(sorted_df))
        if (
            model.summary.numIter < _MAX_ITERATIONS
            and sum(size > 0 for size in model.summary.clusterSizes) == k
        ):
            break
    else:
        raise RuntimeError(
            f"k-means did not settle, or left a cluster empty, with each of {_MAX_SEEDS} seeds."
        )

    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroid = [F.lit(list(axis))[F.col("cluster")] for axis in zip(*centroids)]
    distance = F.sqrt(
        sum(
            F.pow(F.col(name) - value, 2) for name, value in zip(feature_cols, centroid)
        )
    )
    return (
        model.transform(assembler.transform(points_df))
        .drop("features")
        .withColumn("distance", distance),
        centroids,
    )


def cluster_play_styles(runs_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster agents by how often they move, switch commands and reverse direction, based on their command runs."""
    move_replies = F.when(
        F.col("action").isin(*rules.MOVES), F.col("replies")
    ).otherwise(0)
    shares = {
        "move_share": F.sum(move_replies) / F.sum("replies"),
        "switch_share": F.sum("runs") / F.sum("replies"),
        "reversal_share": F.sum("reversals") / F.sum("runs"),
    }
    agent_features_df = runs_df.groupBy("agent").agg(
        *[share.alias(name) for name, share in shares.items()]
    )
    clustered_df, _ = kmeans(agent_features_df, list(shares), num_clusters)
    return clustered_df.withColumnRenamed("cluster", "style_cluster")


def _value_at_nearest_frame(frames_left: int, value: Column) -> Column:
    """Aggregate a clip to its ``value`` at the logged frame nearest ``frames_left``. Ties go to the earlier frame."""
    return F.min_by(value, F.abs(F.col("frames_left") - frames_left - 0.25))


def _miss_features() -> dict[str, Column]:
    """Return the feature aggregates for one clip, normalized to roughly unit scale and invariant to left-right mirroring."""
    paddle_x = wide("platform_x") + rules.CENTRED_BALL_OFFSET
    final_ball_x = _value_at_nearest_frame(0, F.col("ball_x"))
    start_gap = final_ball_x - _value_at_nearest_frame(CLIP_FRAMES, paddle_x)
    end_gap = final_ball_x - _value_at_nearest_frame(0, paddle_x)
    pixel_features = {
        "start_gap": F.abs(start_gap),
        "end_gap": end_gap * F.when(start_gap < 0, -1).otherwise(1),
        "paddle_range": F.max(paddle_x) - F.min(paddle_x),
        "off_centre": F.abs(final_ball_x - rules.BALL_MAX_X / 2),
    }
    scaled_features = {
        name: clamp(value / _HALF_COURT_WIDTH, -2.0, 2.0)
        for name, value in pixel_features.items()
    }
    # Human players have no logged replies, so estimate their move share from the paddle's range.
    reply_move_share = F.avg(F.col("action").isin(*rules.MOVES).cast("int"))
    estimated_move_share = clamp(
        pixel_features["paddle_range"] / (CLIP_FRAMES * rules.PADDLE_SPEED), 0.0, 1.0
    )
    return scaled_features | {
        "move_share": F.coalesce(reply_move_share, estimated_move_share)
    }


def _label_pattern(centroid: dict[str, float]) -> str:
    """Build a human-readable label for a miss pattern from its centroid."""
    if centroid["paddle_range"] < 0.15:
        miss_type = "stood still"
    elif centroid["end_gap"] < 0:
        miss_type = "overshot"
    elif centroid["end_gap"] > centroid["start_gap"]:
        miss_type = "moved away"
    else:
        miss_type = "fell short"
    start_px, moved_px, missed_px = (
        round(abs(centroid[name]) * _HALF_COURT_WIDTH)
        for name in ("start_gap", "paddle_range", "end_gap")
    )
    location = "near a wall" if centroid["off_centre"] > 0.55 else "in midcourt"
    return f"{miss_type} {location}: started {start_px} px away, moved {moved_px}, missed by {missed_px}"


def cluster_miss_patterns(clips_df: DataFrame, num_patterns: int = 6) -> DataFrame:
    """Cluster all misses by the trajectories leading up to them, and count each agent's misses per pattern.

    ``share`` is the pattern's fraction of the agent's misses. ``lift`` divides that by its share across all agents: a
    value well above 1 indicates an agent-specific weakness, not a generally hard shot. Each row has one example round.
    """
    features = _miss_features()
    grouped_clips = clips_df.where(F.col("agent").isNotNull()).groupBy(
        *ROUND_KEY, "agent"
    )
    clustered_df, centroids = kmeans(
        grouped_clips.agg(*[value.alias(name) for name, value in features.items()]),
        list(features),
        num_patterns,
    )
    cluster_sizes = dict(clustered_df.groupBy("cluster").count().collect())
    labels = F.lit(
        [_label_pattern(dict(zip(features, centroid))) for centroid in centroids]
    ).cast("array<string>")
    overall_shares = F.lit(
        [
            cluster_sizes[pattern] / sum(cluster_sizes.values())
            for pattern in sorted(cluster_sizes)
        ]
    ).cast("array<double>")

    agent_patterns_df = clustered_df.groupBy(
        "agent", F.col("cluster").alias("pattern")
    ).agg(
        F.count("*").alias("misses"),
        (F.avg(F.abs("end_gap")) * _HALF_COURT_WIDTH).alias("mean_miss_distance"),
        F.min(F.struct("distance", *ROUND_KEY)).alias("example"),
    )
    share = F.col("misses") / F.sum("misses").over(Window.partitionBy("agent"))
    return agent_patterns_df.select(
        "agent",
        "pattern",
        F.get(labels, F.col("pattern")).alias("description"),
        "misses",
        share.alias("share"),
        (share / F.get(overall_shares, F.col("pattern"))).alias("lift"),
        "mean_miss_distance",
        *[F.col(f"example.{name}").alias(f"example_{name}") for name in ROUND_KEY],
    )
