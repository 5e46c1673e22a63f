"""Jobs for model training, inference and evaluation.

Training jobs take ``model_dir``, the output directory, and ``forest``, the :class:`ForestSettings`. Inference-only
jobs load models from ``model_dir``. If it is omitted, they reuse the models that :func:`train_side_policies` saved
for the same data earlier in the same Spark application, training them first if none exist.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab.functions.clock import utc_date
from rallylab.functions.court import is_live
from rallylab.learning import (
    anomalies,
    clusters,
    drift,
    experiments,
    forests,
    outcomes,
    policies,
    reports,
)
from rallylab.learning.collected import (
    collected_examples,
    default_store,
    examples_and_models,
    saved_models,
)
from rallylab.learning.forests import Examples, ForestSettings
from rallylab.learning.store import ModelStore
from rallylab.operators import examples, landing, replies
from rallylab.operators.relational import estimate_num_partitions, repartition_if_small
from rallylab.operators.sequences import deduplicate_by_seq
from rallylab.operators.settings import (
    AGENT_COLUMNS,
    with_agent_name,
    select_settings_for_log,
    with_settings_skew_safe,
)
from rallylab.rules import LEARNED_AGENT
from rallylab.sources import training_csv
from rallylab.sources.catalog import read_table, read_tables
from rallylab.sources.tables import VersionedFolder, publish
from rallylab.workspace import materialize, run_folder


def train_side_policies(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    csv_1p: str | None = None,
    csv_2p: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save one forest per side on the collected CSV lines, and report the saved models' accuracy.

    Reads the files at ``csv_1p`` and ``csv_2p`` if given, otherwise the ``training_lines`` table.
    """
    if (csv_1p or csv_2p) and not model_dir:
        raise ValueError("Give a model_dir for models that are trained on CSV files.")
    dataset = Examples(collected_examples(spark, data_dir, csv_1p, csv_2p))
    store = (
        ModelStore(spark, model_dir)
        if model_dir
        else default_store(spark, data_dir, forest)
    )
    store.save(forests.fit(dataset, forest))
    return reports.accuracy(dataset.rows, store.load_forests(), "side", "split")


def train_from_match_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run the end-to-end training pipeline: export agent and human play as CSV datasets, then train and save models.

    A rerun with the same ``out_dir`` reuses any completed datasets and models.
    """
    frames, actions, key_presses, settings = read_tables(
        spark, data_dir, "frames", "actions", "key_presses", "match_settings"
    )
    run_dir = run_folder(spark, out_dir)
    datasets_dir = f"{run_dir}/datasets"
    store = ModelStore(spark, f"{run_dir}/models")

    if not VersionedFolder(spark, datasets_dir).versions():
        labelled = examples.label_with_replies(
            frames,
            actions,
            replies.key_presses_to_replies(key_presses),
            tasks=estimate_num_partitions(frames),
        )
        training_csv.write_datasets(labelled, datasets_dir)
    required_columns = ("match_id", "seq", "side", "action", *examples.FEATURE_INPUTS)
    csv_df = materialize(
        training_csv.read_datasets(spark, datasets_dir).select(*required_columns)
    )
    dataset = Examples(
        examples.with_difficulty_and_split(csv_df, settings, log=csv_df), split_by=()
    )
    matches = examples.with_split(csv_df.select("match_id", "side").distinct())
    match_counts = matches.groupBy("side", "split").agg(
        F.count("*").alias("match_count")
    )

    if not store.exists():
        store.save(forests.fit(dataset, forest))
    return match_counts.join(
        reports.accuracy(dataset.rows, store.load_forests(), "side", "split"),
        ["side", "split"],
    )


def _build_baseline_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    frames, settings = read_tables(spark, data_dir, "frames", "match_settings")
    labelled = examples.label_with_rule(
        frames, columns=examples.RULE_INPUTS, tasks=estimate_num_partitions(frames)
    )
    split_df = examples.with_difficulty_and_split(labelled, settings, log=frames)
    return split_df.select(
        "match_id",
        "side",
        "bucket",
        "split",
        "difficulty",
        *examples.FEATURE_INPUTS,
        "action",
    )


def imitate_rule_baseline(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save forests that imitate the rule baseline's commands, and report their accuracy per difficulty."""
    dataset = Examples(
        _build_baseline_examples(spark, data_dir), "difficulty", split_by=()
    )
    store = ModelStore(spark, run_folder(spark, model_dir))
    store.save(forests.fit(dataset, forest))
    return reports.accuracy(
        dataset.rows, store.load_forests(), "side", "split", "difficulty"
    )


def policy_learning_curve(
    spark: SparkSession,
    data_dir: str,
    bucket_limits: tuple[int, ...] = (5, 20, 80),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute accuracy on the baseline's commands by training set size, to show whether more matches would help."""
    return experiments.compute_learning_curve(
        _build_baseline_examples(spark, data_dir), forest, bucket_limits
    )


def retrain_and_replace_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on the earlier half of the collected data, retrain on all of it to replace the models, and score both."""
    store = ModelStore(spark, run_folder(spark, model_dir))
    return experiments.retrain(collected_examples(spark, data_dir), store, forest)


def training_reproducibility(
    spark: SparkSession, data_dir: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Check that training twice with the same data and seed gives nearly the same validation accuracy."""
    return experiments.check_reproducibility(
        Examples(collected_examples(spark, data_dir)), forest
    )


def landing_feature_ablation(
    spark: SparkSession, data_dir: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Measure the contribution of the predicted landing point feature by training each side with and without it."""
    return experiments.run_landing_ablation(
        Examples(collected_examples(spark, data_dir)), forest
    )


def tune_policy_forest(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    tree_counts: tuple[int, ...] = (20, 200),
    depths: tuple[int, ...] = (5, 10, 30),
) -> DataFrame:
    """Select and save the smallest forest per side with near-best accuracy, to keep inference latency low."""
    report, selected_models = experiments.tune_hyperparameters(
        Examples(collected_examples(spark, data_dir)),
        ForestSettings(),
        tree_counts,
        depths,
    )
    ModelStore(spark, run_folder(spark, model_dir)).save(selected_models)
    return report


def predict_frame_actions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each side's command for every logged frame with the saved models, and write the predictions."""
    models = saved_models(spark, data_dir, model_dir).load_forests()
    frames, settings = read_tables(spark, data_dir, "frames", "match_settings")
    deduplicated = deduplicate_by_seq(
        frames,
        *examples.FEATURE_INPUTS,
        is_live().alias("live"),
        tasks=estimate_num_partitions(frames),
    )
    log_settings = select_settings_for_log(settings, frames, "difficulty")
    commands = policies.predict_actions_by_state(
        with_settings_skew_safe(deduplicated, log_settings, "difficulty", log=frames),
        models,
    )
    return publish(commands, f"{run_folder(spark, out_dir)}/commands")


def label_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Apply the saved pipelines to raw frames without match settings, and write the predictions as a commands table.

    The blocker position is used as logged. The output can be collected as training data like any other agent's replies.
    """
    models = saved_models(spark, data_dir, model_dir).load_forests()
    raw_frames = read_table(spark, data_dir, "frames")
    frames = deduplicate_by_seq(
        raw_frames,
        *examples.FEATURE_INPUTS,
        "status",
        tasks=estimate_num_partitions(raw_frames),
    )
    return publish(
        policies.predict_with_pipelines(
            repartition_if_small(materialize(frames)), models
        ),
        f"{run_folder(spark, out_dir)}/commands",
    )


def policy_voting_effort(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report how many trees the saved models evaluate before voting can exit early, and the accuracy at that point."""
    return reports.compute_early_exit_stats(
        *examples_and_models(spark, data_dir, model_dir)
    )


def policy_confusion_matrix(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix of each side's saved model on the train and validation splits."""
    return reports.compute_confusion_matrix(
        *examples_and_models(spark, data_dir, model_dir)
    )


def policy_feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the eight features by importance for each side's saved model."""
    return reports.compute_feature_importance(
        *examples_and_models(spark, data_dir, model_dir)
    )


def policy_agreement_by_agent(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure agreement between the saved models and each agent's logged replies, to show whose play they resemble."""
    frames, actions, settings = read_tables(
        spark, data_dir, "frames", "actions", "match_settings"
    )
    labelled = examples.label_with_replies(
        frames, actions, columns=examples.FEATURE_INPUTS
    )
    agent_examples = with_agent_name(
        with_settings_skew_safe(
            labelled, settings, "difficulty", *AGENT_COLUMNS, log=frames
        )
    )
    return reports.compute_agreement(
        agent_examples,
        saved_models(spark, data_dir, model_dir).load_forests(),
        "agent",
        "side",
        "difficulty",
    )


def monitor_feature_drift(
    spark: SparkSession, data_dir: str, learned_agent: str = LEARNED_AGENT
) -> DataFrame:
    """Measure the learned agent's daily feature drift against its training set, to indicate when to retrain."""
    frames, settings = read_tables(spark, data_dir, "frames", "match_settings")
    timestamped_frames = examples.filter_live_frames(frames).where(
        F.col("ts").isNotNull()
    )
    features_df = examples.build_frame_features(
        timestamped_frames,
        settings,
        utc_date("ts").alias("play_date"),
        with_settings=AGENT_COLUMNS,
    )
    train_df = examples.with_split(collected_examples(spark, data_dir)).where(
        F.col("split") == examples.TRAIN
    )
    observed_df = with_agent_name(features_df).where(F.col("agent") == learned_agent)
    return drift.compute_feature_drift(examples.with_features(train_df), observed_df)


def learn_landing_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of the actual landing point, and compare its error with that of the wall-reflection formula."""
    return outcomes.evaluate_landing_models(
        *read_tables(spark, data_dir, "frames", "match_settings")
    )


def predict_miss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability that each shot is missed, given the game state when it was hit."""
    return outcomes.miss_risks(
        *read_tables(spark, data_dir, "frames", "match_settings")
    )


def agent_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents by playing style, to help choose diverse opponents for evaluation."""
    return clusters.cluster_play_styles(
        replies.command_runs_per_agent(
            *read_tables(spark, data_dir, "actions", "match_settings")
        )
    )


def discover_miss_patterns(
    spark: SparkSession, data_dir: str, patterns: int = 6
) -> DataFrame:
    """Cluster the clips preceding misses into recurring failure modes, and report them per agent."""
    clips = landing.clips_before_misses(
        *read_tables(spark, data_dir, "frames", "actions", "match_settings")
    )
    return clusters.cluster_miss_patterns(clips, patterns)


def flag_anomalous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag matches where an agent's play or timing deviates from its norm, e.g. after loading the wrong model."""
    logs = read_tables(
        spark, data_dir, "frames", "actions", "key_presses", "match_settings"
    )
    return anomalies.detect_anomalous_matches(*logs)
