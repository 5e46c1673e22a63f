"""Jobs that build training data from logs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from rallylab import rules
from rallylab.functions.commands import rule_command
from rallylab.operators import (
    agents,
    examples,
    landing,
    recordings,
    releases,
    replies,
    vectorised,
)
from rallylab.operators.relational import estimate_num_partitions
from rallylab.sources import buckets, imported, plain_csv, training_csv
from rallylab.sources.catalog import read_table, read_tables
from rallylab.sources.tables import publish, read_published
from rallylab.workspace import cached, materialize, run_folder


def _save_datasets(labelled: DataFrame, out_dir: str | None) -> DataFrame:
    path = f"{run_folder(labelled.sparkSession, out_dir)}/datasets"
    training_csv.write_datasets(labelled, path)
    return training_csv.read_datasets(labelled.sparkSession, path)


def collect_training_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    commands_dir: str | None = None,
) -> DataFrame:
    """Label live frames with the agents' replies and write one CSV training set per side.

    To use the replies generated by an agent or policy job instead, set ``commands_dir`` to that job's ``out_dir``.
    """
    actions = (
        read_published(spark, f"{commands_dir}/commands")
        if commands_dir
        else read_table(spark, data_dir, "actions")
    )
    frames = read_table(spark, data_dir, "frames")
    return _save_datasets(
        examples.label_with_replies(
            frames, actions, tasks=estimate_num_partitions(frames)
        ),
        out_dir,
    )


def _add_to_store(
    spark: SparkSession, data_dir: str, store_dir: str | None, count: int = 0
) -> buckets.BucketedLogs:
    logs = dict(
        zip(buckets.LOG_TABLES, read_tables(spark, data_dir, *buckets.LOG_TABLES))
    )
    return buckets.store_logs(run_folder(spark, store_dir), count, **logs)


def bucket_logs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    bucket_count: int = 0,
) -> DataFrame:
    """Append the logs to a store bucketed by match and chunk, and return the store's reply coverage.

    A new store is created with ``bucket_count`` buckets; 0 derives the count from the size of this first batch.
    """
    store = _add_to_store(spark, data_dir, store_dir, bucket_count)
    return replies.compute_reply_coverage(*map(store.read, buckets.LOG_TABLES))


def compact_bucketed_logs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    bucket_count: int = 0,
) -> DataFrame:
    """Compact a bucketed store without a shuffle: merge its batches, deduplicate rows and split oversized buckets.

    The compacted store has ``bucket_count`` buckets; 0 derives the count from its current size. If ``store_dir`` is
    omitted, the logs are first loaded into a new store. Returns row counts per log and match, before and after.
    """
    store = (
        buckets.BucketedLogs(spark, store_dir)
        if store_dir
        else _add_to_store(spark, data_dir, None)
    )
    return store.sizes("rows_before").join(
        store.compact(bucket_count).sizes("rows_after"), ["log", "match_id"], "left"
    )


def collect_bucketed_training_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Write the same training sets as :func:`collect_training_data` from bucketed logs, without a shuffle.

    ``store_dir`` is a store written by :func:`bucket_logs`. If omitted, the logs are first loaded into a new store.
    """
    if store_dir:
        store = buckets.BucketedLogs(spark, store_dir)
    else:
        frames, actions = read_tables(spark, data_dir, "frames", "actions")
        store = buckets.store_logs(
            run_folder(spark, None), frames=frames, actions=actions
        )
    return _save_datasets(
        examples.label_with_replies(store.read("frames"), store.read("actions")),
        out_dir,
    )


def collect_manual_training_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label live frames with human players' keyboard commands and write one CSV training set per side."""
    frames, key_presses = read_tables(spark, data_dir, "frames", "key_presses")
    keyboard_replies = replies.key_presses_to_replies(key_presses)
    return _save_datasets(
        examples.label_with_replies(
            frames, keyboard_replies, tasks=estimate_num_partitions(frames)
        ),
        out_dir,
    )


def collect_rule_training_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label live frames with the rule baseline's commands and write one CSV training set per side."""
    frames = read_table(spark, data_dir, "frames")
    return _save_datasets(
        examples.label_with_rule(frames, tasks=estimate_num_partitions(frames)), out_dir
    )


def label_by_rule_version(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_table: str | None = None,
) -> DataFrame:
    """Compute and write each frame's status, landing points and baseline commands using its release's rules."""
    logs = read_tables(spark, data_dir, "frames", "match_settings")
    commands = examples.label_by_release(
        *logs, releases.load_rule_book(spark, rules_table)
    )
    return publish(commands, f"{run_folder(spark, out_dir)}/commands")


def label_with_custom_agent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    agent: Callable[[str], agents.Agent] = agents.BallFollower,
) -> DataFrame:
    """Run a stateful Python agent over the logged frames and write its replies to a commands table."""
    commands = agents.run_agent(read_table(spark, data_dir, "frames"), agent)
    return publish(commands, f"{run_folder(spark, out_dir)}/commands")


def label_with_column_policy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Callable[[], Column] = rule_command,
) -> DataFrame:
    """Apply a Column expression policy to the logged frames and write its replies to a commands table."""
    commands = vectorised.apply_policy(read_table(spark, data_dir, "frames"), policy())
    return publish(commands, f"{run_folder(spark, out_dir)}/commands")


def label_with_batch_policy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: type[vectorised.BatchPolicy] = vectorised.BatchBaseline,
) -> DataFrame:
    """Apply a Python batch policy to the logged frames as a pandas UDF and write its replies to a commands table."""
    return label_with_column_policy(
        spark, data_dir, out_dir, lambda: vectorised.as_pandas_udf(policy)
    )


def closest_simple_policy(
    spark: SparkSession, data_dir: str, dead_zones: tuple[int, ...] = (0, 5, 15)
) -> DataFrame:
    """Find the simple policy most similar to each agent, to identify bots whose logs add no training signal."""
    logs = read_tables(spark, data_dir, "frames", "actions", "match_settings")
    return vectorised.compute_policy_agreement(
        *logs, vectorised.simple_policies(dead_zones)
    )


def replay_adaptive_agent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    agent: Callable[[str], agents.Agent] = agents.AdaptiveFollower,
    watch: tuple[str, ...] = ("aim int",),
) -> DataFrame:
    """Replay full matches to an agent that learns across rounds; write its commands and ``watch`` state fields."""
    commands = agents.run_match_agent(
        read_table(spark, data_dir, "frames"), agent, watch
    )
    return publish(commands, f"{run_folder(spark, out_dir)}/commands")


def replay_keyboard_agent(
    spark: SparkSession,
    data_dir: str,
    agent: Callable[[str], agents.KeyboardAgent] = agents.KeyboardPlayer,
) -> DataFrame:
    """Replay frames and key presses to a keyboard agent, and check that paddle movement matches its commands."""
    return agents.run_keyboard_agent(
        *read_tables(spark, data_dir, "frames", "key_presses"), agent
    )


def load_training_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_1p: str | None = None,
    csv_2p: str | None = None,
) -> DataFrame:
    """Load collected CSV lines into a typed table partitioned by side, and quarantine invalid lines.

    Reads the files at ``csv_1p`` and ``csv_2p`` if given, otherwise the ``training_lines`` table.
    """
    folder = run_folder(spark, out_dir)
    with cached(
        training_csv.parse_collected_lines(spark, data_dir, csv_1p, csv_2p)
    ) as parsed:
        publish(training_csv.rejected(parsed), f"{folder}/quarantine")
        return publish(
            training_csv.accepted(parsed), f"{folder}/examples", partition_by=["side"]
        )


def _load_with_recovered_keys(
    spark: SparkSession,
    data_dir: str,
    from_files: DataFrame | None,
    folder: str,
    target_score: int,
) -> tuple[DataFrame, Sequence[str]]:
    """Return the valid records with their recovered keys, along with the names of their sort columns.

    Uses ``from_files`` if given, otherwise the collected lines. Invalid records are quarantined.
    """
    if from_files is None:
        source = training_csv
        order_columns = ["line_id"]
        parsed = training_csv.parse_collected_lines(spark, data_dir)
    else:
        source = plain_csv
        order_columns = plain_csv.ORDER_COLUMNS
        parsed = from_files
    parsed = materialize(parsed)
    publish(source.rejected(parsed), f"{folder}/quarantine")
    return (
        recordings.rebuild_matches(
            source.accepted(parsed).drop("match_id"),
            ["side"],
            order_columns,
            target_score,
        ),
        order_columns,
    )


def rebuild_unkeyed_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_1p: str | None = None,
    csv_2p: str | None = None,
    target_score: int = rules.SETTING_DEFAULTS["game_over_score"],
) -> DataFrame:
    """Reconstruct matches, rounds and scores from each side's record order alone, and write the keyed records.

    By default, reads the valid lines of ``training_lines`` and ignores their existing IDs. If ``csv_1p`` or ``csv_2p``
    is given, reads those files in file name order; only ``frame``, ``status`` and ``serving_side`` are required.
    """
    folder = run_folder(spark, out_dir)
    paths = training_csv.paths_by_side(csv_1p, csv_2p)
    from_files = (
        plain_csv.parse_files(spark, paths, recordings.REQUIRED_COLUMNS)
        if paths
        else None
    )
    keyed_records, order_columns = _load_with_recovered_keys(
        spark, data_dir, from_files, folder, target_score
    )
    return publish(keyed_records, f"{folder}/records", partition_by=["side"]).select(
        *order_columns, "side", *recordings.DERIVED_KEY_COLUMNS
    )


def import_recordings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_1p: str | None = None,
    csv_2p: str | None = None,
    jsonl_dir: str | None = None,
    target_score: int = rules.SETTING_DEFAULTS["game_over_score"],
    agent_1p: str = "recorded",
    agent_2p: str = "recorded",
    still_recording: bool = False,
) -> DataFrame:
    """Import unkeyed recordings into a data directory of frames, replies and settings that other jobs can read.

    Reads each side's CSV files and the JSON observations in ``jsonl_dir``, defaulting to ``training_lines``.
    Recordings of the same match are identified by their gameplay, and difficulty and serve speed are inferred.
    The import is incremental: only data missing from ``out_dir`` is added. If ``still_recording`` is set, an
    unfinished last match is deferred to the next import.
    """
    folder = run_folder(spark, out_dir)
    paths = training_csv.paths_by_side(csv_1p, csv_2p)
    from_files = (
        imported.parse_recordings(spark, paths, jsonl_dir)
        if paths or jsonl_dir
        else None
    )
    keyed_records, order_columns = _load_with_recovered_keys(
        spark, data_dir, from_files, folder, target_score
    )
    known_settings = {
        "game_over_score": target_score,
        "agent_1p": agent_1p,
        "agent_2p": agent_2p,
    }
    return imported.ImportedLogs(spark, folder).add(
        materialize(keyed_records.drop(*order_columns)), known_settings, still_recording
    )


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the collected examples 80/20 into train and validation sets, keeping each match in a single split."""
    live_examples = examples.filter_live_frames(
        training_csv.accepted(training_csv.parse_collected_lines(spark, data_dir))
    )
    return examples.with_split(live_examples).select(
        "line_id", "match_id", "seq", "side", "bucket", "split"
    )


def normalize_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw replies to the commands the game executes, and record the reason for any change."""
    return replies.normalize_replies(read_table(spark, data_dir, "actions"))


def label_key_presses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert human players' key presses to commands, whether or not the frame was logged."""
    return replies.normalize_replies(
        replies.key_presses_to_replies(read_table(spark, data_dir, "key_presses"))
    ).drop("reply_kind")


def predict_landing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict for every frame where the ball will next reach each paddle's height."""
    return landing.predictions(read_table(spark, data_dir, "frames"))


def build_feature_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight model features for both sides of every live frame."""
    frames, settings = read_tables(spark, data_dir, "frames", "match_settings")
    features = examples.build_frame_features(
        examples.filter_live_frames(frames), settings
    )
    return features.select("match_id", "seq", "side", *examples.FEATURES)
