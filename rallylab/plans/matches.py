"""Jobs that derive rounds and scores from frame logs and use them to evaluate agents."""

from pyspark.sql import DataFrame, SparkSession

from rallylab.operators import acceptance, bootstrap, evaluation, rounds, scoring
from rallylab.rules import BASELINE_AGENT, LEARNED_AGENT
from rallylab.sources import results
from rallylab.sources.catalog import read_table, read_tables
from rallylab.sources.tables import publish
from rallylab.workspace import materialize, run_folder


def segment_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each logged frame its round number within the match."""
    return rounds.with_round_numbers(read_table(spark, data_dir, "frames"))


def summarize_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every round: its length, server, serve frame, outcome and final velocity."""
    return rounds.summarize(read_table(spark, data_dir, "frames"))


def running_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running score after each complete round, up to the round that ends the match."""
    frames, settings = read_tables(spark, data_dir, "frames", "match_settings")
    return scoring.score_rounds(
        materialize(rounds.get_numbered_round_ends(frames)), settings
    ).select(
        *rounds.ROUND_KEY,
        "round_length",
        "outcome",
        "score_1p",
        "score_2p",
        "match_end",
    )


def score_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a JSON result document per finished match, and return player results read back from the output."""
    match_results = scoring.compute_match_results(
        *read_tables(spark, data_dir, "frames", "match_settings")
    )
    output_path = results.write_documents(
        match_results, f"{run_folder(spark, out_dir)}/documents"
    )
    return scoring.compute_player_results(results.read_documents(spark, output_path))


def match_comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute comeback metrics for each decided match: deficit overcome, lead changes and match points saved."""
    frames, settings = read_tables(spark, data_dir, "frames", "match_settings")
    return scoring.summarize_comebacks(
        scoring.score_rounds(scoring.get_round_ends(frames), settings)
    )


def evaluate_agents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a report of mean round length, missed balls and win rate per agent and difficulty."""
    report = evaluation.build_agent_report(
        *read_tables(spark, data_dir, "frames", "match_settings")
    )
    return publish(report, f"{run_folder(spark, out_dir)}/report")


def compare_with_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidate: str = LEARNED_AGENT,
    baseline: str = BASELINE_AGENT,
) -> DataFrame:
    """Determine whether the candidate outperforms the baseline at each difficulty, and write the comparison."""
    frames, settings = read_tables(spark, data_dir, "frames", "match_settings")
    comparison = evaluation.compare_agents(frames, settings, candidate, baseline)
    return publish(comparison, f"{run_folder(spark, out_dir)}/comparison")


def functional_acceptance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that each agent serves on its own, moves its paddle and completes several rounds; write the verdicts."""
    verdicts = acceptance.check_functionality(
        *read_tables(spark, data_dir, "frames", "actions", "match_settings")
    )
    return publish(verdicts, f"{run_folder(spark, out_dir)}/functional_verdicts")


def stability_acceptance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run frame rate, round, speed-up and draw stability checks on each trial match; write the verdicts."""
    verdicts = acceptance.check_stability(
        *read_tables(spark, data_dir, "frames", "match_settings")
    )
    return publish(verdicts, f"{run_folder(spark, out_dir)}/stability_verdicts")


def round_length_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate round length and draws by difficulty and serve speed, with subtotals and a grand total."""
    return evaluation.summarize_round_lengths(
        *read_tables(spark, data_dir, "frames", "match_settings")
    )


def round_length_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each agent's mean round length, to separate real gains from noise."""
    return bootstrap.bootstrap_round_lengths(
        *read_tables(spark, data_dir, "frames", "match_settings")
    )


def rule_agreement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule baseline's confusion matrix and accuracy against the agents' actual commands."""
    return evaluation.compute_baseline_agreement(
        *read_tables(spark, data_dir, "frames", "actions")
    )
