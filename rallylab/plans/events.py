"""Jobs that derive game events from consecutive frames and audit them against the rules.

If ``rules_table`` is given, each match is evaluated against the release in effect at its start time.
"""

from pyspark.sql import DataFrame, SparkSession

from rallylab.operators import (
    audit,
    choices,
    collisions,
    flight,
    inferred_settings,
    motion,
    played_rules,
    releases,
)
from rallylab.sources.catalog import read_table, read_tables
from rallylab.sources.tables import publish
from rallylab.workspace import materialize, run_folder


def serve_events(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Detect serves, classify them as chosen or forced, and validate their side, position and speed."""
    logs = read_tables(spark, data_dir, "frames", "actions", "match_settings")
    return motion.audit_serves(
        *logs, releases.load_rule_book_or_current(spark, rules_table)
    )


def paddle_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each paddle step with the step requested by the previous reply, and sum the distance moved."""
    return motion.compute_paddle_steps(
        *read_tables(spark, data_dir, "frames", "actions")
    )


def blocker_motion(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Track the blocker in hard matches and check that it moves back and forth at its fixed speed."""
    logs = read_tables(spark, data_dir, "frames", "match_settings")
    return motion.compute_blocker_steps(
        *logs, releases.load_rule_book_or_current(spark, rules_table)
    )


def speedup_events(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Check that ball speed increases by one step every 100 frames after the serve."""
    logs = read_tables(spark, data_dir, "frames", "match_settings")
    return motion.audit_speedups(
        *logs, releases.load_rule_book_or_current(spark, rules_table)
    )


def wall_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frames in which the ball bounced off a side wall."""
    return flight.find_wall_bounces(read_table(spark, data_dir, "frames"))


def contact_events(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Find which paddle or blocker the ball hit between two logged frames."""
    logs = read_tables(spark, data_dir, "frames", "match_settings")
    return flight.find_contacts(
        *logs, releases.load_rule_book_or_current(spark, rules_table)
    )


def classify_slices(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Classify each return by slice type and validate the outgoing horizontal speed."""
    logs = read_tables(spark, data_dir, "frames", "match_settings")
    return flight.audit_slices(
        *logs, releases.load_rule_book_or_current(spark, rules_table)
    )


def audit_frame_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the frames whose logged status differs from the status derived from the ball state."""
    return audit.find_status_mismatches(read_table(spark, data_dir, "frames"))


def audit_round_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each round starts with the court reset and the ball on the paddle, and is served in time."""
    return audit.summarize_findings(
        audit.check_round_starts(read_table(spark, data_dir, "frames"))
    )


def audit_played_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose observed serve speed or difficulty differs from their recorded settings."""
    return audit.check_observed_settings(
        *read_tables(spark, data_dir, "frames", "match_settings")
    )


def infer_match_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each match's difficulty and serve speed from its frames alone, for logs that have no settings."""
    return inferred_settings.infer_settings(read_table(spark, data_dir, "frames"))


def audit_bounce_positions(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Check that every expected collision occurred and left the ball in the correct position."""
    logs = read_tables(spark, data_dir, "frames", "match_settings")
    return collisions.audit_collisions(
        *logs, releases.load_rule_book_or_current(spark, rules_table)
    )


def audit_free_flight(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """List the frames in which the ball's position jumped or its velocity changed without a collision."""
    logs = read_tables(spark, data_dir, "frames", "match_settings")
    return collisions.audit_free_flight(
        *logs, releases.load_rule_book_or_current(spark, rules_table)
    )


def audit_serve_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each serve command was executed in the requested direction, and that every early serve had one."""
    return choices.serve_commands(
        *read_tables(spark, data_dir, "frames", "actions", "key_presses")
    )


def audit_random_choices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run chi-square tests for bias in blocker starts and forced serve directions, and write the illegal cases."""
    logs = read_tables(
        spark, data_dir, "frames", "actions", "key_presses", "match_settings"
    )
    random_choices = materialize(choices.extract_random_choices(*logs))
    publish(
        random_choices.where(random_choices.outcome == choices.ILLEGAL).drop("outcome"),
        f"{run_folder(spark, out_dir)}/illegal",
    )
    return choices.compute_chi_square(random_choices)


def _save_audit(
    findings: DataFrame, out_dir: str | None, *extra_columns: str
) -> DataFrame:
    findings, folder = materialize(findings), run_folder(findings.sparkSession, out_dir)
    publish(audit.violations(findings, *extra_columns), f"{folder}/violations")
    return publish(
        audit.summarize_findings(findings, *extra_columns), f"{folder}/summary"
    )


def audit_game_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run status, serve, paddle, blocker, speed-up and slice checks on all matches; write violations and a summary."""
    return _save_audit(
        audit.check_rules(
            *read_tables(spark, data_dir, "frames", "actions", "match_settings")
        ),
        out_dir,
    )


def audit_by_rule_version(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_table: str | None = None,
) -> DataFrame:
    """Audit logs from multiple releases in one run, using the rules in effect at each match's start time.

    ``rules_table`` is the path to the effective-dated rules; see :class:`~rallylab.operators.releases.RuleBook`.
    It defaults to a sample with two paddle sizes. The violations and summary include a ``rule_version`` column.
    """
    frames, actions, settings = read_tables(
        spark, data_dir, "frames", "actions", "match_settings"
    )
    rule_book = releases.load_rule_book(spark, rules_table)
    return _save_audit(
        audit.check_rules(frames, actions, rule_book.date(settings), rule_book),
        out_dir,
        "rule_version",
    )


def identify_rule_versions(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Infer each match's rules from its frames, and flag matches played on a release other than their date implies."""
    logs = read_tables(spark, data_dir, "frames", "match_settings")
    return played_rules.identify_releases(
        *logs, releases.load_rule_book(spark, rules_table)
    )


def audit_by_played_version(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_table: str | None = None,
) -> DataFrame:
    """Audit each match against the release inferred from its frames, since players may upgrade at any time."""
    frames, actions, settings = read_tables(
        spark, data_dir, "frames", "actions", "match_settings"
    )
    rule_book = releases.load_rule_book(spark, rules_table)
    versioned_settings = materialize(
        played_rules.with_inferred_release(frames, settings, rule_book)
    )
    return _save_audit(
        audit.check_rules(frames, actions, versioned_settings, rule_book),
        out_dir,
        "rule_version",
    )
