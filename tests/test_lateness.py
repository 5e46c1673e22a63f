"""Tests that the late data loss predicted for a watermark delay matches a real stream. All arrivals are synthetic."""

import pytest

from rallylab.plans import health
from tests.made_up import timestamp_at, frame, make_json_line


def batches_to_line_rows(batches: list[list[dict]]) -> list[dict]:
    """Convert batches to raw line rows, with arrival times an hour apart so each batch falls in a different block."""
    arrivals = [(hour, row) for hour, rows in enumerate(batches, 1) for row in rows]
    return [
        {
            "line_id": line_id,
            "file_name": "log",
            "received_at": timestamp_at(3600 * hour),
            "line": make_json_line(row),
        }
        for line_id, (hour, row) in enumerate(arrivals)
    ]


def test_clock_skew_causes_late_frames_but_full_outage_does_not(spark, logs):
    ordered_batches = [[frame(seq, status="GAME_DRAW")] for seq in range(3)]
    skewed_batches = [[frame(0, match_id=2, ts=timestamp_at(10**7))], *ordered_batches]
    reports = [
        health.choose_stream_delay(
            spark, logs(scene_lines=batches_to_line_rows(batches)), (60,)
        )
        for batches in (ordered_batches, skewed_batches)
    ]
    assert [
        report_df.select("late_frames", "recommended").first() for report_df in reports
    ] == [(0, True), (3, False)]


def test_zero_trigger_interval_raises(spark, empty_logs):
    with pytest.raises(ValueError, match="trigger_seconds"):
        health.choose_stream_delay(spark, empty_logs, trigger_seconds=0)
