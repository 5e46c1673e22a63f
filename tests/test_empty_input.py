"""Tests that every job handles empty input tables."""

from concurrent.futures import ThreadPoolExecutor

from rallylab.cli import get_jobs


def test_empty_input_returns_no_rows(spark, empty_logs):
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(lambda job: job(spark, empty_logs).collect(), job)
            for name, job in get_jobs().items()
        }
    results = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    assert [row[2:] for row in results.pop("audit_random_choices")] == [
        (0, 0.0, None, None)
    ] * 17
    assert {
        name: str(result)[:300] for name, result in results.items() if result != []
    } == {}
