"""Fault injection: fail a job after its data is written to disk but before the write is committed."""

import itertools
from contextlib import contextmanager

import pytest

from rallylab.sources import files


@contextmanager
def stopped_at_commit(number: int):
    """Inject a failure at the ``number``-th commit and assert that the enclosed job raises it."""
    original_touch = files.touch
    commit_counter = itertools.count(1)

    def failing_touch(spark, path: str) -> None:
        if next(commit_counter) == number:
            raise OSError("stopped on purpose")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(files, "touch", failing_touch)
        yield
