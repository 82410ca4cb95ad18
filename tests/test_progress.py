"""Tests for job resume and restart behaviour."""

from itertools import count

import pytest

from patronscope.plans.progress import ProgressTracker


@pytest.fixture
def attempt(spark, tmp_path):
    """Return a runner for a single-step job whose result is the step's execution count when it was computed."""
    execution_counter = count(1)

    def run_step():
        return next(execution_counter)

    def run_job(*, finish, **settings):
        tracker = ProgressTracker(spark, str(tmp_path), settings)
        result = tracker.step(run_step)
        if finish:
            tracker.finish()
        return result

    return run_job


def test_resumed_run_reuses_completed_step_results(attempt):
    assert [attempt(finish=False), attempt(finish=True)] == [1, 1]


def test_finished_job_reruns_from_scratch(attempt):
    assert [attempt(finish=True), attempt(finish=True)] == [1, 2]


def test_changed_settings_reset_progress(attempt):
    assert [
        attempt(finish=False, clusters=num_clusters) for num_clusters in (4, 5, 5, 4)
    ] == [1, 2, 2, 3]
