"""Concurrent submission of independent jobs."""

import threading
import time

import pytest

from stridelake.plans.concurrent import run_together


def test_results_come_back_by_name():
    out = run_together({"a": lambda: 1, "b": lambda: 2, "c": lambda: 3})
    assert out == {"a": 1, "b": 2, "c": 3}


def test_tasks_overlap():
    barrier = threading.Barrier(3, timeout=5)
    out = run_together({n: (lambda: barrier.wait() >= 0) for n in "xyz"}, max_workers=3)
    assert all(out.values())


def test_failure_is_raised_after_every_task_finished():
    finished = []

    def slow():
        time.sleep(0.2)
        finished.append("slow")
        return 1

    def bad():
        raise ValueError("broken")

    with pytest.raises(ValueError, match="broken"):
        run_together({"bad": bad, "slow": slow})
    assert finished == ["slow"]


def test_empty_and_single():
    assert run_together({}) == {}
    assert run_together({"only": lambda: 7}) == {"only": 7}
