"""Submit independent Spark jobs together.

Relations of one build that do not depend on each other (the cleaned views, the
calendar, the gear dimension, the activity fact) are written by concurrent Spark
jobs from a few driver threads. Each small relation then no longer waits for the
previous one to finish, and a large cluster runs their tasks side by side
instead of idling between jobs. Every job still plans and shuffles on its own;
only the submission overlaps.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 4


def run_together(tasks: Mapping[str, Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS) -> dict[str, T]:
    """Run the named callables on a small thread pool and return their results by name.

    Waits for every task; if any failed, the first failure (in task order) is
    raised after the others have finished, so no job is left running behind it.
    """
    if not tasks:
        return {}
    if len(tasks) == 1 or max_workers <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        errors = [f.exception() for f in futures.values()]
    for err in errors:
        if err is not None:
            raise err
    return {name: f.result() for name, f in futures.items()}
