"""Run independent Spark jobs at once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

# Independent jobs submitted at once, such as writes of separate tables.
PARALLEL_JOBS = 4


def in_parallel(tasks: Mapping[str, Callable[[], T]], workers: int = PARALLEL_JOBS) -> dict[str, T]:
    """Run independent Spark jobs from several threads, so small tables do
    not leave the cluster idle while one job finishes; results by name, in
    the order given. The first failure is raised."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: futures[name].result() for name in tasks}
