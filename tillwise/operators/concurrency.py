"""Independent Spark jobs side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_concurrently(tasks: list[Callable[[], object]], max_workers: int = 8) -> list[object]:
    """Run independent table jobs at the same time and return their results in order.

    Spark schedules jobs submitted from several threads side by side, which
    keeps the cluster busy while small tables finish. Every task runs to its
    end; the first failure is then raised.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return [f.result() for f in futures]
