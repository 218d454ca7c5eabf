"""Helper for running many small test cases concurrently."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor


def run_concurrently(
    func: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Run ``func`` on each case in a thread pool, since a small query uses only one core.

    Return a completed future per case, so each result or exception surfaces in the test that reads it.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(func, case) for case in cases}
