"""Run the Spark jobs of parametrised tests concurrently, since each test mostly waits for Spark."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_for_selected_tests(
    request: pytest.FixtureRequest, run_job: Callable
) -> dict[str, Future]:
    """Submit ``run_job(name)`` for the ``name`` of each selected test using the calling fixture."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=6)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    return {name: pool.submit(run_job, name) for name in names}
