"""Prefetch Spark job results concurrently, since one small job cannot saturate the cores."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache


@contextmanager
def run_ahead(request, fixture_name, run):
    """Submit ``run(case)`` for each selected test using the fixture and yield a result getter."""
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and fixture_name in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        submit_once = cache(lambda case: pool.submit(run, case))
        for case in cases:
            submit_once(case)
        yield lambda case: submit_once(case).result()
        pool.shutdown(cancel_futures=True)
