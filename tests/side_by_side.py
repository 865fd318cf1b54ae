"""Run parametrized test cases concurrently, since a single small query leaves most cores idle."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

N_THREADS = 4


@contextmanager
def started_cases(request, spark, compute):
    """Submit `compute(session, **params)` for each selected test that uses the requesting fixture.

    Yields the futures keyed by test name. Each thread has its own SparkSession to isolate configuration changes.
    """
    thread_local = threading.local()

    def init_session():
        thread_local.session = spark.newSession()

    def run_case(params):
        return compute(thread_local.session, **params)

    tests = [
        t
        for t in request.session.items
        if t.module is request.module and request.fixturename in t.fixturenames
    ]
    pool = ThreadPoolExecutor(N_THREADS, initializer=init_session)
    try:
        yield {test.name: pool.submit(run_case, test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
