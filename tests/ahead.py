"""Run the Spark jobs of many small tests concurrently, since each alone leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor

THREADS = 6


def precompute_results(request, func):
    """Implement a fixture that runs ``func`` in a thread pool with each dependent test's params.

    Yields a function that takes a test's params and returns its result or re-raises its exception.
    """

    def make_key(params):
        return frozenset(params.items())

    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    param_sets = [test.callspec.params for test in dependent_tests]
    with ThreadPoolExecutor(THREADS) as pool:
        futures = {
            make_key(params): pool.submit(func, **params) for params in param_sets
        }
        yield lambda **params: futures.pop(make_key(params)).result()
        pool.shutdown(cancel_futures=True)
