"""Crash recovery tests that fail and resume each streaming job after every directory commit."""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.catalog import JOBS
from ledgerloom.retry import Retry
from ledgerloom.session import prepare_for_threads
from ledgerloom.storage import SharedPath
from ledgerloom.streaming.increments import Tables
from tests.comparison import assert_same_rows, expected_rows
from tests.made_up import INVALID_AMOUNTS

CRASH_MESSAGE = "made-up crash"
INCREMENTAL_JOBS = [
    name for name, job in JOBS.items() if "min_increments" in signature(job).parameters
]
STREAMING_JOBS = [
    name
    for name in JOBS
    if name in INCREMENTAL_JOBS or name.endswith(("_stream", "_delivery"))
]


@pytest.fixture(scope="module")
def crashed(request, spark, odd_archive, tmp_path_factory):
    """Run the selected tests' jobs concurrently to completion despite injected crashes; return an output directory lookup."""
    selected_jobs = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }
    base_dir = tmp_path_factory.mktemp("crashed")
    original_move_to = SharedPath.move_to
    crash_paths = []

    def move_then_crash(self, path):
        original_move_to(self, path)
        crash_paths.append(path)
        raise OSError(CRASH_MESSAGE)

    def run_until_complete(name):
        job_kwargs = {"min_increments": 2} if name in INCREMENTAL_JOBS else {}
        try:
            JOBS[name](spark, odd_archive, f"{base_dir}/{name}", **job_kwargs)
        except (OSError, StreamingQueryException) as error:
            if CRASH_MESSAGE not in str(error):
                raise
            return run_until_complete(name)
        assert any(path.startswith(f"{base_dir}/{name}/") for path in crash_paths)
        return f"{base_dir}/{name}"

    prepare_for_threads(spark)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as thread_pool:
        patch.setattr(SharedPath, "move_to", move_then_crash)
        patch.setattr(Retry, "pause", lambda self, failures: None)
        futures = {
            name: thread_pool.submit(run_until_complete, name)
            for name in STREAMING_JOBS
            if name in selected_jobs
        }
    return lambda name: futures[name].result()


@pytest.mark.parametrize("name", ["rule_alert_stream"])
def test_alert_stream_side_outputs_are_complete_after_recovery(
    spark, odd_archive, crashed, name
):
    tables = Tables(spark, crashed(name))
    alerts_df = tables.appended("alerts")
    assert alerts_df.select("event_id").dropna().distinct().count() == alerts_df.count()
    assert_same_rows(
        tables.appended("transactions").select("seq"),
        expected_rows(odd_archive, "alert_transfer_lines"),
    )
    registered_rules = expected_rows(odd_archive, "rule_registry_merge")
    assert_same_rows(
        tables.latest("faulty_rules"),
        [rule for rule in registered_rules if rule["min_coins"] in INVALID_AMOUNTS],
    )
