"""Check every job's output against an independent reference implementation."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from inspect import getdoc, signature
from pathlib import Path

import pytest

from ledgerloom.catalog import JOBS
from ledgerloom.session import prepare_for_threads
from tests.comparison import comparable_rows

OUTPUT_SCHEMAS = dict(
    line.split(": ", 1)
    for line in Path(__file__).with_name("job_columns.txt").read_text().splitlines()[1:]
)
INCREMENTAL_JOBS = [
    name for name, job in JOBS.items() if "min_increments" in signature(job).parameters
]
JOBS_REQUIRING_INPUT_ROWS = [
    "evm_multi_entity_run",
    "hourly_folder_export",
    "tx_failure_model",
]


@pytest.fixture(scope="module")
def result_of(request, spark, finely_cut, odd_archive, empty_archive):
    """Run the selected tests' jobs concurrently and in advance, since query planning dominates their runtime."""
    args_by_test = {
        "test_on_odd_rows": (spark, odd_archive, False),
        "test_on_empty_tables": (spark, empty_archive, False),
        "test_however_the_work_is_cut": (finely_cut, odd_archive, True),
    }
    with suppress(pytest.skip.Exception):
        args_by_test["test_on_sample_tables"] = (
            spark,
            request.getfixturevalue("sample_archive"),
            False,
        )

    def run_job(name, session, archive, incremental):
        job_kwargs = (
            {"min_increments": 4} if incremental and name in INCREMENTAL_JOBS else {}
        )
        result_df = JOBS[name](session, archive, **job_kwargs)
        assert ", ".join(map(" ".join, result_df.dtypes)) == OUTPUT_SCHEMAS[name]
        return comparable_rows(name, result_df)

    prepare_for_threads(spark)
    with ThreadPoolExecutor(6) as thread_pool:
        futures = {
            test: thread_pool.submit(
                run_job, test.callspec.params["name"], *args_by_test[test.originalname]
            )
            for test in request.session.items
            if test.module is request.module and test.originalname in args_by_test
        }
        yield lambda test: futures[test].result()
        thread_pool.shutdown(cancel_futures=True)


def test_job_docs_are_up_to_date():
    docs_text = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "jobs.md")
        .read_text()
        .replace("`", "")
    )
    summaries = {
        name: getdoc(job).splitlines()[0].replace("`", "") for name, job in JOBS.items()
    }
    assert [
        name
        for name, summary in summaries.items()
        if f"| {name} | {summary} |" not in docs_text
    ] == []
