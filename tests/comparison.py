"""Helpers for comparing actual and expected job output, ignoring row order."""

import json
from collections import Counter
from datetime import UTC, datetime
from functools import cache

import duckdb
import pyarrow.parquet as pq

from ledgerloom.plans.sql import get_statement
from tests import brute_force
from tests.brute_force.wire import loads

# Parse JSON columns before comparing them, since whitespace and escaping may differ.
_COLUMN_PARSERS = {"payload": loads, "message_value": json.loads}

# These columns have no single correct value. Dedicated tests check their invariants.
_UNCHECKED_COLUMNS = {
    "rule_alert_stream": ["event_id"],
    "alert_event_envelopes": ["event_id", "ts"],
    "hourly_folder_export": ["file_count"],
    "active_senders_approx": ["senders"],
    "gas_price_quantiles_approx": ["p50", "p90", "p99"],
    "tx_failure_model": ["score"],
}


class Tables:
    """Lazily loads an archive's tables as lists of dicts."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)

    def __getitem__(self, name):
        return _read(f"{self.folder}/{name}.parquet")


@cache
def _read(path):
    return pq.read_table(path).to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def sql_rows(data_dir, job_name):
    """Run a job's SQL statement against an archive in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for name in ("tx_feed", "chain_heads"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(get_statement(job_name)).to_arrow_table().to_pylist()


def expected_rows(data_dir, job_name, **settings):
    """Compute a job's expected rows with its brute-force reference, falling back to its SQL statement."""
    reference_impl = brute_force.find(job_name)
    return (
        reference_impl(Tables(data_dir), **settings)
        if reference_impl
        else sql_rows(data_dir, job_name)
    )


def comparable_rows(job_name, result_df):
    """Collect and normalize a job's output for comparison with :func:`expected_rows`."""
    parsers = _COLUMN_PARSERS | (
        {"line": json.loads} if job_name == "lake_transaction_export" else {}
    )
    rows = collect_rows(result_df.drop(*_UNCHECKED_COLUMNS.get(job_name, ())))
    return [
        row | {name: parse(row[name]) for name, parse in parsers.items() if name in row}
        for row in rows
    ]


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(sorted((key, _to_hashable(item)) for key, item in value.items()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates. Extra columns in expected rows are ignored."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    columns = list(actual[0]) if actual else []
    got, want = (
        Counter(
            tuple((name, _to_hashable(row[name])) for name in columns) for row in rows
        )
        for rows in (actual, expected)
    )
    unexpected = list((got - want).elements())
    missing = list((want - got).elements())
    assert not unexpected and not missing, _describe_mismatch(unexpected, missing)


def _describe_mismatch(unexpected, missing):
    summary = f"{len(unexpected)} rows too many, {len(missing)} missing"
    if not unexpected or not missing:
        return f"{summary}, such as {dict((unexpected or missing)[0])}"
    closest_match = max(missing, key=lambda row: len(set(row) & set(unexpected[0])))
    pairs = zip(unexpected[0], closest_match, strict=True)
    differences = "; ".join(
        f"{name} is {got!r}, not {want!r}"
        for (name, got), (_, want) in pairs
        if got != want
    )
    return f"{summary}: {differences} in {dict(unexpected[0])}"
