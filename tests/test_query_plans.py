"""Tests for the physical plan properties that determine job performance on large tables."""

import re
import shutil

import pytest

from ledgerloom.catalog import JOBS
from ledgerloom.chains import traces
from ledgerloom.chains.receipt_store import ReceiptStore
from ledgerloom.run import Run, read_records
from ledgerloom.sources.archive import Archive
from tests.comparison import assert_same_rows, expected_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_response_kind_filter_is_pushed_down(spark, odd_archive, plan_of):
    assert "EqualTo(kind,stellar_page)" in plan_of(
        JOBS["stellar_result_decode"](spark, odd_archive)
    )


def test_report_prunes_columns_and_deduplicates_before_shuffle(
    spark, odd_archive, plan_of
):
    plan = plan_of(JOBS["gas_price_quantiles_approx"](spark, odd_archive))
    scanned_columns = re.findall(
        r"(\w+):\w+", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        "seq",
        "chain",
        "hash",
        "gas_price",
        "receipt_effective_gas_price",
        "block_time",
    ]
    assert re.search(r"row_number\(\), 1, Partial", plan)


@pytest.mark.parametrize("name", ["trace_call_flatten", "address_formats"])
def test_call_flattening_and_base58_use_no_python_udfs(
    spark, odd_archive, plan_of, monkeypatch, name
):
    monkeypatch.setattr(Run, "write", lambda self, name, df: df)
    plan = plan_of(JOBS[name](spark, odd_archive))
    assert "lambdafunction" in plan and "Python" not in plan and "Arrow" not in plan


def test_call_flattening_shuffles_only_to_deduplicate_responses(
    spark, odd_archive, plan_of
):
    plan = plan_of(
        traces.flatten_calls(
            read_records(Archive(spark, odd_archive), traces.CALL_TRACES)
        )
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_bucketed_receipt_join_needs_no_shuffle_in_new_session(
    spark, odd_archive, folder, plan_of
):
    JOBS["evm_receipt_reconcile"](spark, odd_archive, folder, buckets=5)
    # The copy is not registered in the catalog, which simulates opening the original from a fresh session.
    shutil.copytree(folder, f"{folder} copy")
    joined_df = ReceiptStore.open(spark.newSession(), f"{folder} copy").with_receipts()
    plan = plan_of(joined_df)
    assert (
        "SortMergeJoin" in plan
        and "Exchange" not in plan
        and plan.count("5 out of 5") == 2
    )

    expected = expected_rows(odd_archive, "evm_receipt_reconcile")
    expected_txs = [row for row in expected if row["transaction_index"] is not None]
    assert_same_rows(joined_df.select("block_hash", "hash", "gas_used"), expected_txs)
    expected_refetches = {
        (row["chain"], row["block_hash"], None)
        for row in expected
        if row["outcome"] == "no_block"
    }
    expected_refetches |= {
        (row["chain"], row["block_hash"], row["hash"])
        for row in expected
        if row["outcome"] == "no_receipt"
    }
    refetches = (
        spark.read.parquet(f"{folder}/ask_again")
        .select("chain", "block_hash", "hash")
        .collect()
    )
    assert (
        len(refetches) == len(expected_refetches) > 0
        and set(refetches) == expected_refetches
    )
