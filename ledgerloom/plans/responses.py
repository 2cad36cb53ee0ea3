"""Validation of node responses across all ledger families."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.response_audit import (
    classify_responses,
    count_outcomes,
    require_all_ok,
)
from ledgerloom.run import QUARANTINE, Run
from ledgerloom.sources.feeds import union_with_source_tag
from ledgerloom.storage import checkpoint, compact_partitions

_RESPONSE_TABLES = ("evm_blocks", "evm_receipts", "btc_responses", "node_responses")


def rpc_response_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Count valid and failed responses, and quarantine those that need to be refetched.

    Returns one row per table, chain, outcome and error code. With ``strict``, any unusable
    response fails the job instead.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        classified = checkpoint(
            classify_responses(
                union_with_source_tag(
                    {name: run.feed.raw(name) for name in _RESPONSE_TABLES}
                )
            )
        )
        if strict:
            require_all_ok(classified)
        run.start_writing(
            QUARANTINE, compact_partitions(classified.where("outcome <> 'ok'"))
        )
        return run.write("outcomes", count_outcomes(classified))
