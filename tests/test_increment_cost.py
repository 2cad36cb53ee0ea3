"""Test that reads, writes and state updates per increment stay roughly constant as a stream progresses."""

import logging
import time

import pytest

from ledgerloom.streaming.assembly import EVM_ASSEMBLER
from ledgerloom.streaming.increments import Tables, apply_step
from ledgerloom.streaming.stateful import StatefulQueries, deduplicate_by_key

NUM_INCREMENTS = 8
BLOCKS_PER_INCREMENT = 2000


@pytest.fixture
def rows_moved(spark):
    """Return a function that runs an action and totals the input and output rows of all stages run during it."""
    sc = spark.sparkContext
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()

    def get_job_count():
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.dagScheduler().numTotalJobs()

    def measure(action):
        first_job = get_job_count()
        action()
        stage_ids = {
            stage
            for job in range(first_job, get_job_count())
            for stage in tracker.getJobInfo(job).stageIds
        }
        stages = [jvm_sc.statusStore().lastStageAttempt(stage) for stage in stage_ids]
        return sum(stage.inputRecords() for stage in stages), sum(
            stage.outputRecords() for stage in stages
        )

    return measure


def gated(increment, messages):
    """Assemble synthetic single-transaction blocks. Some receipts arrive one increment late; some match no block."""
    deduplicated_df = increment.through("new", messages, deduplicate_by_key("seq"))
    common_cols = [
        "seq",
        "0 AS position",
        "0 AS entry_position",
        "concat('chain', seq % 4) AS chain",
    ]
    block_cols = [
        "seq AS block_number",
        "0L AS ts",
        "'' AS receipts_root",
        "array(struct('t' AS hash)) AS transactions",
    ]
    blocks_df = deduplicated_df.selectExpr(
        *common_cols, "md5(string(seq)) AS block_hash", *block_cols
    )
    late_and_orphan_hashes = (
        f"array(md5(string(seq - {BLOCKS_PER_INCREMENT})), concat('orphan', seq))"
    )
    block_hash_expr = f"explode(if(seq % 100 = 0, {late_and_orphan_hashes}, array(md5(string(seq))))) AS block_hash"
    receipts_df = deduplicated_df.selectExpr(
        *common_cols, block_hash_expr, "'t' AS hash", "1 AS receipt"
    )
    increment.write(
        "rows",
        EVM_ASSEMBLER.admit(increment, blocks_df, receipts_df)
        .settled()
        .select("block_hash", "receipt"),
    )


def test_cost_is_constant_for_equal_sized_increments(spark, folder, rows_moved, caplog):
    caplog.set_level(logging.INFO, "ledgerloom.streaming.stateful")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)

    def run_increment(batch_id):
        new_df = session.range(
            batch_id * BLOCKS_PER_INCREMENT,
            (batch_id + 1) * BLOCKS_PER_INCREMENT,
            numPartitions=1,
        )
        redelivered_df = session.range(1, numPartitions=1)
        apply_step(
            gated,
            new_df.union(redelivered_df).coalesce(1).toDF("seq"),
            folder,
            batch_id,
            state=state,
        )

    def get_assembler_metrics():
        return [
            record.args[2]
            for record in caplog.records
            if record.args[0] == "block_states_recalled"
        ]

    with StatefulQueries(folder) as state:
        costs = [
            rows_moved(lambda batch_id=batch_id: run_increment(batch_id))
            for batch_id in range(NUM_INCREMENTS)
        ]
        deadline = time.monotonic() + 30
        while (
            len(get_assembler_metrics()) < NUM_INCREMENTS - 1
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    for early, late in zip(
        zip(*costs[2:4], strict=True), zip(*costs[-2:], strict=True), strict=True
    ):
        assert 0 < sum(late) < 1.05 * sum(early)
    first = get_assembler_metrics()[0]
    last = get_assembler_metrics()[-1]
    assert (
        last["state_updated"] == first["state_updated"]
        and last["state_held"] > 3 * first["state_held"]
    )

    written_df = Tables(spark, folder).appended("rows").where("receipt = 1")
    assert (
        written_df.count()
        == written_df.distinct().count()
        == (NUM_INCREMENTS - 0.01) * BLOCKS_PER_INCREMENT
    )
    assert {metrics["recalled"] for metrics in get_assembler_metrics()} == {
        BLOCKS_PER_INCREMENT // 100
    }
