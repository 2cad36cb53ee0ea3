"""Jobs that manage alert rules, evaluate them and deliver the resulting alerts.

Jobs that read the transaction feed deduplicate redelivered messages, but treat a transaction
resent with a new ``seq`` as a new message.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, from_json, min_by

from ledgerloom.chains import evm, icp
from ledgerloom.chains.blocks import BLOCK_KEY, distinct_blocks, join_complete_receipts
from ledgerloom.functions.sql import project, struct_of
from ledgerloom.operators.dedupe import first_per_key
from ledgerloom.operators.transaction_feed import IS_TRANSACTION, deduplicate_by_seq
from ledgerloom.retry import Retry
from ledgerloom.rules import stock, store
from ledgerloom.rules.conditions import compile_conditions
from ledgerloom.rules.engine import Rule, SqlRule, apply_rules, run_rules
from ledgerloom.rules.events import Envelope
from ledgerloom.run import Run
from ledgerloom.sinks.files import JSON_LINES
from ledgerloom.sinks.messages import as_json
from ledgerloom.sinks.outbox import Outbox, read_delivery_records, wall_clock
from ledgerloom.sinks.outputs import OutputTable, WebhookOutput
from ledgerloom.sinks.webhook import DryRunSender, HttpSender, Sender
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.documents import ARRIVAL_ORDER
from ledgerloom.sources.feeds import union_with_source_tag
from ledgerloom.storage import checkpoint, compact_partitions, new_shared_path
from ledgerloom.streaming import alerts
from ledgerloom.streaming.increments import Increment, follow
from ledgerloom.streaming.replay import replay

# Without a sender, delivery is a dry run: no requests are made, and every seventh block's alerts need a retry.
_DRY_RUN_WEBHOOK = WebhookOutput(
    DryRunSender(
        refuse_once=lambda payload: json.loads(payload)["block_number"] % 7 == 0
    ),
    Retry(first_pause=0.01),
)
# Fixed clocks for an outbox dry run, one for each successive run.
_DRY_RUN_CLOCKS = [partial(int, ms) for ms in (0, 500, 1000, 2500)]

_EVENT_RULES = MappingProxyType(
    {"tx_feed": (stock.FAILED, stock.DEPLOYMENT), "chain_heads": (stock.EMPTY_BLOCK,)}
)
_EVENT_ENVELOPE = Envelope(
    source="ingest:rules", chain_ids={"alder": "770000", "birch": "770001"}
)


def _read_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).as_streams().table("tx_feed").where(IS_TRANSACTION)


def rule_registry_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_increments: int = 3,
) -> DataFrame:
    """Apply create, update and delete requests to the stored rules table.

    Returns the active rules with their version and the number of rejected requests for their id.
    Those requests are written to ``rejected_requests`` with the reason.
    """
    tables = replay(
        Archive(spark, data_dir),
        ["rule_requests"],
        lambda archive: archive.table("rule_requests"),
        alerts.update_rule_store,
        out_dir,
        min_increments=min_increments,
    )
    return store.get_active_rules(tables.latest(alerts.RULES))


def rule_alert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    envelope: Envelope = Envelope(),
) -> DataFrame:
    """Stream every transaction to one table, and an event for each stored rule it matches to another.

    Uses the final rule set after all requests are applied. A rule with a malformed amount matches nothing
    and is listed in ``faulty_rules``. Returns the events.
    """
    rules = checkpoint(
        compile_conditions(
            store.compute_final_rules(Archive(spark, data_dir).table("rule_requests"))
        )
    )
    step = partial(alerts.forward_and_alert, rules=rules, envelope=envelope)
    events = follow(
        deduplicate_by_seq(_read_transaction_stream(spark, data_dir)), step, out_dir
    ).appended(alerts.ALERTS)
    envelope_columns = [
        "detector",
        "category",
        "alert_type",
        "severity",
        "metadata.monitored_contract",
    ]
    return events.select(
        "seq",
        "rule_id",
        "event_id",
        "chain",
        "metadata.tx_hash",
        "value",
        *envelope_columns,
    )


def rule_hot_swap_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append alerts using the rule versions that were active when each transaction arrived.

    Returns one row per transaction and matching rule; ``rule_seq`` identifies the request that created that
    rule version. Later rule changes never alter earlier alerts.
    """
    required_columns = [
        "seq",
        "received_at",
        "chain",
        "hash",
        "from_address",
        "to_address",
        "value",
    ]
    transactions = deduplicate_by_seq(
        _read_transaction_stream(spark, data_dir).select(*required_columns)
    )
    read_requests = partial(Archive(spark, data_dir).table, "rule_requests")
    step = partial(alerts.alert_by_rules_in_force, read_requests=read_requests)
    return follow(transactions, step, out_dir).appended(alerts.ALERTS)


def _run_feed_rule(
    spark: SparkSession, data_dir: str, out_dir: str | None, rule: SqlRule
) -> DataFrame:
    """Write a rule's alerts for the transaction feed. Deduplication runs last, when few rows remain."""
    outcomes = deduplicate_by_seq(
        rule.evaluate(Archive(spark, data_dir).table("tx_feed"), "seq", "chain")
    )
    with Run.over_archive(spark, data_dir, out_dir) as run:
        if rule.can_fail:
            outcomes = checkpoint(outcomes)
            run.start_writing(
                "rule_failures",
                compact_partitions(outcomes.where("failed").select("seq", "chain")),
            )
        return run.write(alerts.ALERTS, outcomes.where("NOT failed").drop("failed"))


def alert_transfer_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write only a one-line description of every transaction.

    The format is ``HASH: STATUS: (FROM -> TO (VALUE))``.
    """
    return _run_feed_rule(spark, data_dir, out_dir, stock.transfer_line())


def alert_large_transfers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_coins: str = "10.0",
    sender: str = "",
    recipient: str = "",
) -> DataFrame:
    """Write an alert for each transaction that transfers at least ``min_coins`` from ``sender`` to ``recipient``.

    An empty sender or recipient matches any address. Amounts are compared exactly; failed transactions are included.
    """
    return _run_feed_rule(
        spark, data_dir, out_dir, stock.large_transfer(min_coins, sender, recipient)
    )


def alert_token_transfers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an alert that lists the token transfers in each transaction's logs.

    A transaction with a Transfer log that is missing its sender or recipient goes to ``rule_failures`` instead.
    """
    return _run_feed_rule(spark, data_dir, out_dir, stock.token_transfers(as_list=True))


def evm_ingest_stock_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw blocks and receipts into a transaction feed and evaluate the three built-in EVM rules.

    The feed is written to ``tx_feed.parquet``, so the output directory is an archive for jobs that read that table.
    Returns one row per block, transaction and matching rule. Rows on which a rule fails go to
    ``rule_failures``, and blocks with a missing receipt go to ``held_back``.
    """
    rules = [stock.transfer_line(), stock.large_transfer(), stock.token_transfers()]
    key_columns = [*BLOCK_KEY, "transaction_index"]
    with Run.over_archive(spark, data_dir, out_dir) as run:
        blocks, receipts = run.records_of(evm.BLOCKS, evm.RECEIPTS)
        arrival_columns = ("received_at", *ARRIVAL_ORDER)
        txs = evm.explode_transactions(
            distinct_blocks(blocks), *arrival_columns, with_header=True, keep_empty=True
        )
        with_receipts = join_complete_receipts(run, txs, receipts)
        run.start(
            lambda: run.write("tx_feed.parquet", evm.to_transaction_feed(with_receipts))
        )
        outcomes = run_rules(
            evm.fat_transactions(with_receipts), rules, keep=key_columns
        )
        run.start_writing(
            "rule_failures",
            compact_partitions(
                outcomes.where("error IS NOT NULL").drop("data", "tx_hash")
            ),
        )
        matches = outcomes.where("error IS NULL")
        return run.write(
            alerts.ALERTS,
            project(
                matches, *key_columns, "rule_id", "tx_hash", output="data['output']"
            ),
        )


def alert_event_envelopes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: Mapping[str, Sequence[Rule]] = _EVENT_RULES,
    envelope: Envelope = _EVENT_ENVELOPE,
) -> DataFrame:
    """Evaluate ``rules`` on any archive tables and publish the matches as alert events in JSON Lines.

    The default rules flag failed transactions, deployments and empty blocks. The ``envelope`` sets the event
    source, severity and chain ids. Returns the events as read back from the output, one per rule
    and message, with their metadata as a list sorted by name.
    """
    archive = Archive(spark, data_dir)
    per_table = {
        name: run_rules(archive.table(name), ruleset, keep=["seq", "chain"])
        for name, ruleset in rules.items()
    }
    event_key = ["entity", "rule_id", "seq"]
    outcomes = first_per_key(
        union_with_source_tag(per_table, "entity"), event_key, ["seq"]
    ).drop("tx_hash")
    with Run(spark, archive, out_dir) as run:
        run.start_writing(
            "rule_failures",
            compact_partitions(outcomes.where("error IS NOT NULL").drop("data")),
        )
        events = envelope.wrap(outcomes.where("error IS NULL"), *event_key).drop(
            "error", "chain"
        )
        written = run.write("events", events, JSON_LINES)
    entry = struct_of(name="entry.key", value="entry.value")
    return project(
        written,
        "rule_id",
        "* EXCEPT (rule_id, entity, blockchain, metadata)",
        chain="blockchain.name",
        chain_id="blockchain.id",
        metadata=f"sort_array(transform(map_entries(metadata), entry -> {entry}))",
    )


def alert_icp_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    above: int = 10_000,
) -> DataFrame:
    """Write a summary line for every ICP ledger transaction, and an alert for each amount ``above`` a threshold.

    Returns one row per transaction and matching rule. Both rules require a hash, a type and an amount.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        transactions = icp.ledger_transactions(run.records(icp.LEDGER_PAGES))
        keys = ["chain", "block_height"]
        details = ["transfer_type", "amount"]
        outcomes = apply_rules(
            transactions,
            [stock.icp_line(), stock.icp_amount(above)],
            keep=keys + details,
        )
        matches = outcomes.where("error IS NULL")
        return run.write(
            alerts.ALERTS,
            project(
                matches, *keys, "rule_id", "tx_hash", *details, output="data['output']"
            ),
        )


def user_script_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: Sequence[Rule] = stock.EXAMPLE_SCRIPTS,
) -> DataFrame:
    """Run user-defined rules on every row of the feed and write their results.

    Returns one row per message, rule and returned field. A rule that raises an error produces no output for that
    row and does not fail the job; ``rule_failures`` counts these errors per rule.
    """
    # Deduplicate the much smaller rule output to avoid shuffling the whole feed.
    raw_outcomes = run_rules(
        Archive(spark, data_dir).table("tx_feed"), rules, keep=["seq"]
    )
    outcomes = first_per_key(raw_outcomes, ["rule_id", "seq"], ["seq"])
    failures = (
        outcomes.where("error IS NOT NULL")
        .groupBy("rule_id")
        .agg(count("*").alias("failures"), min_by("error", "seq").alias("first_error"))
    )
    results = outcomes.selectExpr(
        "seq", "rule_id", "explode(data) AS (field, field_value)", "tx_hash"
    )
    with Run.over_archive(spark, data_dir, out_dir) as run:
        run.start_writing("rule_failures", failures)
        return run.write("results", results)


def webhook_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sender: Sender | str | None = None,
) -> DataFrame:
    """Deliver a JSON alert to a webhook for every failed transaction, retrying rejected alerts.

    ``sender`` is the webhook URL or a callable that sends a payload and returns whether it was accepted.
    Delivery is at-least-once: an alert that exhausts its retries is deferred to the next increment, and a failure
    may cause a duplicate. Returns the accepted alerts with their number of ``deliveries``.
    """
    webhook = WebhookOutput(_as_sender(sender)) if sender else _DRY_RUN_WEBHOOK
    alerts_df = _build_failure_alerts(spark, data_dir, "from_address", "to_address")

    def send_batch(increment: Increment, batch_df: DataFrame) -> None:
        webhook.write(increment, OutputTable(alerts.ALERTS, batch_df, key="tx_hash"))

    delivered = read_delivery_records(
        follow(alerts_df, send_batch, out_dir), alerts.ALERTS
    ).where("delivered_ms IS NOT NULL")
    delivery_counts = delivered.groupBy("payload").agg(count("*").alias("deliveries"))
    return delivery_counts.withColumn(
        "alert", from_json("payload", alerts_df.schema)
    ).select("alert.*", "deliveries")


def alert_outbox_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sender: Sender | str | None = None,
    clock: Callable[[], int] | None = None,
    retry_after_ms: int = 1000,
    every: str | None = None,
) -> DataFrame:
    """Deliver an alert for every failed transaction through a persistent outbox that queues rejected alerts for retry.

    A rejected alert does not block others and is due again after ``retry_after_ms``, as measured by ``clock``. Due
    alerts are attempted on each run, or each poll if ``every`` sets a polling interval, even without new rows.
    Without ``sender`` and ``clock``, the job performs four dry runs against a simulated flaky endpoint.
    Returns one row per alert: ``delivered`` or ``waiting``, the attempt count, and the delivery or next attempt time.
    """
    alerts_df = _build_failure_alerts(spark, data_dir)
    run_dir = out_dir or new_shared_path(spark, "run")

    def send_batch(increment: Increment, batch_df: DataFrame, outbox: Outbox) -> None:
        outbox.send(
            increment,
            alerts.ALERTS,
            batch_df.select(as_json(batch_df).alias("payload")),
        )

    for run_clock in [clock or wall_clock] if sender or clock else _DRY_RUN_CLOCKS:
        outbox = Outbox(
            _as_sender(sender or partial(_simulate_flaky_sender, run_clock())),
            retry_after_ms,
            run_clock,
        )
        tables = follow(
            alerts_df, partial(send_batch, outbox=outbox), run_dir, every, wake_up=True
        )
    records = read_delivery_records(tables, alerts.ALERTS).withColumn(
        "alert", from_json("payload", alerts_df.schema)
    )
    outcome = "if(delivered_ms IS NULL, 'waiting', 'delivered') AS outcome"
    return records.selectExpr(
        "alert.*", outcome, "attempts", "delivered_ms", "next_attempt_ms"
    )


def _build_failure_alerts(
    spark: SparkSession, data_dir: str, *details: str
) -> DataFrame:
    failed = _read_transaction_stream(spark, data_dir).where("receipt_status = 0")
    return deduplicate_by_seq(
        failed.selectExpr("seq", "chain", "hash AS tx_hash", "block_number", *details)
    )


def _as_sender(sender: Sender | str) -> Sender:
    return HttpSender(sender) if isinstance(sender, str) else sender


def _simulate_flaky_sender(now_ms: int, payload: str) -> bool:
    """Always reject alerts for every seventh block, and at time 0 also reject those for every fifth block."""
    block_number = json.loads(payload)["block_number"]
    return block_number % 7 != 0 and (block_number % 5 != 0 or now_ms > 0)
