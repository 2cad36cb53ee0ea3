"""Streaming steps that maintain the rule store and generate alerts from its rules."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_micros

from ledgerloom.functions.sql import project
from ledgerloom.rules import store
from ledgerloom.rules.conditions import compile_conditions, match_conditions
from ledgerloom.rules.events import Envelope
from ledgerloom.storage import checkpoint
from ledgerloom.streaming.increments import Increment

ALERTS = "alerts"
RULES = "rules"


def update_rule_store(increment: Increment, requests: DataFrame) -> None:
    """Apply valid requests to the ``rules`` table and write the rest to ``rejected_requests``."""
    previous_rules = increment.previous(RULES, store.STORE_SCHEMA)
    validated = checkpoint(store.validate_requests(previous_rules, requests))
    rejected = validated.where("refusal IS NOT NULL").select(
        *requests.columns, "refusal"
    )
    increment.start_writing("rejected_requests", rejected)
    increment.start_writing(RULES, store.apply_requests(previous_rules, validated))


def forward_and_alert(
    increment: Increment,
    transactions: DataFrame,
    *,
    rules: DataFrame,
    envelope: Envelope
) -> None:
    """Write every transaction to ``transactions``, and an event to ``alerts`` for each rule it matches.

    ``rules`` holds compiled conditions. Rules that cannot be applied are written to ``faulty_rules``.
    """
    increment.start_writing(
        "faulty_rules", rules.where("faulty").select("rule_id", "min_coins")
    )
    written = increment.write("transactions", transactions)
    matches = project(
        match_conditions(written, rules),
        "seq",
        "rule_id",
        "chain",
        "value",
        data="map('tx_hash', hash)",
    )
    increment.start_writing(ALERTS, envelope.wrap(matches, "chain", "seq", "rule_id"))


def alert_by_rules_in_force(
    increment: Increment,
    transactions: DataFrame,
    *,
    read_requests: Callable[[], DataFrame]
) -> None:
    """Match each transaction against the rule versions that were active when it was received.

    Requests are reloaded for every increment, so rule changes need no restart. Versions active at any point
    during the increment are written to ``rules``, and a replayed increment reuses those versions.
    """
    transactions = checkpoint(transactions)
    received_us = unix_micros("received_at")
    min_us, max_us = transactions.agg(F.min(received_us), F.max(received_us)).first()
    overlaps = (unix_micros("valid_from") <= max_us) & coalesce(
        unix_micros("valid_to") > min_us, lit(True)
    )
    versions = increment.write(
        RULES,
        compile_conditions(store.build_rule_history(read_requests()).where(overlaps)),
    )
    is_active = (
        "valid_from <= received_at AND (valid_to IS NULL OR received_at < valid_to)"
    )
    matches = match_conditions(transactions, versions).where(is_active)
    increment.start_writing(
        ALERTS, project(matches, "seq", "rule_id", "rule_seq", "chain", tx_hash="hash")
    )
