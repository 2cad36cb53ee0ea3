"""Reference implementations of the rule registry and alert rules, processing requests and transactions sequentially."""

import re
from collections import Counter
from fractions import Fraction

from tests.brute_force import evm, ledgers
from tests.brute_force.evm import TRANSFER
from tests.brute_force.wire import default, digits, deduplicate_and_sort, parse_quantity

ENVELOPE = {
    "detector": "Interceptor",
    "category": "EVENT",
    "alert_type": "monitor",
    "severity": 0.15,
}
MONITORED = {"monitored_contract": "0x" + "7".zfill(40)}


def _transactions(tables):
    return [row for row in deduplicate_and_sort(tables["tx_feed"]) if row["hash"] != ""]


def _apply_rule_request(rules, request):
    """Apply a create, update or delete request to ``rules`` in place. Return False if it is rejected."""
    operation = request["request"]
    existing = rules.get(request["rule_id"])
    if operation == "update" or (operation == "create" and not existing):
        previous = existing or {"created_at": request["received_at"], "version": 0}
        rules[request["rule_id"]] = request | {
            "created_at": previous["created_at"],
            "updated_at": request["received_at"],
            "version": previous["version"] + 1,
        }
        return True
    return operation == "delete" and rules.pop(request["rule_id"], None) is not None


def _matches(rule, tx):
    for column in ("from_address", "to_address"):
        if rule[column] and (
            tx[column] is None or rule[column].lower() != tx[column].lower()
        ):
            return False
    min_coins = rule["min_coins"]
    if not min_coins:
        return True
    return (
        bool(re.fullmatch(r"[0-9]{1,20}(\.[0-9]{1,18})?", min_coins))
        and int(tx["value"]) >= Fraction(min_coins) * 10**18
    )


def rule_registry_merge(tables):
    rules, rejected = {}, Counter()
    for request in deduplicate_and_sort(tables["rule_requests"]):
        rejected[request["rule_id"]] += not _apply_rule_request(rules, request)
    return [rule | {"rejected": rejected[rule_id]} for rule_id, rule in rules.items()]


def rule_alert_stream(tables):
    rules = rule_registry_merge(tables)
    return [
        tx | ENVELOPE | MONITORED | {"rule_id": rule["rule_id"], "tx_hash": tx["hash"]}
        for tx in _transactions(tables)
        for rule in rules
        if _matches(rule, tx)
    ]


def rule_hot_swap_stream(tables):
    events = [*deduplicate_and_sort(tables["rule_requests"]), *_transactions(tables)]
    rules, rows = {}, []
    for event in sorted(events, key=lambda event: event["received_at"]):
        if "request" in event:
            _apply_rule_request(rules, event)
            continue
        for rule in rules.values():
            if _matches(rule, event):
                rows.append(
                    event
                    | {
                        "rule_id": rule["rule_id"],
                        "rule_seq": rule["seq"],
                        "tx_hash": event["hash"],
                    }
                )
    return rows


def _transfer_lines(tx):
    transfers = [
        log for log in tx["logs"] if log and (log["topics"] or [None])[0] == TRANSFER
    ]
    if any(None in [*log["topics"], None, None][1:3] for log in transfers):
        return []
    return [
        f"{log['topics'][1]} -> {log['topics'][2]}: {default(digits(parse_quantity(log['data'])), 'NaN')}"
        for log in transfers
    ]


def alert_token_transfers(tables):
    tx_lines = ((tx, _transfer_lines(tx)) for tx in _transactions(tables))
    return [
        tx | {"tx_hash": tx["hash"], "transfer_count": len(lines), "transfers": lines}
        for tx, lines in tx_lines
        if lines
    ]


def evm_ingest_stock_alerts(tables):
    rows = []
    for tx in evm.settled(tables):
        sender, recipient, value = (
            tx[name] or "" for name in ("from_address", "to_address", "value")
        )
        outputs = {
            "transfer_line": f"{tx['hash']}: {default(tx['status'], 1)}: ({sender} -> {recipient} ({value}))"
        }
        if int(value or 0) >= 10**19:
            coins = f"{value[:-18]}.{value[-18:]}".rstrip("0").rstrip(".")
            outputs["large_transfer"] = (
                f"value = {coins}, to={recipient}, from={sender}"
            )
        if lines := _transfer_lines(tx):
            outputs["token_transfers"] = ", ".join(lines)
        rows += [
            tx | {"rule_id": rule, "tx_hash": tx["hash"], "output": output}
            for rule, output in outputs.items()
        ]
    return rows


def alert_event_envelopes(tables):
    empty_blocks = (row for row in tables["chain_heads"] if row["tx_count"] == 0)
    matches = [
        (row, "empty_block", {"block_hash": "block_hash"}) for row in empty_blocks
    ]
    for row in deduplicate_and_sort(tables["tx_feed"]):
        if row["receipt_status"] == 0:
            matches.append((row, "failed", {"tx_hash": "hash", "to": "to_address"}))
        if row["to_address"] is None and row["hash"] != "":
            matches.append(
                (
                    row,
                    "deployment",
                    {
                        "tx_hash": "hash",
                        "monitored_contract": "receipt_contract_address",
                    },
                )
            )
    rows = []
    for row, rule_id, columns in matches:
        metadata = (
            {"tx_hash": ""}
            | MONITORED
            | {name: row[column] or "" for name, column in columns.items()}
        )
        event = {
            "rule_id": rule_id,
            "source": "ingest:rules",
            "chain_id": {"alder": "770000", "birch": "770001"}.get(row["chain"], ""),
            "metadata": [
                {"name": name, "value": value}
                for name, value in sorted(metadata.items())
            ],
        }
        rows.append(row | ENVELOPE | event)
    return rows


def alert_icp_rules(tables):
    rows = []
    for tx in ledgers.icp_ledger_transaction_ingest(tables):
        if None in (tx["transaction_hash"], tx["transfer_type"], tx["amount"]):
            continue
        alert = tx | {"tx_hash": tx["transaction_hash"]}
        payment = (
            f"({tx['from_account'] or ''} -> {tx['to_account'] or ''} ({tx['amount']}))"
        )
        rows.append(
            alert
            | {
                "rule_id": "icp_line",
                "output": f"{alert['tx_hash']}: {tx['transfer_type']}: {payment}",
            }
        )
        if tx["amount"] > 10_000:
            rows.append(alert | {"rule_id": "icp_amount", "output": None})
    return rows


def alert_outbox_delivery(tables):
    rows = []
    for tx in (tx for tx in _transactions(tables) if tx["receipt_status"] == 0):
        attempts = 0
        next_attempt_ms = 0
        delivered_ms = None
        for now_ms in (0, 500, 1000, 2500):
            if next_attempt_ms is not None and next_attempt_ms <= now_ms:
                attempts += 1
                delivery_failed = tx["block_number"] % 7 == 0 or (
                    tx["block_number"] % 5 == 0 and attempts == 1
                )
                next_attempt_ms, delivered_ms = (
                    (now_ms + 1000, None) if delivery_failed else (None, now_ms)
                )
        record = {
            "attempts": attempts,
            "delivered_ms": delivered_ms,
            "next_attempt_ms": next_attempt_ms,
        }
        rows.append(
            tx
            | record
            | {
                "tx_hash": tx["hash"],
                "outcome": "waiting" if next_attempt_ms else "delivered",
            }
        )
    return rows
