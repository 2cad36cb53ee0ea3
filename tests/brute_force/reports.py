"""Reference implementations of the token, address and activity reports."""

import re
import string
from collections import Counter
from datetime import UTC, timedelta
from hashlib import sha256

from tests.brute_force import bitcoin, evm, ledgers
from tests.brute_force.evm import is_transfer, is_word
from tests.brute_force.wire import (
    EPOCH,
    default,
    grouped,
    deduplicate_and_sort,
    list_entries,
)


def latest_transactions(tables):
    return list(
        {
            (tx["chain"], tx["hash"]): tx
            for tx in deduplicate_and_sort(tables["tx_feed"])
            if tx["hash"] != ""
        }.values()
    )


def _transfers(tables):
    for tx in latest_transactions(tables):
        for log in filter(None, tx["logs"]):
            if is_transfer(log, topics=3) and is_word(log["data"]):
                yield (tx["chain"], log["address"].lower()), *log["topics"][1:], int(
                    log["data"], 16
                )


def _latest_blocks(tables):
    """Yield the latest row for each (chain, block number), along with all transactions that share its block hash."""
    for rows in grouped(
        ((row["chain"], row["block_number"]), row)
        for row in deduplicate_and_sort(tables["tx_feed"])
    ).values():
        yield rows[-1], [
            row
            for row in rows
            if row["block_hash"] == rows[-1]["block_hash"] and row["hash"] != ""
        ]


def nft_current_owners(tables):
    current_txs = latest_transactions(
        {"tx_feed": [tx for _, block_txs in _latest_blocks(tables) for tx in block_txs]}
    )
    transfers_by_nft = grouped(
        (
            (tx["chain"], log["address"].lower(), str(int(log["topics"][3], 16))),
            (tx, log["topics"][2]),
        )
        for tx in sorted(
            current_txs,
            key=lambda tx: (tx["block_number"], tx["transaction_index"], tx["seq"]),
        )
        for log in filter(None, tx["logs"])
        if is_transfer(log, topics=4) and all(map(is_word, log["topics"][1:]))
    )
    return [
        tx
        | {
            "token": token,
            "token_id": token_id,
            "owner": "0x" + recipient[-40:].lower(),
        }
        | {"tx_hash": tx["hash"], "transfers": len(prior_transfers) + 1}
        for (_, token, token_id), (
            *prior_transfers,
            (tx, recipient),
        ) in transfers_by_nft.items()
    ]


def miner_fee_revenue(tables):
    totals_by_key = {}
    for block, block_txs in _latest_blocks(tables):
        key = (
            block["chain"],
            block["block_time"].astimezone(UTC).date(),
            block["block_miner"].lower(),
        )
        totals = totals_by_key.setdefault(
            key, dict.fromkeys(("blocks", "transactions", "fees", "burned"), 0)
        )
        totals["blocks"] += 1
        for tx in {tx["hash"]: tx for tx in block_txs}.values():
            totals["transactions"] += 1
            totals["fees"] += tx["receipt_gas_used"] * default(
                tx["receipt_effective_gas_price"], tx["gas_price"]
            )
            totals["burned"] += tx["receipt_gas_used"] * (
                block["block_base_fee_per_gas"] or 0
            )
    return [
        {
            "chain": chain,
            "block_date": day,
            "miner": miner,
            "tips": totals["fees"] - totals["burned"],
        }
        | totals
        for (chain, day, miner), totals in totals_by_key.items()
    ]


def token_volume_totals(tables):
    return evm.totals((token, amount) for token, _, _, amount in _transfers(tables))


def token_net_balances(tables):
    deltas_by_holder = grouped(
        ((*token, "0x" + topic[-40:].lower()), (sign, amount))
        for token, sender, recipient, amount in _transfers(tables)
        if is_word(sender) and is_word(recipient)
        for topic, sign in ((sender, -1), (recipient, 1))
    )
    return [
        {
            "chain": chain,
            "token": token,
            "holder": holder,
            "net": str(sum(sign * amount for sign, amount in deltas)),
        }
        | {
            "incoming": sum(sign > 0 for sign, _ in deltas),
            "outgoing": sum(sign < 0 for sign, _ in deltas),
        }
        for (chain, token, holder), deltas in deltas_by_holder.items()
    ]


def cross_chain_daily_activity(tables):
    def make_activity_getter(time_path, transactions_path="transactions"):
        return lambda block: (
            block.whole(time_path),
            len(block.items(transactions_path)),
        )

    def get_stellar_activity(ledger):
        counts = (
            ledger.whole(f"{outcome}_transaction_count") or 0
            for outcome in ("successful", "failed")
        )
        return ledger.time_ms("closed_at") // 1000, sum(counts)

    icp_entries = ledgers.icp_entries(tables, lambda entry: entry.text("block_hash"))
    families = {
        "evm": (
            evm.blocks(tables),
            lambda block: (block.hex("timestamp"), len(block.items("transactions"))),
        ),
        "btc": (bitcoin.blocks(tables), make_activity_getter("time", "tx")),
        "starknet": (
            ledgers.starknet_blocks(tables),
            make_activity_getter("timestamp"),
        ),
        "vechain": (
            ledgers.vechain_blocks(tables, "vechain_block"),
            make_activity_getter("timestamp"),
        ),
        "solana": (ledgers.solana_blocks(tables), make_activity_getter("blockTime")),
        "stellar": (
            ledgers.stellar_ledgers(tables, lambda ledger: ledger.text("hash")),
            get_stellar_activity,
        ),
        "icp": (icp_entries, lambda entry: (entry.whole("created_at"), 1)),
    }
    tx_counts = []
    for family, (blocks, get_activity) in families.items():
        for (chain, _), block in blocks.items():
            seconds, tx_count = get_activity(block)
            tx_counts.append(
                ((family, chain, (EPOCH + timedelta(seconds=seconds)).date()), tx_count)
            )
    return [
        {
            "family": family,
            "chain": chain,
            "block_date": day,
            "blocks": len(counts),
            "transactions": sum(counts),
        }
        | {"empty_blocks": counts.count(0), "largest_block": max(counts)}
        for (family, chain, day), counts in grouped(tx_counts).items()
    ]


def fund_flow_trace(tables):
    watchlist = {
        (chain, entry) for chain, entry in list_entries(tables, "address") if entry
    }
    untainted_payments = [
        (
            (tx["chain"], tx["from_address"].lower()),
            (tx["chain"], tx["to_address"].lower()),
            tx["block_number"],
        )
        for tx in latest_transactions(tables)
        if tx["value"] > 0
        and tx["to_address"] is not None
        and tx["receipt_status"] != 0
    ]
    taint_blocks_by_address = {address: [] for address in watchlist}
    while True:
        remaining_payments = []
        for payer, payee, block_number in untainted_payments:
            if (
                payer in watchlist
                or min(taint_blocks_by_address.get(payer, [block_number + 1]))
                <= block_number
            ):
                taint_blocks_by_address.setdefault(payee, []).append(block_number)
            else:
                remaining_payments.append((payer, payee, block_number))
        if remaining_payments == untainted_payments:
            break
        untainted_payments = remaining_payments
    return [
        {"chain": chain, "address": address, "watched": (chain, address) in watchlist}
        | {
            "first_block": min(block_numbers, default=None),
            "tainted_payments": len(block_numbers),
        }
        for (chain, address), block_numbers in taint_blocks_by_address.items()
    ]


def _to_tron_address(address):
    if not re.fullmatch("0x[0-9a-fA-F]{40}", address):
        return None
    alphabet = [
        symbol
        for symbol in sorted(string.digits + string.ascii_letters)
        if symbol not in "0OIl"
    ]
    payload = bytes.fromhex("41" + address[2:])
    number = int.from_bytes(payload + sha256(sha256(payload).digest()).digest()[:4])
    return "".join(
        alphabet[number // 58**exponent % 58] for exponent in reversed(range(34))
    )


def address_formats(tables):
    columns = ("from_address", "to_address", "receipt_contract_address", "block_miner")
    address_counts = Counter(
        row[column]
        for row in deduplicate_and_sort(tables["tx_feed"])
        for column in columns
        if row[column] is not None
    )
    return [
        {"address": address, "uses": count}
        | {
            "lower_form": address.lower(),
            "upper_form": address.upper(),
            "tron_form": _to_tron_address(address),
        }
        for address, count in address_counts.items()
    ]


def _block_date(tx):
    return tx["block_time"].astimezone(UTC).date()


def active_senders_approx(tables):
    calls = (
        tx
        for tx in tables["tx_feed"]
        if tx["hash"] != "" and tx["to_address"] is not None
    )
    return [
        {
            "chain": chain,
            "recipient": recipient,
            "active_days": len(set(map(_block_date, txs))),
        }
        | {"senders": len({tx["from_address"].lower() for tx in txs})}
        for (chain, recipient), txs in grouped(
            ((tx["chain"], tx["to_address"].lower()), tx) for tx in calls
        ).items()
    ]


def gas_price_quantiles_approx(tables):
    """Return daily gas price statistics per chain, with the full sorted ``prices`` list instead of percentiles."""
    daily_prices = grouped(
        (
            (tx["chain"], _block_date(tx)),
            default(tx["receipt_effective_gas_price"], tx["gas_price"]),
        )
        for tx in latest_transactions(tables)
    )
    return [
        {
            "chain": chain,
            "block_date": day,
            "transactions": len(prices),
            "prices": sorted(prices),
        }
        | {"lowest": min(prices), "highest": max(prices)}
        for (chain, day), prices in daily_prices.items()
    ]


def tx_failure_model(tables):
    """Return the labeled holdout transactions, without model scores."""
    holdout_txs = (
        tx for tx in latest_transactions(tables) if tx["block_number"] % 5 == 0
    )
    return [
        tx | {"failed": tx["receipt_status"] == 0}
        for tx in holdout_txs
        if tx["receipt_status"] in (0, 1)
    ]
