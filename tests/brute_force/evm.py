"""Reference implementations of the EVM ingestion jobs. Rows may include columns that the job does not return."""

import math
import re
from collections import Counter

from tests.brute_force.heads import judged
from tests.brute_force.wire import (
    INT,
    default,
    digits,
    documents,
    firsts,
    grouped,
    deduplicate_and_sort,
    ms,
    parse_quantity,
    to_ms,
)

TRANSFER = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"


def is_block(block):
    return None not in (block.hex("number"), block.text("hash"), block.hex("timestamp"))


def blocks(tables):
    """Return deduplicated blocks as {(chain, hash): block}, in first-seen order."""
    parsed = (
        (row["chain"], document["result"])
        for row, document in documents(tables["evm_blocks"])
    )
    return firsts(
        ((chain, block.text("hash")), block)
        for chain, block in parsed
        if is_block(block)
    )


def receipts(tables, choose=dict):
    """Return {(chain, block hash, tx hash): receipt}, deduplicated by ``choose`` (the default keeps the latest)."""
    keyed = (
        (
            (row["chain"], receipt.text("blockHash"), receipt.text("transactionHash")),
            receipt,
        )
        for row, document in documents(tables["evm_receipts"])
        for receipt in document.items("result") or [document["result"]]
    )
    return choose((key, receipt) for key, receipt in keyed if None not in key)


def head_frames(tables):
    parsed = (
        (row, document["params.result"])
        for row, document in documents(tables["ws_frames"], "head", False)
    )
    return [(row, head) for row, head in parsed if is_block(head)]


def heads(tables):
    return firsts(
        ((row["chain"], head.text("hash")), head) for row, head in head_frames(tables)
    )


def header(block):
    return {
        "number": block.hex("number"),
        "hash": block.text("hash"),
        "parent_hash": block.text("parentHash"),
        "nonce": block.text("nonce"),
        "sha3_uncles": block.text("sha3Uncles"),
        "logs_bloom": block.text("logsBloom"),
        "transactions_root": block.text("transactionsRoot"),
        "state_root": block.text("stateRoot"),
        "receipts_root": block.text("receiptsRoot"),
        "miner": block.text("miner"),
        "difficulty": block.hex_text("difficulty"),
        "total_difficulty": block.hex_text("totalDifficulty"),
        "size": block.hex("size"),
        "extra_data": block.text("extraData"),
        "gas_limit": block.hex("gasLimit"),
        "gas_used": block.hex("gasUsed"),
        "ts": to_ms(block.hex("timestamp")),
        "transaction_count": len(block.items("transactions")),
        "base_fee_per_gas": block.hex("baseFeePerGas"),
    }


def transaction(tx):
    return {
        "hash": tx.text("hash"),
        "from_address": tx.text("from"),
        "to_address": tx.text("to"),
        "gas": tx.hex("gas"),
        "gas_price": tx.hex_text("gasPrice"),
        "input": tx.text("input"),
        "value": tx.hex_text("value"),
        "nonce": tx.hex_text("nonce"),
        "max_fee_per_gas": tx.hex_text("maxFeePerGas"),
        "max_priority_fee_per_gas": tx.hex_text("maxPriorityFeePerGas"),
        "transaction_type": tx.hex("type", INT),
        "chain_id": tx.hex("chainId"),
    }


def outcome(receipt):
    logs = [
        {
            "log_index": log.hex("logIndex", INT),
            "address": log.text("address"),
            "data": log.text("data"),
            "topics": log.texts("topics"),
        }
        for log in receipt.items("logs")
    ]
    return {
        "cumulative_gas_used": receipt.hex("cumulativeGasUsed") or 0,
        "gas_used": receipt.hex("gasUsed") or 0,
        "contract_address": receipt.text("contractAddress"),
        "status": receipt.hex("status", INT),
        "effective_gas_price": receipt.hex_text("effectiveGasPrice"),
        "logs": logs,
    }


def to_block_columns(chain, block):
    block_header = header(block)
    return {
        "chain": chain,
        "block": block_header,
        "block_hash": block_header["hash"],
        "block_number": block_header["number"],
        "block_timestamp": block_header["ts"],
        "block_miner": block_header["miner"],
        "block_transaction_count": block_header["transaction_count"],
        "ts": block_header["ts"],
        "size": block_header["size"],
        "receipts_root": block_header["receipts_root"],
    }


def join_receipts(tables, choose=dict):
    """Left join transactions to receipts, yielding each block's columns and its (transaction, receipt or None) pairs."""
    receipts_by_key = receipts(tables, choose)
    for (chain, block_hash), block in blocks(tables).items():
        pairs = []
        for index, tx in enumerate(block.items("transactions")):
            receipt = receipts_by_key.get((chain, block_hash, tx.text("hash")))
            pairs.append(
                (
                    transaction(tx) | {"transaction_index": index},
                    outcome(receipt) if receipt else None,
                )
            )
        yield to_block_columns(chain, block), pairs


def settled(tables, choose=dict):
    complete = (
        (block, pairs)
        for block, pairs in join_receipts(tables, choose)
        if all(receipt for _, receipt in pairs)
    )
    return [block | tx | receipt for block, pairs in complete for tx, receipt in pairs]


def evm_block_ingest(tables):
    return [
        {"chain": chain} | header(block) for (chain, _), block in blocks(tables).items()
    ]


def evm_transaction_ingest(tables):
    return settled(tables)


def evm_fat_tx_ingest(tables):
    return [row | {"simulation": None} for row in settled(tables)]


def evm_log_ingest(tables):
    return [
        tx | log | {"receipt_contract": tx["contract_address"]}
        for tx in settled(tables)
        for log in tx["logs"]
    ]


def evm_transfer_ingest(tables):
    def decode_address(topic):
        return None if topic is None else "0x" + topic[26:]

    rows = []
    for log in evm_log_ingest(tables):
        topics = log["topics"]
        if len(topics) >= 3 and (topics[0] or "").lower().startswith(
            "0xddf252ad1be2c89b"
        ):
            value = digits(
                parse_quantity(topics[3] if len(topics) == 4 else log["data"])
            )
            addresses = {
                "from_address": decode_address(topics[1]),
                "to_address": decode_address(topics[2]),
            }
            rows.append(
                log | addresses | {"token_address": log["address"], "value": value}
            )
    return rows


def totals(keyed_amounts):
    return [
        {
            "chain": chain,
            "token": token,
            "transfers": len(amounts),
            "total": str(sum(amounts)),
            "smallest": str(min(amounts)),
            "largest": str(max(amounts)),
        }
        for (chain, token), amounts in grouped(keyed_amounts).items()
    ]


def evm_transfer_totals(tables):
    canonical_hashes = {
        (chain, block.hex("number")): block_hash
        for (chain, block_hash), block in blocks(tables).items()
    }
    canonical_txs = (
        tx
        for tx in settled(tables)
        if canonical_hashes[tx["chain"], tx["block_number"]] == tx["block_hash"]
    )
    sorted_txs = sorted(
        canonical_txs, key=lambda tx: (tx["block_number"], tx["transaction_index"])
    )
    return totals(
        ((tx["chain"], log["address"].lower()), int(log["data"], 16))
        for tx in {(tx["chain"], tx["hash"]): tx for tx in sorted_txs}.values()
        for log in tx["logs"]
        if is_transfer(log, topics=3) and is_word(log["data"])
    )


def is_word(text):
    return bool(re.fullmatch("0x[0-9a-fA-F]{64}", text or ""))


def is_transfer(log, topics):
    log_topics = log["topics"] or []
    return (
        len(log_topics) == topics
        and (log_topics[0] or "").lower() == TRANSFER
        and log["address"] is not None
    )


def evm_gated_entity_stream(tables):
    rows = [
        block | {"entity": "tx.export", "hash": ""}
        for block, pairs in join_receipts(tables)
        if not pairs
    ]
    for tx in settled(tables, firsts):
        rows += [
            tx | {"entity": entity, "address": tx["to_address"]}
            for entity in ("transaction", "tx", "tx.export")
        ]
        for log in tx["logs"]:
            is_transfer_log = len(log["topics"]) >= 3 and (
                log["topics"][0] or ""
            ).lower().startswith(TRANSFER[:18])
            rows += [
                tx | log | {"entity": entity, "status": None}
                for entity in ["log"] + ["transfer"] * is_transfer_log
            ]
    return [dict.fromkeys(("log_index", "address", "status")) | row for row in rows]


def evm_export_tx_ingest(tables):
    receipt_columns = (
        "cumulative_gas_used",
        "gas_used",
        "contract_address",
        "status",
        "effective_gas_price",
    )
    placeholder = {
        **dict.fromkeys(
            (
                "to_address",
                "max_fee_per_gas",
                "max_priority_fee_per_gas",
                *receipt_columns,
            )
        ),
        **dict.fromkeys(("hash", "from_address", "input"), ""),
        **dict.fromkeys(("nonce", "value", "gas_price"), "0"),
        **dict.fromkeys(
            ("transaction_index", "gas", "cumulative_gas_used", "gas_used"), 0
        ),
        "logs": [],
    }
    rows = settled(tables) + [
        block | placeholder for block, pairs in join_receipts(tables) if not pairs
    ]
    return [
        row | {f"receipt_{name}": row[name] for name in receipt_columns} for row in rows
    ]


def evm_tx_without_receipts(tables):
    return [
        block
        | tx
        | {
            "status": 1,
            "log_count": 0,
            "gas_used": tx["gas"],
            "cumulative_gas_used": tx["gas"],
        }
        | {"effective_gas_price": tx["gas_price"], "contract_address": tx["to_address"]}
        for block, pairs in join_receipts(tables)
        for tx, _ in pairs
    ]


def evm_block_metrics(tables):
    rows = []
    for block, pairs in join_receipts(tables):
        matched_receipts = [receipt for _, receipt in pairs if receipt]
        without_input = sum(tx["input"] in (None, "", "0x") for tx, _ in pairs)
        counts = {
            "transactions": len(pairs),
            "receipts": len(matched_receipts),
            "log_count": sum(len(receipt["logs"]) for receipt in matched_receipts),
            "with_input": len(pairs) - without_input,
            "without_input": without_input,
            "complete": len(matched_receipts) == len(pairs),
        }
        rows.append(block | counts)
    return rows


def evm_multi_entity_run(tables):
    keyed_numbers = [
        (("block", row["chain"]), row["number"]) for row in evm_block_ingest(tables)
    ]
    for entity, job in {
        "tx": settled,
        "log": evm_log_ingest,
        "transfer": evm_transfer_ingest,
    }.items():
        keyed_numbers += [
            ((entity, row["chain"]), row["block_number"]) for row in job(tables)
        ]
    return [
        {
            "entity": entity,
            "chain": chain,
            "records": len(numbers),
            "first_block": min(numbers),
            "last_block": max(numbers),
        }
        for (entity, chain), numbers in grouped(keyed_numbers).items()
    ]


def evm_resumable_ingest(tables):
    rows = []
    for chain_blocks in grouped(
        (row["chain"], row) for row in evm_block_metrics(tables)
    ).values():
        pending = [row["block_number"] for row in chain_blocks if not row["complete"]]
        cursor = min(
            pending, default=max(row["block_number"] for row in chain_blocks) + 1
        )
        for row in chain_blocks:
            missing = row["transactions"] - row["receipts"]
            written = row["transactions"] * row["complete"]
            rows.append(
                row
                | {
                    "missing_receipts": missing,
                    "written_rows": written,
                    "next_block": cursor,
                }
            )
    return rows


def evm_head_stream(tables):
    return [
        row
        | header(head)
        | {"size": 0, "transaction_count": -1, "miner": default(head.text("miner"), "")}
        for row, head in head_frames(tables)
    ]


def evm_head_block_join(tables):
    tx_fields = ("hash", "from_address", "to_address", "value", "gas_used", "status")
    bodies = {
        (block["chain"], block["block_hash"]): [
            {name: (tx | receipt)[name] for name in tx_fields} for tx, receipt in pairs
        ]
        for block, pairs in join_receipts(tables)
        if all(receipt for _, receipt in pairs)
    }
    return [
        header(head)
        | {"chain": key[0], "complete": key in bodies}
        | {
            "transactions": bodies.get(key, []),
            "transaction_count": len(bodies.get(key, [])),
        }
        for key, head in heads(tables).items()
    ]


def evm_head_transaction_stream(tables):
    heads_by_key = heads(tables)
    return [
        row
        for row in settled(tables, firsts)
        if (row["chain"], row["block_hash"]) in heads_by_key
    ]


def _block_arrivals(tables):
    parsed = (
        (row, document["result"]) for row, document in documents(tables["evm_blocks"])
    )
    return [
        ((row["chain"], block.text("hash")), row)
        for row, block in parsed
        if is_block(block)
    ]


def evm_reorg_aware_ingest(tables, depth=10):
    rows = {
        key: to_block_columns(key[0], block) | {"reorgs": 0, "displaced": 0}
        for key, block in blocks(tables).items()
    }
    for block, outcome, displaced in judged(
        (rows[key] for key, _ in _block_arrivals(tables)), depth
    ):
        block.update(
            reorgs=block["reorgs"] + (outcome == "reorg"),
            displaced=block["displaced"] + len(displaced),
        )
        for affected_block in (block, *displaced):
            affected_block["standing"] = affected_block is block
    tx_hashes_by_block = grouped(
        ((tx["chain"], tx["block_hash"]), tx["hash"]) for tx in settled(tables)
    )
    return [
        row | {"stored": tx_hashes_by_block.get(key, []) if row["standing"] else []}
        for key, row in rows.items()
    ]


def evm_ingest_round_metrics(tables, rows_per_round=None):
    feeds = {
        name: deduplicate_and_sort(tables[name])
        for name in ("evm_blocks", "evm_receipts")
    }
    batch_sizes = {
        name: rows_per_round or math.ceil(len(feed) / 4) for name, feed in feeds.items()
    }
    rows, previous_totals, round_number = [], {}, 0
    while any(
        round_number * batch_sizes[name] < len(feed) for name, feed in feeds.items()
    ):
        round_number += 1
        consumed = {
            name: feed[: round_number * batch_sizes[name]]
            for name, feed in feeds.items()
        }
        response_counts = Counter(
            row["chain"] for feed in consumed.values() for row in feed
        )
        totals = {
            chain: Counter(responses=count) for chain, count in response_counts.items()
        }
        for block, pairs in join_receipts(consumed, firsts):
            is_complete = all(receipt for _, receipt in pairs)
            totals[block["chain"]].update(new_blocks=1, written_blocks=is_complete)
            for tx, receipt in pairs if is_complete else ():
                input_metric = (
                    "without_input" if tx["input"] in (None, "", "0x") else "with_input"
                )
                totals[block["chain"]].update(
                    {
                        "transactions": 1,
                        "log_count": len(receipt["logs"]),
                        input_metric: 1,
                    }
                )
        for chain, chain_totals in totals.items():
            if delta := chain_totals - previous_totals.get(chain, Counter()):
                metric_names = "responses new_blocks written_blocks transactions log_count with_input without_input"
                pending = chain_totals["new_blocks"] - chain_totals["written_blocks"]
                round_columns = {
                    "round_number": round_number,
                    "chain": chain,
                    "pending_blocks": pending,
                }
                rows.append(
                    round_columns | {name: delta[name] for name in metric_names.split()}
                )
        previous_totals = totals
    return rows


def evm_receipt_reconcile(tables):
    blocks_by_key = blocks(tables)
    receipts_by_key = receipts(tables, grouped)
    txs = (
        (key, index, tx)
        for key, block in blocks_by_key.items()
        for index, tx in enumerate(block.items("transactions"))
    )
    tx_indexes = firsts(
        ((*key, tx.text("hash")), index)
        for key, index, tx in txs
        if tx.text("hash") is not None
    )
    rows = []
    for key in tx_indexes.keys() | receipts_by_key.keys():
        block, receipt = (
            blocks_by_key.get(key[:2]),
            receipts_by_key.get(key, [None])[-1],
        )
        status = (
            ("matched" if receipt else "no_receipt")
            if key in tx_indexes
            else ("unlisted" if block else "no_block")
        )
        rows.append(
            dict(zip(("chain", "block_hash", "hash"), key, strict=True), outcome=status)
            | {
                "block_number": block and block.hex("number"),
                "transaction_index": tx_indexes.get(key),
            }
            | {
                "gas_used": receipt and receipt.hex("gasUsed"),
                "status": receipt and receipt.hex("status", INT),
            }
            | {
                "log_count": receipt and len(receipt.items("logs")),
                "answers": len(receipts_by_key.get(key, [])),
            }
        )
    return rows


def evm_head_deadline_stream(tables, deadline_ms=60_000):
    arrivals = firsts(_block_arrivals(tables))
    rows = {}
    for frame, head in head_frames(tables):
        key = (frame["chain"], head.text("hash"))
        announced_ms = ms(frame["received_at"])
        wait_ms = (
            ms(arrivals[key]["received_at"]) - announced_ms
            if key in arrivals
            else math.inf
        )
        deadline_columns = {
            "answered": wait_ms <= deadline_ms,
            "wait_ms": wait_ms if wait_ms <= deadline_ms else None,
        }
        rows.setdefault(
            key,
            to_block_columns(key[0], head)
            | {"announced_ms": announced_ms}
            | deadline_columns,
        )
    return list(rows.values())
