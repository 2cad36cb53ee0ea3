"""Reference implementations of backfills and replays for selected blocks and transactions."""

from tests.brute_force import evm
from tests.brute_force.wire import (
    grouped,
    list_entries,
    listed_blocks,
    parse_block_number,
)


def _blocks_by_chain(tables):
    return grouped((block["chain"], block) for block in evm.evm_block_ingest(tables))


def block_range_backfill(tables):
    blocks_by_chain = _blocks_by_chain(tables)
    ranges = set()
    for chain, entry in list_entries(tables, "range"):
        if chain in blocks_by_chain and entry.count(":") == 1:
            tip = max(block["number"] for block in blocks_by_chain[chain])
            raw_start, raw_end = entry.split(":")
            start = tip if raw_start == "latest" else parse_block_number(raw_start)
            ranges.add(
                (
                    chain,
                    start,
                    {"": tip, "latest": start}.get(
                        raw_end, parse_block_number(raw_end)
                    ),
                )
            )
    return [
        block
        | {
            "range_start": start,
            "range_end": end,
            "batch": (block["number"] - start) // 10,
        }
        for chain, start, end in ranges
        for block in blocks_by_chain[chain]
        if None not in (start, end) and start <= block["number"] <= end
    ]


def block_batch_shedding(tables):
    rows = []
    for chain, blocks in _blocks_by_chain(tables).items():
        latest_by_number = {block["number"]: block for block in blocks}
        min_number, max_number = min(latest_by_number), max(latest_by_number)
        for batch, numbers in grouped(
            ((number - min_number) // 20, number) for number in latest_by_number
        ).items():
            batch_end = min(min_number + 20 * batch + 19, max_number)
            dropped_tx_counts = [
                latest_by_number[number]["transaction_count"]
                for number in numbers
                if number != batch_end
            ]
            rows.append(
                {
                    "chain": chain,
                    "batch": batch,
                    "kept_number": batch_end,
                    "kept_hash": latest_by_number.get(batch_end, {}).get("hash"),
                    "kept_transactions": latest_by_number.get(batch_end, {}).get(
                        "transaction_count"
                    ),
                    "shed_blocks": len(dropped_tx_counts),
                    "shed_transactions": sum(dropped_tx_counts),
                }
            )
    return rows


def block_list_select(tables):
    requested_blocks = grouped(listed_blocks(tables))
    skip_list = list_entries(tables, "skip")
    return [
        block
        | {"list_position": requested_blocks[block["chain"]].index(block["number"])}
        for block in evm.evm_block_ingest(tables)
        if block["number"] in requested_blocks.get(block["chain"], ())
        and (block["chain"], block["hash"].lower()) not in skip_list
    ]


def _is_requested(chain, tx_hash, requested_txs):
    return tx_hash is not None and (chain, tx_hash.lower()) in requested_txs


def blocks_of_transactions(tables):
    requested_txs = list_entries(tables, "tx")
    matches_by_block = grouped(
        ((tx["chain"], tx["block_number"]), tx["hash"].lower())
        for tx in evm.evm_tx_without_receipts(tables)
        if _is_requested(tx["chain"], tx["hash"], requested_txs)
    )
    return [
        {
            "chain": chain,
            "block_number": number,
            "wanted": len(set(matches_by_block[chain, number])),
            "list_position": position,
        }
        for chain, numbers in grouped(sorted(matches_by_block)).items()
        for position, number in enumerate(numbers)
    ]


def replay_transactions(tables):
    requested_txs = list_entries(tables, "tx")
    return [
        tx
        | {
            "original_index": tx["transaction_index"],
            "transaction_index": 0,
            "block_transaction_count": 1,
        }
        for tx in evm.settled(tables)
        if _is_requested(tx["chain"], tx["hash"], requested_txs)
    ]


def resumable_list_replay(tables):
    requested_by_chain = grouped(pair for pair in list_entries(tables, "tx") if pair[1])
    complete_flags = grouped(
        ((row["chain"], row["block_number"]), row["complete"])
        for row in evm.evm_block_metrics(tables)
    )
    replayed_by_block = grouped(
        ((tx["chain"], tx["block_number"]), tx["hash"])
        for tx in evm.settled(tables)
        if tx["chain"] not in requested_by_chain
        or tx["hash"].lower() in requested_by_chain[tx["chain"]]
    )
    rows = []
    for chain in _blocks_by_chain(tables):
        keys = [key for key in listed_blocks(tables) if key[0] == chain]
        outcomes = [
            (
                "absent"
                if key not in complete_flags
                else "done" if all(complete_flags[key]) else "pending"
            )
            for key in keys
        ]
        rows += [
            {
                "chain": chain,
                "block_number": key[1],
                "list_position": position,
                "outcome": outcomes[position],
            }
            | {
                "replayed": sorted(replayed_by_block.get(key, [])),
                "next_position": [*outcomes, "pending"].index("pending"),
            }
            for position, key in enumerate(keys)
        ]
    return rows
