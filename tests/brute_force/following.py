"""Reference implementation of head tracking across all ledger families, processing blocks sequentially."""

from collections import Counter

from tests.brute_force import bitcoin, evm, ledgers
from tests.brute_force.heads import judged
from tests.brute_force.wire import documents


def _received_blocks(tables):
    """Yield (kind, chain, number, hash) for every valid block, including duplicates, in arrival order per kind."""
    for row, document in documents(tables["evm_blocks"]):
        if evm.is_block(block := document["result"]):
            yield "evm", row["chain"], block.hex("number"), block.text("hash")
    for chain, block in bitcoin.received(tables):
        yield "block", chain, block.whole("height"), block.text("hash")
    for kind, (
        extract_blocks,
        number_path,
        hash_path,
        time_path,
    ) in _NODE_KINDS.items():
        for row, document in documents(tables["node_responses"], kind):
            for block in extract_blocks(document):
                timestamp = (
                    block.time_ms(time_path)
                    if kind == "stellar_ledger"
                    else block.whole(time_path)
                )
                if None not in (
                    block.whole(number_path),
                    block.text(hash_path),
                    timestamp,
                ):
                    yield kind, row["chain"], block.whole(number_path) + (
                        kind == "solana_block"
                    ), block.text(hash_path)


# Response kind -> (block extractor, number path, hash path, timestamp path).
_NODE_KINDS = {
    "icp_ledger": (
        lambda page: page.items("blocks"),
        "block_height",
        "block_hash",
        "created_at",
    ),
    "icp_rosetta": (
        lambda doc: [doc["block"]],
        "block_identifier.index",
        "block_identifier.hash",
        "timestamp",
    ),
    "starknet_block": (
        lambda doc: [doc["result"]],
        "block_number",
        "block_hash",
        "timestamp",
    ),
    "vechain_expanded": (lambda doc: [doc], "number", "id", "timestamp"),
    "solana_block": (
        lambda doc: [doc["result"]],
        "parentSlot",
        "blockhash",
        "blockTime",
    ),
    "stellar_ledger": (lambda doc: [doc], "sequence", "hash", "closed_at"),
}


def multi_ledger_follow(tables, depth=10):
    evm_rows = evm.evm_resumable_ingest(tables)
    record_counts = Counter(
        {
            ("evm", row["chain"], row["block_hash"]): row["written_rows"]
            for row in evm_rows
        }
    )
    for row in ledgers.multi_ledger_resumable_ingest(tables):
        record_counts[row["kind"], row["chain"], row["block_hash"]] = row["records"]
    heads = (
        {
            "chain": (kind, chain),
            "block_number": number,
            "block_hash": block_hash,
            "key": (kind, chain, block_hash),
        }
        for kind, chain, number, block_hash in _received_blocks(tables)
    )
    blocks = {}
    for head, outcome, displaced in judged(heads, depth):
        block = blocks.setdefault(
            head["key"],
            {"block_number": head["block_number"], "received": 0, "displaced": 0},
        )
        block["received"] += 1
        block["displaced"] += len(displaced)
        for displaced_head in displaced:
            blocks[displaced_head["key"]]["standing"] = False
        if outcome != "repeat":
            block["standing"] = True
    return [
        dict(zip(("kind", "chain", "block_hash"), key, strict=True))
        | block
        | {"records": record_counts[key]}
        for key, block in blocks.items()
    ]
