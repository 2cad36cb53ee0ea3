"""Reference implementations of the jobs for Bitcoin-style chains."""

from tests.brute_force.wire import (
    INT,
    Json,
    default,
    documents,
    firsts,
    listed_blocks,
    to_ms,
)


def received(tables):
    """Yield (chain, block) for every valid block, including duplicates."""
    for row, document in documents(tables["btc_responses"], "block"):
        block = document["result"] if "result" in document.value else document
        if None not in (block.text("hash"), block.whole("height"), block.whole("time")):
            yield row["chain"], block


def blocks(tables):
    """Return deduplicated blocks as {(chain, hash): block}, in first-seen order."""
    return firsts(
        ((chain, block.text("hash")), block) for chain, block in received(tables)
    )


def _sats(node, path="value"):
    coins = node.decimal(path)
    return None if coins is None else int(coins * 10**8)


def _is_coinbase(tx):
    return any(tx_input.text("coinbase") is not None for tx_input in tx.items("vin"))


def _transactions(blocks_by_key):
    for (chain, block_hash), block in blocks_by_key.items():
        block_columns = {
            "chain": chain,
            "block_hash": block_hash,
            "height": block.whole("height"),
        }
        for index, tx in enumerate(block.items("tx")):
            yield block_columns | {
                "ts": to_ms(block.whole("time")),
                "tx_index": index,
                "txid": tx.text("txid"),
            }, tx


def btc_block_ingest(tables):
    return [
        {
            "chain": chain,
            "hash": block_hash,
            "height": block.whole("height"),
            "ts": to_ms(block.whole("time")),
            "previous_block_hash": block.text("previousblockhash"),
            "next_block_hash": block.text("nextblockhash"),
            "confirmations": block.whole("confirmations", INT),
            "version": block.whole("version"),
            "merkle_root": block.text("merkleroot"),
            "median_time": block.whole("mediantime"),
            "nonce": block.whole("nonce"),
            "bits": block.text("bits"),
            "difficulty": (
                None
                if block.decimal("difficulty") is None
                else str(int(block.decimal("difficulty")))
            ),
            "chainwork": block.text("chainwork"),
            "tx_count": block.whole("nTx", INT),
            "stripped_size": block.whole("strippedsize", INT),
            "size": block.whole("size", INT),
            "weight": block.whole("weight", INT),
        }
        for (chain, block_hash), block in blocks(tables).items()
    ]


def btc_tx_ingest(tables):
    rows = []
    for metadata, tx in _transactions(blocks(tables)):
        first_input = [*tx.items("vin"), Json(None)][0]
        sender = default(
            first_input.text("prevout.scriptPubKey.address"),
            default(first_input.text("txid"), "UNKNOWN"),
        )
        outputs_with_address = [
            output
            for output in tx.items("vout")
            if output.text("scriptPubKey.address") is not None
        ]
        largest_output = max(
            outputs_with_address,
            key=lambda output: _sats(output) or 0,
            default=Json(None),
        )
        output_sats = sum(_sats(output) or 0 for output in tx.items("vout"))
        input_sats = sum(
            _sats(tx_input, "prevout.value") or 0 for tx_input in tx.items("vin")
        )
        payment = {
            "hash": tx.text("hash"),
            "from_address": "COINBASE" if _is_coinbase(tx) else sender,
            "to_address": default(
                largest_output.text("scriptPubKey.address"), "UNKNOWN"
            ),
            "value_sats": output_sats,
            "fee_sats": 0 if _is_coinbase(tx) else input_sats - output_sats,
            "locktime": tx.whole("locktime"),
        }
        rows.append(
            metadata
            | payment
            | {
                name: tx.whole(name, INT)
                for name in ("version", "size", "vsize", "weight")
            }
        )
    return rows


def btc_block_strip_witness(tables):
    return [
        metadata
        | {
            "input_index": index,
            "output_count": len(tx.items("vout")),
            "spent_txid": tx_input.text("txid"),
            "spent_index": tx_input.whole("vout", INT),
            "coinbase": tx_input.text("coinbase"),
            "sequence": tx_input.whole("sequence"),
            "prevout_sats": _sats(tx_input, "prevout.value"),
            "witness": ["0x0"] if tx_input else None,
        }
        for metadata, tx in _transactions(blocks(tables))
        for index, tx_input in enumerate(tx.items("vin"))
    ]


def btc_blocks_by_height(tables):
    responses = (
        (row, document.text("result"))
        for row, document in documents(tables["btc_responses"], "hash")
    )
    hashes = {
        (row["chain"], row["asked"]): result
        for row, result in responses
        if result is not None
    }
    blocks_by_key = blocks(tables)
    chains = {row["chain"] for row in tables["btc_responses"]}
    rows = []
    for chain, height in listed_blocks(tables):
        block_hash = hashes.get((chain, str(height)))
        row = {
            "chain": chain,
            "height": height,
            "block_hash": block_hash,
            "ts": None,
            "tx_count": None,
        }
        if block := blocks_by_key.get((chain, block_hash)):
            row |= {
                "outcome": "found",
                "ts": to_ms(block.whole("time")),
                "tx_count": len(block.items("tx")),
            }
        else:
            row["outcome"] = "no_hash" if block_hash is None else "no_block"
        if chain in chains:
            rows.append(row)
    return rows


def btc_unspent_outputs(tables):
    blocks_by_key = blocks(tables)
    canonical_keys = {
        (key[0], block.whole("height")): key for key, block in blocks_by_key.items()
    }
    canonical_blocks = {
        key: blocks_by_key[key] for _, key in sorted(canonical_keys.items())
    }
    txs_with_id = (
        (metadata, tx)
        for metadata, tx in _transactions(canonical_blocks)
        if metadata["txid"] is not None
    )
    unique_txs = firsts(
        ((metadata["chain"], metadata["txid"]), (metadata, tx))
        for metadata, tx in txs_with_id
    )
    spent_outpoints = {
        (metadata["chain"], tx_input.text("txid"), tx_input.whole("vout"))
        for metadata, tx in unique_txs.values()
        for tx_input in tx.items("vin")
    }
    return [
        metadata
        | {"output_index": index, "address": output.text("scriptPubKey.address")}
        | {"sats": _sats(output) or 0, "from_coinbase": _is_coinbase(tx)}
        for key, (metadata, tx) in unique_txs.items()
        for index, output in enumerate(tx.items("vout"))
        if (*key, index) not in spent_outpoints
    ]


def btc_address_clusters(tables):
    cluster_by_address = {}
    for metadata, tx in _transactions(blocks(tables)):
        addresses = {
            tx_input.text("prevout.scriptPubKey.address")
            for tx_input in tx.items("vin")
        } - {None}
        address_keys = [(metadata["chain"], address) for address in addresses]
        merged = set().union(
            *(cluster_by_address.get(member, {member}) for member in address_keys)
        )
        cluster_by_address |= dict.fromkeys(merged, merged)
    return [
        {
            "chain": chain,
            "address": address,
            "cluster": min(members)[1],
            "cluster_size": len(members),
        }
        for (chain, address), members in cluster_by_address.items()
    ]


def btc_amount_rounding_audit(tables):
    rows = []
    for (chain, block_hash), block in blocks(tables).items():
        values = (
            output.decimal("value")
            for tx in block.items("tx")
            for output in tx.items("vout")
        )
        amounts = [
            (int(coins * 10**8), float(coins) * 1e8)
            for coins in values
            if coins is not None
        ]
        rows.append(
            {
                "chain": chain,
                "block_hash": block_hash,
                "height": block.whole("height"),
                "outputs": len(amounts),
                "exact_sats": sum(exact for exact, _ in amounts),
                "legacy_sats": sum(int(approx) for _, approx in amounts),
                "differing": sum(exact != int(approx) for exact, approx in amounts),
                "tolerated": sum(
                    exact - 1 < approx < exact + 1 for exact, approx in amounts
                ),
            }
        )
    return rows
