"""Reference implementations of ICP, Starknet, VeChain, Stellar and Solana ingestion."""

import base64
import re
from collections import Counter

from tests.brute_force import bitcoin
from tests.brute_force.wire import (
    DECIMAL,
    INT,
    LONG,
    Json,
    compact,
    digits,
    documents,
    firsts,
    within_bounds,
    grouped,
    to_ms,
    whole,
)

NULL_JSON = Json(None)


def _first_valid_by_key(tables, kind, extract_items, get_key, *required_getters):
    """Map each (chain, key) to the first item whose key and required fields are all non-null."""
    responses = documents(tables["node_responses"], kind)
    items = (
        (row["chain"], item)
        for row, document in responses
        for item in extract_items(document)
    )
    return firsts(
        ((chain, get_key(item)), item)
        for chain, item in items
        if all(getter(item) is not None for getter in (get_key, *required_getters))
    )


def _text_getter(path):
    return lambda item: item.text(path)


def _integer_getter(path):
    return lambda item: item.whole(path)


def _at(path):
    return lambda document: [document[path]]


def icp_entries(tables, get_key=_integer_getter("block_height")):
    required_getters = (
        _integer_getter("block_height"),
        _text_getter("block_hash"),
        _integer_getter("created_at"),
    )
    return _first_valid_by_key(
        tables,
        "icp_ledger",
        lambda page: page.items("blocks"),
        get_key,
        *required_getters,
    )


def rosetta_blocks(tables):
    required_getters = (
        _text_getter("block_identifier.hash"),
        _integer_getter("block_identifier.index"),
        _integer_getter("timestamp"),
    )
    return _first_valid_by_key(tables, "icp_rosetta", _at("block"), *required_getters)


def starknet_blocks(tables):
    required_getters = (
        _text_getter("block_hash"),
        _integer_getter("block_number"),
        _integer_getter("timestamp"),
    )
    return _first_valid_by_key(
        tables, "starknet_block", _at("result"), *required_getters
    )


def vechain_blocks(tables, kind):
    return _first_valid_by_key(
        tables,
        kind,
        _at(""),
        _text_getter("id"),
        _integer_getter("number"),
        _integer_getter("timestamp"),
    )


def stellar_ledgers(tables, get_key=_integer_getter("sequence")):
    required_getters = (
        _integer_getter("sequence"),
        _text_getter("hash"),
        lambda ledger: ledger.time_ms("closed_at"),
    )
    return _first_valid_by_key(
        tables, "stellar_ledger", _at(""), get_key, *required_getters
    )


def solana_blocks(tables):
    required_getters = (
        _text_getter("blockhash"),
        _integer_getter("parentSlot"),
        _integer_getter("blockTime"),
    )
    return _first_valid_by_key(tables, "solana_block", _at("result"), *required_getters)


def icp_ledger_transaction_ingest(tables):
    text_fields = (
        "block_hash",
        "parent_hash",
        "transaction_hash",
        "transfer_type",
        "memo",
        "icrc1_memo",
    )
    return [
        {"chain": chain, "block_height": height}
        | {
            "ts": to_ms(entry.whole("created_at")),
            "expires_ms": to_ms(entry.whole("expires_at")),
        }
        | {
            f"{party}_account": entry.text(f"{party}_account_identifier")
            for party in ("from", "to", "spender")
        }
        | {
            name: entry.whole(name, DECIMAL)
            for name in ("amount", "fee", "allowance", "expected_allowance")
        }
        | {name: entry.text(name) for name in text_fields}
        for (chain, height), entry in icp_entries(tables).items()
    ]


def icp_ledger_block_ingest(tables):
    return icp_ledger_transaction_ingest(tables)


def icp_rosetta_block_ingest(tables):
    return [
        {
            "chain": chain,
            "block_hash": block_hash,
            "block_height": block.whole("block_identifier.index"),
        }
        | {
            "ts": block.whole("timestamp"),
            "parent_hash": block.text("parent_block_identifier.hash"),
        }
        for (chain, block_hash), block in rosetta_blocks(tables).items()
    ]


def _rosetta_payment(tx):
    operation_by_role = {}
    for operation in tx.items("operations"):
        type_and_status = (
            (operation.text("type") or "").lower(),
            (operation.text("status") or "").lower(),
        )
        is_negative = (operation.text("amount.value") or "").strip(" ").startswith("-")
        role_lookup = {
            ("transaction", "completed"): "debit" if is_negative else "credit",
            ("transfer", "reverted"): "debit",
            ("fee", "completed"): "fee",
        }
        operation_by_role.setdefault(role_lookup.get(type_and_status), operation)

    def get_absolute_amount(role):
        if role not in operation_by_role:
            return 0
        signed_amount = whole(
            (operation_by_role[role].text("amount.value") or "").strip(" "), DECIMAL
        )
        return None if signed_amount is None else abs(signed_amount)

    return {
        "from_account": operation_by_role.get("debit", NULL_JSON).text(
            "account.address"
        ),
        "to_account": operation_by_role.get("credit", NULL_JSON).text(
            "account.address"
        ),
        "transfer_type": operation_by_role.get("debit", NULL_JSON).text("type") or "",
        "amount": get_absolute_amount("debit"),
        "fee": get_absolute_amount("fee"),
    }


def icp_rosetta_transaction_ingest(tables):
    rows = []
    for (chain, block_hash), block in rosetta_blocks(tables).items():
        for index, tx in enumerate(block.items("transactions")):
            timestamp_ns = tx.whole("metadata.timestamp", None)
            tx_fields = {
                "hash": tx.text("transaction_identifier.hash"),
                "block_height": tx.whole("metadata.block_height"),
                "ts": (
                    None
                    if timestamp_ns is None
                    else within_bounds(timestamp_ns // 10**6, LONG)
                ),
                "memo": digits(tx.whole("metadata.memo", None)),
            }
            rows.append(
                {"chain": chain, "block_hash": block_hash, "tx_index": index}
                | tx_fields
                | _rosetta_payment(tx)
            )
    return rows


def _starknet_header(chain, block):
    text_fields = (
        "block_hash",
        "parent_hash",
        "sequencer_address",
        "status",
        "new_root",
    )
    return {name: block.text(name) for name in text_fields} | {
        "chain": chain,
        "block_number": block.whole("block_number"),
        "block_status": block.text("status"),
        "ts": to_ms(block.whole("timestamp")),
        "l1_gas_price": block.hex_text("l1_gas_price.price_in_wei"),
    }


def starknet_block_ingest(tables):
    return [
        _starknet_header(chain, block)
        for (chain, _), block in starknet_blocks(tables).items()
    ]


def starknet_transaction_ingest(tables):
    return [
        _starknet_header(chain, block)
        | {
            "tx_index": index,
            "transaction_hash": tx.text("transaction_hash"),
            "nonce": tx.hex("nonce"),
            "sender_address": tx.text("sender_address") or "",
            "max_fee": tx.hex_text("max_fee"),
            "tx_type": tx.text("type"),
            "version": tx.hex("version", INT),
            "signature": ":".join(
                part for part in tx.texts("signature") if part is not None
            ),
            "calldata": tx.texts("calldata"),
            "entry_point_selector": tx.text("entry_point_selector"),
        }
        for (chain, _), block in starknet_blocks(tables).items()
        for index, tx in enumerate(block.items("transactions"))
    ]


def starknet_fat_tx_ingest(tables):
    receipts_by_key = {}
    for row, document in documents(tables["node_responses"], "starknet_receipts"):
        for receipt in document.items("result") or [document["result"]]:
            key = (
                row["chain"],
                receipt.text("block_hash"),
                receipt.text("transaction_hash"),
            )
            events = [
                {"from_address": event.text("from_address")}
                | {"event_keys": event.texts("keys"), "data": event.texts("data")}
                for event in receipt.items("events")
            ]
            if None not in key:
                receipt_fields = {
                    name: receipt.text(name)
                    for name in ("actual_fee", "execution_status", "finality_status")
                }
                receipts_by_key[key] = receipt_fields | {"events": events}
    txs_by_block = grouped(
        ((tx["chain"], tx["block_hash"]), tx)
        for tx in starknet_transaction_ingest(tables)
    )
    return [
        tx | receipts_by_key[*key, tx["transaction_hash"]]
        for key, block_txs in txs_by_block.items()
        if all((*key, tx["transaction_hash"]) in receipts_by_key for tx in block_txs)
        for tx in block_txs
    ]


def vechain_block_ingest(tables):
    clause_counts = {
        key: sum(len(tx.items("clauses")) for tx in block.items("transactions"))
        for key, block in vechain_blocks(tables, "vechain_expanded").items()
    }
    return [
        {
            "chain": chain,
            "hash": block_id,
            "number": block.whole("number"),
            "parent_hash": block.text("parentID"),
            "ts": to_ms(block.whole("timestamp")),
            "size": block.whole("size", INT),
            "gas_limit": block.whole("gasLimit"),
            "gas_used": block.whole("gasUsed"),
            "beneficiary": block.text("beneficiary"),
            "total_score": block.whole("totalScore"),
            "txs_root": block.text("txsRoot"),
            "txs_features": block.whole("txsFeatures", INT),
            "state_root": block.text("stateRoot"),
            "receipts_root": block.text("receiptsRoot"),
            "com": block.flag("com"),
            "signer": block.text("signer"),
            "is_finalized": block.flag("isFinalized"),
            "tx_count": len(block.items("transactions")),
            "clause_count": clause_counts.get((chain, block_id)),
        }
        for (chain, block_id), block in vechain_blocks(tables, "vechain_block").items()
    ]


def _vechain_transaction(tx):
    return {
        "hash": tx.text("id"),
        "from_address": tx.text("origin"),
        "size": tx.whole("size", INT),
        "nonce": tx.text("nonce"),
        "gas": tx.whole("gas"),
        "gas_price_coef": tx.whole("gasPriceCoef"),
        "block_ref": tx.text("blockRef"),
        "expiration": tx.whole("expiration"),
        "delegator": tx.text("delegator"),
        "depends_on": tx.text("dependsOn"),
        "gas_used": tx.whole("gasUsed"),
        "gas_payer": tx.text("gasPayer"),
        "paid": tx.hex_text("paid"),
        "reward": tx.hex_text("reward"),
        "status": 0 if tx.flag("reverted") else 1,
    }


def _vechain_clauses(tx):
    outputs = dict(enumerate(tx.items("outputs")))
    for index, clause in enumerate(tx.items("clauses")):
        events = (
            []
            if clause.text("data") in (None, "", "0x")
            else outputs.get(index, NULL_JSON).items("events")
        )
        yield {
            "clause_index": index,
            "to_address": clause.text("to"),
            "value": clause.hex_text("value"),
            "data": clause.text("data"),
            "logs": [
                {
                    "address": event.text("address"),
                    "data": event.text("data"),
                    "topics": event.texts("topics"),
                }
                for event in events
            ],
        }


def vechain_clause_ingest(tables):
    return [
        {
            "chain": chain,
            "block_hash": block_id,
            "block_number": block.whole("number"),
            "tx_index": index,
        }
        | {"ts": to_ms(block.whole("timestamp"))}
        | _vechain_transaction(tx)
        | clause
        for (chain, block_id), block in vechain_blocks(
            tables, "vechain_expanded"
        ).items()
        for index, tx in enumerate(block.items("transactions"))
        for clause in _vechain_clauses(tx)
    ]


def vechain_fat_tx_ingest(tables):
    return vechain_clause_ingest(tables)


def _stellar_records(tables):
    pages = documents(tables["node_responses"], "stellar_page")
    records = (
        (row, record)
        for row, page in pages
        for record in page.items("_embedded.records")
    )
    return [(row, record) for row, record in records if record.text("id") is not None]


def _ledgers_with_records(tables):
    records_by_ledger = grouped(
        ((row["chain"], row["asked"]), record)
        for row, record in _stellar_records(tables)
    )
    for (chain, sequence), ledger in stellar_ledgers(tables).items():
        records = firsts(
            (record.text("id"), record)
            for record in records_by_ledger.get((chain, str(sequence)), ())
        )
        yield {"chain": chain, "ledger": sequence}, ledger, list(records.values())


def stellar_ledger_ingest(tables):
    return [
        ledger_key
        | {
            "hash": ledger.text("hash"),
            "parent_hash": ledger.text("prev_hash"),
            "ts": ledger.time_ms("closed_at"),
        }
        | {"tx_count": len(records)}
        | {
            "operation_count": sum(
                record.whole("operation_count", INT) or 0 for record in records
            )
        }
        for ledger_key, ledger, records in _ledgers_with_records(tables)
    ]


def stellar_transaction_ingest(tables):
    text_fields = [
        "source_account",
        "source_account_sequence",
        "fee_account",
        "memo_type",
    ]
    text_fields += ["envelope_xdr", "result_xdr", "result_meta_xdr", "fee_meta_xdr"]
    return [
        ledger_key
        | {name: record.text(name) for name in text_fields}
        | {
            "hash": record.text("id"),
            "tx_index": index,
            "ts": record.time_ms("created_at"),
            "status": 1 if record.flag("successful") else 0,
            "fee_charged": record.whole("fee_charged"),
            "max_fee": record.whole("max_fee"),
            "operation_count": record.whole("operation_count", INT),
            "signatures": record.texts("signatures"),
            "valid_after_ms": record.time_ms("valid_after"),
        }
        for ledger_key, _, records in _ledgers_with_records(tables)
        for index, record in enumerate(records)
    ]


def _result_header(result_xdr):
    is_base64 = re.fullmatch(
        "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", result_xdr or ""
    )
    raw = base64.b64decode(result_xdr or "") if is_base64 else b""

    def read_int(start, end):
        return (
            int.from_bytes(raw[start:end], signed=True)
            if len(raw) >= max(end, 12)
            else None
        )

    operation_count = read_int(12, 16) if read_int(8, 12) in (0, -1) else None
    return {
        "decoded": len(raw) >= 12,
        "fee_charged": read_int(0, 8),
        "result_code": read_int(8, 12),
        "operation_count": operation_count,
        "first_operation_type": (
            read_int(20, 24)
            if (operation_count or 0) > 0 and read_int(16, 20) == 0
            else None
        ),
    }


def stellar_result_decode(tables):
    records = firsts(
        ((row["chain"], record.text("id")), record)
        for row, record in _stellar_records(tables)
    )
    return [
        {"chain": chain, "hash": record_id} | _result_header(record.text("result_xdr"))
        for (chain, record_id), record in records.items()
    ]


def _solana_header(chain, block):
    return {
        "chain": chain,
        "block_hash": block.text("blockhash"),
        "slot": within_bounds(block.whole("parentSlot") + 1, LONG),
        "parent_slot": block.whole("parentSlot"),
        "block_height": block.whole("blockHeight"),
        "ts": to_ms(block.whole("blockTime")),
        "parent_hash": block.text("previousBlockhash"),
    }


def solana_block_ingest(tables):
    return [
        _solana_header(chain, block)
        for (chain, _), block in solana_blocks(tables).items()
    ]


def solana_transaction_ingest(tables):
    rows = []
    for (chain, _), block in solana_blocks(tables).items():
        tx_signatures = (
            (tx, sig)
            for tx in block.items("transactions")
            for sig in tx.texts("transaction.signatures")
        )
        for index, (tx, signature) in enumerate(tx_signatures):
            error = tx["meta.status.Err"].value
            tx_fields = {
                "sig_index": index,
                "signature": signature,
                "account_keys": tx.texts("transaction.message.accountKeys"),
                "compute_units": tx.whole("meta.computeUnitsConsumed"),
                "fee": tx.whole("meta.fee"),
                "log_messages": tx.texts("meta.logMessages"),
                "status": "Ok" if error is None else compact(error),
                "version": tx.text("version"),
            }
            rows.append(_solana_header(chain, block) | tx_fields)
    return rows


def multi_ledger_resumable_ingest(tables):
    def count_rows_by_block(job):
        return Counter((row["chain"], row["block_hash"]) for row in job(tables))

    entries = icp_entries(tables, _text_getter("block_hash"))
    ledgers = stellar_ledgers(tables, _text_getter("hash"))
    pages = documents(tables["node_responses"], "stellar_page")
    tx_keys = {
        (row["chain"], row["asked"], tx.text("id"))
        for row, page in pages
        for tx in page.items("_embedded.records")
    }
    counts_by_sequence = Counter(
        tx_key[:2] for tx_key in tx_keys if tx_key[2] is not None
    )
    stellar_counts = {
        key: counts_by_sequence[key[0], str(ledger.whole("sequence"))]
        for key, ledger in ledgers.items()
    }
    sources_by_kind = {
        "block": (
            bitcoin.blocks(tables),
            "height",
            count_rows_by_block(bitcoin.btc_tx_ingest),
        ),
        "icp_ledger": (entries, "block_height", dict.fromkeys(entries, 1)),
        "icp_rosetta": (
            rosetta_blocks(tables),
            "block_identifier.index",
            count_rows_by_block(icp_rosetta_transaction_ingest),
        ),
        "starknet_block": (
            starknet_blocks(tables),
            "block_number",
            count_rows_by_block(starknet_fat_tx_ingest),
        ),
        "vechain_expanded": (
            vechain_blocks(tables, "vechain_expanded"),
            "number",
            count_rows_by_block(vechain_clause_ingest),
        ),
        "solana_block": (
            solana_blocks(tables),
            "parentSlot",
            count_rows_by_block(solana_transaction_ingest),
        ),
        "stellar_ledger": (ledgers, "sequence", stellar_counts),
    }
    rows = [
        {
            "kind": kind,
            "chain": key[0],
            "block_hash": key[1],
            "records": record_counts[key],
        }
        | {"block_number": block.whole(number_path) + (kind == "solana_block")}
        | {
            "pending": kind == "starknet_block"
            and record_counts[key] < len(block.items("transactions"))
        }
        for kind, (blocks, number_path, record_counts) in sources_by_kind.items()
        for key, block in blocks.items()
    ]
    for chain_rows in grouped(
        ((row["kind"], row["chain"]), row) for row in rows
    ).values():
        next_number = max(row["block_number"] for row in chain_rows) + 1
        cursor = min(
            (row["block_number"] for row in chain_rows if row["pending"]),
            default=within_bounds(next_number, LONG),
        )
        for row in chain_rows:
            row["next_block"] = cursor
    return rows
