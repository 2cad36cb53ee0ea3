"""Starknet: blocks with their transactions, and receipts with fees and events."""

from pyspark.sql import DataFrame

from ledgerloom.chains.blocks import (
    BLOCK_KEY,
    REQUIRED_BLOCK_FIELDS,
    build_block_fields,
)
from ledgerloom.functions.numbers import hex_to_decimal, hex_to_int, hex_to_long, whole
from ledgerloom.functions.sql import each, size_or_zero, or_empty, project, struct_of
from ledgerloom.sources.documents import DocumentLayout, receipt_layout, texts

BLOCKS = DocumentLayout(
    "node_responses",
    "starknet_block",
    schema=f"""result struct<
        {texts("block_number block_hash timestamp parent_hash new_root sequencer_address status")},
        l1_gas_price struct<price_in_wei string>,
        transactions array<struct<
            {texts("transaction_hash type version nonce sender_address max_fee entry_point_selector")},
            signature array<string>, calldata array<string>>>>""",
    fields={
        **build_block_fields(
            number=whole("item.block_number"),
            block_hash="item.block_hash",
            parent_hash="item.parent_hash",
            time=whole("item.timestamp"),
            transaction_count=size_or_zero("item.transactions"),
        ),
        "sequencer_address": "item.sequencer_address",
        "status": "item.status",
        "new_root": "item.new_root",
        "l1_gas_price": hex_to_decimal("item.l1_gas_price.price_in_wei"),
        "transactions": "item.transactions",
    },
    required=REQUIRED_BLOCK_FIELDS,
)

_EVENT_STRUCT = struct_of(
    from_address="event.from_address",
    event_keys=or_empty("event.keys"),
    data=or_empty("event.data"),
)

RECEIPTS = receipt_layout(
    "node_responses",
    "starknet_receipts",
    receipt=f"""{texts("block_hash transaction_hash actual_fee execution_status finality_status")},
        events array<struct<from_address string, keys array<string>, data array<string>>>""",
    fields={
        "block_hash": "item.block_hash",
        "hash": "item.transaction_hash",
        "receipt": struct_of(
            actual_fee="item.actual_fee",
            execution_status="item.execution_status",
            finality_status="item.finality_status",
            events=each("item.events", "event", _EVENT_STRUCT),
        ),
    },
)

_HEADER_COLUMNS = [
    "block_hash",
    "block_number",
    "parent_hash",
    "sequencer_address",
    "status",
    "new_root",
    "ts",
    "l1_gas_price",
]
BLOCK_HEADERS = BLOCKS.only(*_HEADER_COLUMNS)

_SENDER = "coalesce(tx.sender_address, '')"


def headers(blocks: DataFrame) -> DataFrame:
    """Build the block table."""
    return blocks.select("chain", *_HEADER_COLUMNS)


def listed_transactions(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per transaction, with the raw ``tx`` struct and its ``block`` header."""
    exploded = blocks.selectExpr(
        *BLOCK_KEY,
        "block_number",
        f"{struct_of(*_HEADER_COLUMNS)} AS block",
        "posexplode(transactions) AS (transaction_index, tx)",
    )
    return project(exploded, "*", hash="tx.transaction_hash")


def transactions(blocks: DataFrame) -> DataFrame:
    """Build the transaction table. Receipts are not required."""
    return project(
        listed_transactions(blocks),
        *BLOCK_KEY,
        tx_index="transaction_index",
        block_number="block_number",
        ts="block.ts",
        transaction_hash="hash",
        nonce=hex_to_long("tx.nonce"),
        sender_address=_SENDER,
        max_fee=hex_to_decimal("tx.max_fee"),
        tx_type="tx.type",
        version=hex_to_int("tx.version"),
        signature="concat_ws(':', tx.signature)",
        calldata=or_empty("tx.calldata"),
        entry_point_selector="tx.entry_point_selector",
    )


def enrich_transactions(txs_with_receipts: DataFrame) -> DataFrame:
    """Enrich transactions with their ``block`` header and the fee, status and events from their ``receipt``."""
    return project(
        txs_with_receipts,
        *BLOCK_KEY,
        tx_index="transaction_index",
        block_number="block_number",
        block_status="block.status",
        ts="block.ts",
        transaction_hash="hash",
        tx_type="tx.type",
        sender_address=_SENDER,
        max_fee=hex_to_decimal("tx.max_fee"),
        calldata=or_empty("tx.calldata"),
        **{
            name: f"receipt.{name}"
            for name in ("actual_fee", "execution_status", "finality_status", "events")
        },
        block="block",
    )
