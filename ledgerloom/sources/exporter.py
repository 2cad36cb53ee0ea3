"""Line layouts for an external EVM exporter, which uses long field names and timestamps in seconds."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import each, project, struct_of
from ledgerloom.sources.lines import LineLayout
from ledgerloom.sources.shapes import (
    AMOUNT,
    INT,
    LONG,
    SECONDS_AS_MS,
    TEXT,
    TEXT_LIST,
    optional,
)

# The exporter's fields, in CSV column order.
_BLOCK_FIELDS = {
    "number": LONG,
    "hash": TEXT,
    "parent_hash": TEXT,
    "nonce": optional(TEXT),
    "sha3_uncles": TEXT,
    "logs_bloom": TEXT,
    "transactions_root": TEXT,
    "state_root": TEXT,
    "receipts_root": TEXT,
    "miner": TEXT,
    "difficulty": AMOUNT,
    "total_difficulty": optional(AMOUNT),
    "size": LONG,
    "extra_data": TEXT,
    "gas_limit": LONG,
    "gas_used": LONG,
    "timestamp": SECONDS_AS_MS,
    "transaction_count": LONG,
    "base_fee_per_gas": optional(LONG),
}
_TRANSACTION_FIELDS = {
    "hash": TEXT,
    "nonce": LONG,
    "block_hash": optional(TEXT),
    "block_number": LONG,
    "transaction_index": INT,
    "from_address": TEXT,
    "to_address": optional(TEXT),
    "value": AMOUNT,
    "gas": LONG,
    "gas_price": AMOUNT,
    "input": TEXT,
    "block_timestamp": SECONDS_AS_MS,
    "max_fee_per_gas": optional(AMOUNT),
    "max_priority_fee_per_gas": optional(AMOUNT),
    "transaction_type": optional(INT),
    "receipt_cumulative_gas_used": LONG,
    "receipt_gas_used": LONG,
    "receipt_contract_address": optional(TEXT),
    "receipt_root": optional(TEXT),
    "receipt_status": optional(INT),
    "receipt_effective_gas_price": optional(AMOUNT),
}
_TRANSFER_FIELDS = {
    "token_address": TEXT,
    "from_address": TEXT,
    "to_address": TEXT,
    "value": AMOUNT,
    "transaction_hash": TEXT,
    "log_index": INT,
    "block_number": LONG,
    "block_timestamp": SECONDS_AS_MS,
}
_LOG_FIELDS = {
    "log_index": INT,
    "transaction_hash": TEXT,
    "transaction_index": INT,
    "block_hash": TEXT,
    "block_number": LONG,
    "block_timestamp": SECONDS_AS_MS,
    "address": TEXT,
    "data": TEXT,
    "topics": TEXT_LIST,
}
_FAT_TRANSACTION_BASE_FIELDS = {
    name.removeprefix("receipt_"): field
    for name, field in _TRANSACTION_FIELDS.items()
    if not name.startswith("block_")
}

BLOCKS = LineLayout("block.etl", _BLOCK_FIELDS, header="number")
TRANSACTIONS = LineLayout(
    "transaction.etl",
    _TRANSACTION_FIELDS,
    header="hash",
    lowered=("from_address", "to_address"),
    late_fields={
        name: "" if field.optional else "0"
        for name, field in _TRANSACTION_FIELDS.items()
        if name.startswith("receipt_")
    },
)
TRANSFERS = LineLayout(
    "transfer.etl",
    _TRANSFER_FIELDS,
    header="token_address",
    trimmed=("block_timestamp",),
)
LOGS = LineLayout(
    "log.etl",
    _LOG_FIELDS,
    header="log_index",
    quoted=True,
    trimmed=("block_timestamp",),
)
FAT_TRANSACTIONS = LineLayout(
    "tx.etl",
    _FAT_TRANSACTION_BASE_FIELDS
    | {
        "block": _BLOCK_FIELDS,
        "logs": [{"index": INT, "address": TEXT, "data": TEXT, "topics": TEXT_LIST}],
    },
)

_BLOCK_COLUMNS = {"ts" if name == "timestamp" else name: name for name in _BLOCK_FIELDS}


def blocks(records: DataFrame) -> DataFrame:
    """Build the block table from ``BLOCKS`` records."""
    return project(records, "seq", "chain", **_BLOCK_COLUMNS)


def transactions(records: DataFrame) -> DataFrame:
    """Build the transaction table from ``TRANSACTIONS`` records."""
    return _select_with_timestamp(
        records,
        "transaction_index",
        "hash",
        "block_number",
        "from_address",
        "to_address",
        "gas",
        "gas_price",
        "input",
        "value",
        "nonce",
        "max_fee_per_gas",
        "max_priority_fee_per_gas",
        "transaction_type",
        *TRANSACTIONS.late_fields,
    )


def transfers(records: DataFrame) -> DataFrame:
    """Build the token transfer table from ``TRANSFERS`` records."""
    return _select_with_timestamp(
        records,
        "block_number",
        "token_address",
        "from_address",
        "to_address",
        "value",
        "transaction_hash",
        "log_index",
    )


def logs(records: DataFrame) -> DataFrame:
    """Build the event log table from ``LOGS`` records."""
    return _select_with_timestamp(
        records,
        "block_number",
        "address",
        "data",
        "transaction_hash",
        "topics",
        "log_index",
        "transaction_index",
    )


def _select_with_timestamp(records: DataFrame, *columns: str) -> DataFrame:
    return records.selectExpr("seq", "chain", "block_timestamp AS ts", *columns)


def fat_transactions(records: DataFrame) -> DataFrame:
    """Build denormalized transactions with their receipt fields and nested ``block`` and ``logs``."""
    log_struct = struct_of(
        log_index="log.index",
        address="log.address",
        data="log.data",
        topics="log.topics",
    )
    return project(
        records,
        "seq",
        "chain",
        **{
            "receipts_root" if name == "root" else name: name
            for name in _FAT_TRANSACTION_BASE_FIELDS
        },
        block=struct_of(
            **{column: f"block.{name}" for column, name in _BLOCK_COLUMNS.items()}
        ),
        logs=each("logs", "log", log_struct),
    )
