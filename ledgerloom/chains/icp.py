"""Internet Computer blocks and transactions from the ledger API and the Rosetta API."""

from pyspark.sql import DataFrame

from ledgerloom.chains.blocks import (
    BLOCK_KEY,
    REQUIRED_BLOCK_FIELDS,
    build_block_fields,
)
from ledgerloom.functions.numbers import whole, whole_to_decimal
from ledgerloom.functions.sql import first_where, size_or_zero, project
from ledgerloom.functions.times import nanos_to_ms, seconds_to_ms
from ledgerloom.operators.dedupe import first_per_key
from ledgerloom.sources.documents import ARRIVAL_ORDER, DocumentLayout, texts

# Amounts are unsigned 64-bit numbers, too large for bigint.
_AMOUNT_TYPE = "decimal(38,0)"

_LEDGER_TRANSACTION_FIELDS = {
    "transaction_hash": "item.transaction_hash",
    "from_account": "item.from_account_identifier",
    "to_account": "item.to_account_identifier",
    "spender_account": "item.spender_account_identifier",
    "transfer_type": "item.transfer_type",
    **{
        name: whole(f"item.{name}", _AMOUNT_TYPE)
        for name in ("amount", "fee", "allowance", "expected_allowance")
    },
    "memo": "item.memo",
    "icrc1_memo": "item.icrc1_memo",
    "expires_ms": seconds_to_ms(whole("item.expires_at")),
}
_LEDGER_ENTRY_SCHEMA = texts(
    """block_height block_hash created_at parent_hash transaction_hash from_account_identifier to_account_identifier
    spender_account_identifier transfer_type amount fee memo allowance expected_allowance expires_at icrc1_memo"""
)

LEDGER_PAGES = DocumentLayout(
    "node_responses",
    "icp_ledger",
    schema=f"blocks array<struct<{_LEDGER_ENTRY_SCHEMA}>>",
    fields=build_block_fields(
        number=whole("item.block_height"),
        block_hash="item.block_hash",
        parent_hash="item.parent_hash",
        time=whole("item.created_at"),
        transaction_count="1",
    )
    | _LEDGER_TRANSACTION_FIELDS,
    required=REQUIRED_BLOCK_FIELDS,
    item="doc.blocks",
    listed=True,
)

ROSETTA_BLOCKS = DocumentLayout(
    "node_responses",
    "icp_rosetta",
    schema=f"""block struct<
        block_identifier struct<{texts("index hash")}>, parent_block_identifier struct<hash string>, timestamp string,
        transactions array<struct<
            transaction_identifier struct<hash string>, metadata struct<{texts("block_height memo timestamp")}>,
            operations array<struct<
                {texts("type status")}, account struct<address string>, amount struct<value string>>>>>>""",
    fields=build_block_fields(
        number=whole("item.block_identifier.index"),
        block_hash="item.block_identifier.hash",
        parent_hash="item.parent_block_identifier.hash",
        time=whole("item.timestamp"),
        transaction_count=size_or_zero("item.transactions"),
        in_seconds=False,
    )
    | {"transactions": "item.transactions"},
    required=REQUIRED_BLOCK_FIELDS,
    item="doc.block",
)


def _deduplicate_entries(records: DataFrame) -> DataFrame:
    """Keep the first record per chain and block height, since ledger pages overlap."""
    return first_per_key(
        records, ["chain", "block_number"], ARRIVAL_ORDER
    ).withColumnRenamed("block_number", "block_height")


def ledger_blocks(records: DataFrame) -> DataFrame:
    """Build the block table from ``LEDGER_PAGES`` records."""
    return _deduplicate_entries(records).select(
        "chain", "block_height", "ts", "block_hash", "parent_hash"
    )


def ledger_transactions(records: DataFrame) -> DataFrame:
    """Return each block's single transaction. Mints have no sender and burns have no recipient."""
    return _deduplicate_entries(records).select(
        "chain", "block_height", "ts", *_LEDGER_TRANSACTION_FIELDS
    )


def block_transactions(blocks: DataFrame) -> DataFrame:
    """Like :func:`ledger_transactions`, but for deduplicated blocks that may share a height."""
    return blocks.selectExpr(
        *BLOCK_KEY, "block_number AS block_height", "ts", *_LEDGER_TRANSACTION_FIELDS
    )


def rosetta_blocks(blocks: DataFrame) -> DataFrame:
    """Build the block table from deduplicated ``ROSETTA_BLOCKS`` records."""
    return blocks.selectExpr(
        *BLOCK_KEY, "block_number AS block_height", "ts", "parent_hash"
    )


def rosetta_transactions(blocks: DataFrame) -> DataFrame:
    """Combine each transaction's debit, credit and fee operations into one payment row."""

    def matches_operation(operation_type: str, status: str) -> str:
        return f"lower(operation.type) = '{operation_type}' AND lower(operation.status) = '{status}'"

    def find_operation(condition: str) -> str:
        return first_where("tx.operations", "operation", condition)

    def get_absolute_amount(operation: str) -> str:
        return f"if({operation} IS NULL, 0, abs({whole(f'trim({operation}.amount.value)', _AMOUNT_TYPE)}))"

    is_negative = "coalesce(startswith(trim(operation.amount.value), '-'), false)"
    with_operations = project(
        blocks.selectExpr(*BLOCK_KEY, "posexplode(transactions) AS (tx_index, tx)"),
        "*",
        debit=find_operation(
            f"({matches_operation('transaction', 'completed')} AND {is_negative}) OR ({matches_operation('transfer', 'reverted')})"
        ),
        credit=find_operation(
            f"{matches_operation('transaction', 'completed')} AND NOT {is_negative}"
        ),
        charge=find_operation(matches_operation("fee", "completed")),
    )
    return project(
        with_operations,
        *BLOCK_KEY,
        "tx_index",
        hash="tx.transaction_identifier.hash",
        block_height=whole("tx.metadata.block_height"),
        ts=nanos_to_ms(whole("tx.metadata.timestamp", "decimal(25,0)")),
        from_account="debit.account.address",
        to_account="credit.account.address",
        transfer_type="coalesce(debit.type, '')",
        amount=get_absolute_amount("debit"),
        fee=get_absolute_amount("charge"),
        memo=whole_to_decimal("tx.metadata.memo"),
    )
