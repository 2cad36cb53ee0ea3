"""Parse Solana ``getBlock`` responses. They omit the slot, so it is assumed to be the parent slot plus one."""

from pyspark.sql import DataFrame

from ledgerloom.chains.blocks import BLOCK_KEY, build_block_fields
from ledgerloom.functions.json_text import json_string, rename_field
from ledgerloom.functions.numbers import whole
from ledgerloom.functions.sql import each, size_or_zero, or_empty, project
from ledgerloom.sources.documents import DocumentLayout, texts


def _build_block_layout(transaction_schema: str, body: str = "body") -> DocumentLayout:
    return DocumentLayout(
        "node_responses",
        "solana_block",
        schema=f"""result struct<{texts("blockhash parentSlot blockTime blockHeight previousBlockhash")},
            transactions array<struct<{transaction_schema}>>>""",
        fields={
            **build_block_fields(
                number=f"try_add({whole('item.parentSlot')}, 1)",
                block_hash="item.blockhash",
                parent_hash="item.previousBlockhash",
                time=whole("item.blockTime"),
                transaction_count=size_or_zero("item.transactions"),
            ),
            "parent_slot": whole("item.parentSlot"),
            "block_height": whole("item.blockHeight"),
            "transactions": "item.transactions",
        },
        required=("parent_slot", "block_hash", "stated_time"),
        body=body,
    )


BLOCK_HEADERS = _build_block_layout("version string")
BLOCKS = _build_block_layout(
    f"""version string,
    meta struct<{texts("computeUnitsConsumed fee")}, logMessages array<string>,
        status struct<Err string, `Err text` string>>,
    transaction struct<signatures array<string>, message struct<accountKeys array<string>>>""",
    # Move JSON string errors to a separate field; otherwise "123" and 123 are indistinguishable after parsing.
    body=rename_field("body", "Err", "Err text", if_followed_by='"'),
)


def headers(blocks: DataFrame) -> DataFrame:
    """Build the block table."""
    return blocks.selectExpr(
        *BLOCK_KEY,
        "block_number AS slot",
        "parent_slot",
        "block_height",
        "ts",
        "parent_hash",
    )


def transactions(blocks: DataFrame) -> DataFrame:
    """Return one row per signature. Flattening within each block row assigns indexes without a shuffle."""
    signatures = each(
        "transactions",
        "tx",
        each("tx.transaction.signatures", "signature", "struct(signature, tx)"),
    )
    exploded = blocks.selectExpr(
        "* EXCEPT (transactions)",
        f"posexplode(flatten({signatures})) AS (sig_index, signed)",
    )
    string_error = "signed.tx.meta.status.`Err text`"
    non_string_error = """replace(signed.tx.meta.status.Err, '"Err text"', '"Err"')"""
    return project(
        exploded,
        *BLOCK_KEY,
        "sig_index",
        slot="block_number",
        block_height="block_height",
        ts="ts",
        signature="signed.signature",
        account_keys=or_empty("signed.tx.transaction.message.accountKeys"),
        compute_units=whole("signed.tx.meta.computeUnitsConsumed"),
        fee=whole("signed.tx.meta.fee"),
        log_messages=or_empty("signed.tx.meta.logMessages"),
        status=f"if({string_error} IS NULL, coalesce({non_string_error}, 'Ok'), {json_string(string_error)})",
        version="signed.tx.version",
    )
