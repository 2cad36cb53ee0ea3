"""VeChain decoders. A transaction contains multiple clauses, each a separate transfer or contract call."""

from pyspark.sql import DataFrame

from ledgerloom.chains.blocks import (
    BLOCK_KEY,
    REQUIRED_BLOCK_FIELDS,
    build_block_fields,
)
from ledgerloom.functions.numbers import hex_to_decimal, whole
from ledgerloom.functions.sql import (
    each,
    size_or_zero,
    or_empty,
    project,
    struct_of,
    sum_of,
)
from ledgerloom.sources.documents import DocumentLayout, texts

_COMMON_BLOCK_SCHEMA = texts("number id timestamp parentID")
_COMMON_BLOCK_FIELDS = build_block_fields(
    number=whole("item.number"),
    block_hash="item.id",
    parent_hash="item.parentID",
    time=whole("item.timestamp"),
    transaction_count=size_or_zero("item.transactions"),
)
_HEADER_DETAIL_FIELDS = {
    "size": whole("item.size", "int"),
    "gas_limit": whole("item.gasLimit"),
    "gas_used": whole("item.gasUsed"),
    "beneficiary": "item.beneficiary",
    "total_score": whole("item.totalScore"),
    "txs_root": "item.txsRoot",
    "txs_features": whole("item.txsFeatures", "int"),
    "state_root": "item.stateRoot",
    "receipts_root": "item.receiptsRoot",
    "com": "item.com",
    "signer": "item.signer",
    "is_finalized": "item.isFinalized",
}

BLOCKS = DocumentLayout(
    "node_responses",
    "vechain_block",
    schema=f"""{_COMMON_BLOCK_SCHEMA}, com boolean, isFinalized boolean, transactions array<string>,
        {texts("size gasLimit gasUsed beneficiary totalScore txsRoot txsFeatures stateRoot receiptsRoot signer")}""",
    fields=_COMMON_BLOCK_FIELDS | _HEADER_DETAIL_FIELDS,
    required=REQUIRED_BLOCK_FIELDS,
    item="doc",
)

EXPANDED_BLOCKS = DocumentLayout(
    "node_responses",
    "vechain_expanded",
    schema=f"""{_COMMON_BLOCK_SCHEMA}, transactions array<struct<
        {texts("id origin size nonce gas gasPriceCoef blockRef expiration delegator dependsOn")},
        {texts("gasUsed gasPayer paid reward")}, reverted boolean, clauses array<struct<{texts("to value data")}>>,
        outputs array<struct<events array<struct<{texts("address data")}, topics array<string>>>>>>>""",
    fields=_COMMON_BLOCK_FIELDS | {"transactions": "item.transactions"},
    required=REQUIRED_BLOCK_FIELDS,
    item="doc",
)

CLAUSE_COUNTS = DocumentLayout(
    "node_responses",
    "vechain_expanded",
    schema=f"{_COMMON_BLOCK_SCHEMA}, transactions array<struct<clauses array<struct<value string>>>>",
    fields=_COMMON_BLOCK_FIELDS
    | {"clause_count": sum_of("item.transactions", "tx", size_or_zero("tx.clauses"))},
    required=REQUIRED_BLOCK_FIELDS,
    item="doc",
)


def headers(blocks: DataFrame, clause_counts: DataFrame) -> DataFrame:
    """Build the block table. ``clause_count`` is null if the expanded block has not been received yet."""
    return blocks.join(
        clause_counts.select(*BLOCK_KEY, "clause_count"), BLOCK_KEY, "left"
    ).selectExpr(
        "chain",
        "block_hash AS hash",
        "block_number AS number",
        "parent_hash",
        "ts",
        *_HEADER_DETAIL_FIELDS,
        "int(transaction_count) AS tx_count",
        "clause_count",
    )


def clauses(expanded: DataFrame) -> DataFrame:
    """Return one row per clause, with the parameters of its transaction."""
    return _explode_clauses(
        expanded,
        size=whole("tx.size", "int"),
        nonce="tx.nonce",
        gas=whole("tx.gas"),
        gas_price_coef=whole("tx.gasPriceCoef"),
        block_ref="tx.blockRef",
        expiration=whole("tx.expiration"),
        delegator="tx.delegator",
        depends_on="tx.dependsOn",
    ).drop("logs")


def fat_clauses(expanded: DataFrame) -> DataFrame:
    """Return one row per clause, with its transaction's receipt fields and the ``logs`` the clause emitted."""
    return _explode_clauses(
        expanded,
        gas_used=whole("tx.gasUsed"),
        gas_payer="tx.gasPayer",
        paid=hex_to_decimal("tx.paid"),
        reward=hex_to_decimal("tx.reward"),
        status="if(tx.reverted, 0, 1)",
    )


def _explode_clauses(expanded: DataFrame, **transaction_fields: str) -> DataFrame:
    transactions_df = expanded.selectExpr(
        *BLOCK_KEY, "block_number", "ts", "posexplode(transactions) AS (tx_index, tx)"
    )
    decoded_df = project(
        transactions_df,
        "* EXCEPT (tx)",
        hash="tx.id",
        from_address="tx.origin",
        **transaction_fields,
        parts="transform(tx.clauses, (clause, place) -> struct(clause, get(tx.outputs, place).events AS events))",
    )
    event_struct = struct_of(
        address="event.address", data="event.data", topics=or_empty("event.topics")
    )
    return project(
        decoded_df.selectExpr(
            "* EXCEPT (parts)", "posexplode(parts) AS (clause_index, part)"
        ),
        *BLOCK_KEY,
        *"tx_index clause_index block_number ts hash from_address".split(),
        to_address="part.clause.to",
        value=hex_to_decimal("part.clause.value"),
        data="part.clause.data",
        **{name: name for name in transaction_fields},
        logs=each(
            "if(part.clause.data NOT IN ('', '0x'), part.events, NULL)",
            "event",
            event_struct,
        ),
    )
