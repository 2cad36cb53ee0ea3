"""EVM chains: blocks, transactions, event logs and token transfers from JSON-RPC responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count, count_if, expr, lit
from pyspark.sql.types import StructType

from ledgerloom.chains.blocks import (
    BLOCK_KEY,
    REQUIRED_BLOCK_FIELDS,
    attach_receipts,
    build_block_fields,
)
from ledgerloom.functions.addresses import topic_to_address
from ledgerloom.functions.numbers import hex_to_decimal, hex_to_int, hex_to_long
from ledgerloom.functions.sql import (
    each,
    size_or_zero,
    or_empty,
    pick_fields,
    project,
    struct_of,
    passthrough,
)
from ledgerloom.operators.ordered import Slicing, number_rows
from ledgerloom.sources.archive import SCHEMAS
from ledgerloom.sources.documents import (
    ARRIVAL_ORDER,
    DocumentLayout,
    receipt_layout,
    texts,
)
from ledgerloom.storage import checkpoint

# Keccak-256 of Transfer(address,address,uint256). Ingestion matches on its first eight bytes.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
TRANSFER_TOPIC_PREFIX = TRANSFER_TOPIC[:18]

TRANSACTION_SCHEMA = texts(
    "hash nonce from to value gas gasPrice input type maxFeePerGas maxPriorityFeePerGas"
)
_HEADER_SCHEMA = texts(
    """number hash timestamp parentHash nonce sha3Uncles logsBloom transactionsRoot stateRoot receiptsRoot
    miner difficulty totalDifficulty extraData gasLimit gasUsed baseFeePerGas"""
)
_EMPTY_LOGS = "cast(array() AS array<struct<log_index int, address string, data string, topics array<string>>>)"

# Transaction columns, as SQL expressions over the raw ``tx`` struct.
TRANSACTION_FIELDS = {
    "from_address": "tx.from",
    "to_address": "tx.to",
    "gas": hex_to_long("tx.gas"),
    "gas_price": hex_to_decimal("tx.gasPrice"),
    "input": "tx.input",
    "value": hex_to_decimal("tx.value"),
    "nonce": hex_to_decimal("tx.nonce"),
    "max_fee_per_gas": hex_to_decimal("tx.maxFeePerGas"),
    "max_priority_fee_per_gas": hex_to_decimal("tx.maxPriorityFeePerGas"),
    "transaction_type": hex_to_int("tx.type"),
}
_OUTCOME_FIELDS = {
    "cumulative_gas_used": "receipt.cumulative_gas_used",
    "gas_used": "receipt.gas_used",
    "contract_address": "receipt.contract_address",
    "receipts_root": "receipts_root",
    "status": "receipt.status",
    "effective_gas_price": "receipt.effective_gas_price",
    "logs": "receipt.logs",
}
_HEADER_DETAIL_FIELDS = {
    "nonce": "item.nonce",
    "sha3_uncles": "item.sha3Uncles",
    "logs_bloom": "item.logsBloom",
    "transactions_root": "item.transactionsRoot",
    "state_root": "item.stateRoot",
    "receipts_root": "item.receiptsRoot",
    "miner": "item.miner",
    "difficulty": hex_to_decimal("item.difficulty"),
    "total_difficulty": hex_to_decimal("item.totalDifficulty"),
    "size": hex_to_long("item.size"),
    "extra_data": "item.extraData",
    "gas_limit": hex_to_long("item.gasLimit"),
    "gas_used": hex_to_long("item.gasUsed"),
}
_BASE_FEE_FIELD = {"base_fee_per_gas": hex_to_long("item.baseFeePerGas")}
_HEADER_COLUMNS = {
    "number": "block_number",
    "hash": "block_hash",
    **passthrough(
        "parent_hash",
        *_HEADER_DETAIL_FIELDS,
        "ts",
        "transaction_count",
        *_BASE_FEE_FIELD,
    ),
}


def _build_common_block_fields(transaction_count: str) -> dict[str, str]:
    return build_block_fields(
        number=hex_to_long("item.number"),
        block_hash="item.hash",
        parent_hash="item.parentHash",
        time=hex_to_long("item.timestamp"),
        transaction_count=transaction_count,
    )


def build_block_layout(
    transaction_schema: str, *, whole_header: bool = False
) -> DocumentLayout:
    """Build a block response layout that parses only the given transaction fields.

    A non-object entry, such as a bare hash, is treated as a transaction with no known fields. It cannot
    match a receipt, so its block is never considered complete.
    """
    default_fields = {
        name: _HEADER_DETAIL_FIELDS[name] for name in ("receipts_root", "size")
    }
    return DocumentLayout(
        "evm_blocks",
        None,
        schema=f"result struct<{_HEADER_SCHEMA}, size string, transactions array<struct<{transaction_schema}>>>",
        fields={
            **_build_common_block_fields(size_or_zero("item.transactions")),
            **(
                _HEADER_DETAIL_FIELDS | _BASE_FEE_FIELD
                if whole_header
                else default_fields
            ),
            "transactions": or_empty("item.transactions"),
        },
        required=REQUIRED_BLOCK_FIELDS,
    )


# The full block layout, followed by pruned layouts that are sufficient for most jobs.
BLOCKS = build_block_layout(TRANSACTION_SCHEMA, whole_header=True)
BLOCK_HEADERS = build_block_layout(texts("type"), whole_header=True)
BLOCK_TRANSACTIONS = build_block_layout(TRANSACTION_SCHEMA)
BLOCK_TRANSACTION_HASHES = build_block_layout(texts("hash"))

# Head notifications omit size and transactions, so size is set to 0 and the transaction count to -1.
HEADS = DocumentLayout(
    "ws_frames",
    "head",
    schema=f"params struct<result struct<{_HEADER_SCHEMA}>>, result string",
    fields=_build_common_block_fields("-1")
    | _HEADER_DETAIL_FIELDS
    | _BASE_FEE_FIELD
    | {"miner": "coalesce(item.miner, '')", "size": "0L"},
    required=REQUIRED_BLOCK_FIELDS,
    item="doc.params.result",
    skip="doc.result IS NOT NULL AND doc.params IS NULL",
    batches=False,
)

_LOG_STRUCT = struct_of(
    log_index=hex_to_int("log.logIndex"),
    address="log.address",
    data="log.data",
    topics=or_empty("log.topics"),
)
_LOGS_SCHEMA = (
    f"logs array<struct<{texts('logIndex address data')}, topics array<string>>>"
)
_RECEIPT_SCHEMA = f"{texts('cumulativeGasUsed gasUsed contractAddress status effectiveGasPrice')}, {_LOGS_SCHEMA}"
_RECEIPT_FIELDS = {
    "cumulative_gas_used": f"coalesce({hex_to_long('item.cumulativeGasUsed')}, 0)",
    "gas_used": f"coalesce({hex_to_long('item.gasUsed')}, 0)",
    "contract_address": "item.contractAddress",
    "status": hex_to_int("item.status"),
    "effective_gas_price": hex_to_decimal("item.effectiveGasPrice"),
    "logs": each("item.logs", "log", _LOG_STRUCT),
}


def _build_receipt_layout(schema: str, fields: dict[str, str]) -> DocumentLayout:
    return receipt_layout(
        "evm_receipts",
        None,
        receipt=f"{texts('blockHash transactionHash')}, {schema}",
        fields={
            "block_hash": "item.blockHash",
            "hash": "item.transactionHash",
            "receipt": struct_of(**fields),
        },
    )


def _is_transfer(topics: str) -> str:
    return f"array_size({topics}) >= 3 AND startswith(lower(get({topics}, 0)), '{TRANSFER_TOPIC_PREFIX}')"


# Logs account for most of a receipt's size, so jobs that do not need them use pruned layouts.
RECEIPTS = _build_receipt_layout(_RECEIPT_SCHEMA, _RECEIPT_FIELDS)
RECEIPTS_WITHOUT_DEFAULTS = _build_receipt_layout(
    _RECEIPT_SCHEMA,
    _RECEIPT_FIELDS
    | {
        "cumulative_gas_used": hex_to_long("item.cumulativeGasUsed"),
        "gas_used": hex_to_long("item.gasUsed"),
    },
)
RECEIPT_TRANSFERS = _build_receipt_layout(
    f"contractAddress string, {_LOGS_SCHEMA}",
    pick_fields(_RECEIPT_FIELDS, "contract_address")
    | {
        "logs": each(
            f"filter(item.logs, log -> {_is_transfer('log.topics')})",
            "log",
            _LOG_STRUCT,
        )
    },
)
RECEIPT_OUTCOMES = _build_receipt_layout(
    texts("gasUsed status"), pick_fields(_RECEIPT_FIELDS, "gas_used", "status")
)
RECEIPT_LOG_COUNTS = _build_receipt_layout(
    "logs array<struct<logIndex string>>", {"log_count": size_or_zero("item.logs")}
)


def headers(blocks: DataFrame, *keep: str) -> DataFrame:
    """Build the block table from records that include the full header."""
    return project(blocks, *keep, "chain", **_HEADER_COLUMNS)


def explode_transactions(
    blocks: DataFrame, *keep: str, with_header: bool = False, keep_empty: bool = False
) -> DataFrame:
    """Explode blocks into one row per transaction, with the raw struct in ``tx``.

    ``with_header`` adds the full header as ``block``. ``keep_empty`` emits one row for each empty block,
    with a null ``transaction_index``.
    """
    block_columns = [*BLOCK_KEY, "block_number", "ts", "receipts_root", *keep]
    if with_header:
        block_columns.append(f"{struct_of(**_HEADER_COLUMNS)} AS block")
    explode = "posexplode_outer" if keep_empty else "posexplode"
    exploded = blocks.selectExpr(
        *block_columns, f"{explode}(transactions) AS (transaction_index, tx)"
    )
    return project(exploded, "*", hash="tx.hash")


def with_synthetic_receipts(raw_txs: DataFrame) -> DataFrame:
    """Derive a synthetic ``receipt`` from each transaction, for chains too fast to fetch real receipts."""
    receipt = struct_of(
        cumulative_gas_used=TRANSACTION_FIELDS["gas"],
        gas_used=TRANSACTION_FIELDS["gas"],
        contract_address=TRANSACTION_FIELDS["to_address"],
        status="1",
        effective_gas_price=TRANSACTION_FIELDS["gas_price"],
        logs=_EMPTY_LOGS,
    )
    return project(
        raw_txs, "*", receipt=f"if(transaction_index IS NULL, NULL, {receipt})"
    )


def transactions(settled: DataFrame, *keep: str) -> DataFrame:
    """Build the transaction table from exploded transactions with a ``receipt`` attached."""
    id_columns = [*BLOCK_KEY, "transaction_index", "block_number", "ts", "hash"]
    txs = settled.where("transaction_index IS NOT NULL")
    return project(
        txs, *id_columns, **TRANSACTION_FIELDS, **_OUTCOME_FIELDS, **passthrough(*keep)
    )


def fat_transactions(settled: DataFrame, simulation: str | None = None) -> DataFrame:
    """Return transactions enriched with their ``block`` header and a tag that marks simulated runs."""
    return transactions(settled, "block").withColumn(
        "simulation", lit(simulation).cast("string")
    )


def to_export_transactions(
    settled: DataFrame, simulation: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Map transactions, with their receipts and block headers, to the export schema.

    An empty block produces a placeholder row with an empty hash, so that consumers still see the block.
    """
    placeholder = {
        "from_address": "''",
        "gas": "0",
        "gas_price": "'0'",
        "input": "''",
        "value": "'0'",
        "nonce": "'0'",
    }
    tx_fields = TRANSACTION_FIELDS | {
        name: f"if(transaction_index IS NULL, {default}, {TRANSACTION_FIELDS[name]})"
        for name, default in placeholder.items()
    }
    log = struct_of(
        index="log.log_index",
        address="log.address",
        data="log.data",
        topics="log.topics",
    )
    exported = project(
        settled,
        *keep,
        "chain",
        hash="if(transaction_index IS NULL, '', hash)",
        transaction_index="coalesce(transaction_index, 0)",
        **tx_fields,
        receipt_cumulative_gas_used="coalesce(receipt.cumulative_gas_used, 0)",
        receipt_gas_used="coalesce(receipt.gas_used, 0)",
        receipt_contract_address="receipt.contract_address",
        receipt_root="if(transaction_index IS NULL, NULL, receipts_root)",
        receipt_status="receipt.status",
        receipt_effective_gas_price="receipt.effective_gas_price",
        block=struct_of(
            **{
                "timestamp" if name == "ts" else name: f"block.{name}"
                for name in _HEADER_COLUMNS
            }
        ),
        logs=each("receipt.logs", "log", log),
    )
    return exported.withColumn("sim", lit(simulation).cast("string"))


def export_in_order(settled: DataFrame, simulation: str | None = None) -> DataFrame:
    """Apply :func:`to_export_transactions` in ascending block order, since consumers treat a lower number as late."""
    return to_export_transactions(
        settled.orderBy("block_number", *BLOCK_KEY, "transaction_index"), simulation
    )


def to_transaction_feed(settled: DataFrame) -> DataFrame:
    """Convert transactions to the archive's ``tx_feed`` schema, numbered from 0 in block arrival order.

    ``settled`` must include ``received_at`` and the ``ARRIVAL_ORDER`` columns. Values that overflow the
    feed's column types become null.
    """
    exported = to_export_transactions(settled, keep=["received_at", *ARRIVAL_ORDER])
    header_columns = ("number", "hash", "miner", "transaction_count", *_BASE_FEE_FIELD)
    block_fields = {f"block_{name}": f"block.{name}" for name in header_columns}
    block_time = "timestamp_micros(try_multiply(block.timestamp, 1000))"
    flattened = checkpoint(
        project(
            exported,
            "* EXCEPT (block)",
            **block_fields,
            block_time=block_time,
            feed="0",
        )
    )
    tiebreakers = [*ARRIVAL_ORDER[1:], "transaction_index"]
    numbered = number_rows(
        flattened,
        ["feed"],
        Slicing.for_tasks(flattened, "seq"),
        "place",
        then_by=tiebreakers,
    )
    columns = (
        col(field.name).try_cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS["tx_feed"])
    )
    return numbered.withColumn("seq", col("place")).select(*columns)


def logs(settled: DataFrame) -> DataFrame:
    """Return one row per event log.

    ``address`` is the emitting contract; ``receipt_contract`` is the contract that the transaction deployed.
    """
    id_columns = [*BLOCK_KEY, "block_number", "ts", "hash", "transaction_index"]
    exploded = settled.selectExpr(
        *id_columns,
        "receipt.contract_address AS receipt_contract",
        "inline(receipt.logs)",
    )
    return exploded.select(
        *id_columns, "log_index", "address", "receipt_contract", "data", "topics"
    )


def transfers(event_logs: DataFrame) -> DataFrame:
    """Extract token transfers from event logs. NFT transfers have a token ID in a fourth topic instead of an amount."""
    transfer_logs = project(
        event_logs.where(_is_transfer("topics")),
        "*",
        amount="if(size(topics) = 4, topics[3], data)",
    )
    return project(
        transfer_logs,
        *BLOCK_KEY,
        "block_number",
        "ts",
        "hash",
        "log_index",
        token_address="address",
        from_address=topic_to_address("topics[1]"),
        to_address=topic_to_address("topics[2]"),
        value=hex_to_decimal("amount"),
    )


def compute_block_metrics(blocks: DataFrame, log_counts: DataFrame) -> DataFrame:
    """Count transactions, receipts and logs per block, and flag whether the block is complete."""
    tx_summaries = each(
        "transactions",
        "tx",
        struct_of(hash="tx.hash", has_input="tx.input NOT IN ('', '0x')"),
    )
    block_columns = [*BLOCK_KEY, "block_number", "size"]
    exploded = blocks.selectExpr(
        *block_columns,
        "transaction_count AS transactions",
        f"inline_outer({tx_summaries})",
    )
    counts = (
        attach_receipts(exploded, log_counts)
        .groupBy(*block_columns, "transactions")
        .agg(
            count("receipt").alias("receipts"),
            expr("coalesce(sum(receipt.log_count), 0)").alias("log_count"),
            count_if("has_input").alias("with_input"),
        )
    )
    return project(
        counts,
        "*",
        without_input="transactions - with_input",
        complete="receipts = transactions",
    )


def heads_with_transactions(
    heads: DataFrame,
    blocks: DataFrame,
    receipt_records: DataFrame,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the header of each head notification, with the given ``columns`` nested in ``transactions``.

    The array is empty unless the block is ``complete``. It is collected per deduplicated block, so its
    size is bounded by a single response.
    """
    bodies = _nest_transactions(
        attach_receipts(explode_transactions(blocks, keep_empty=True), receipt_records),
        columns=columns,
    )
    return project(
        heads.join(bodies.hint("merge"), BLOCK_KEY, "left"),
        "chain",
        **_HEADER_COLUMNS | {"transaction_count": "if(complete, size(listed), 0L)"},
        complete="coalesce(complete, false)",
        transactions="if(complete, listed, array())",
    )


def blocks_with_transactions(settled: DataFrame) -> DataFrame:
    """Build the columns of :func:`heads_with_transactions` from transactions with a ``receipt`` and ``block``."""
    return project(
        _nest_transactions(settled, "block"),
        "chain",
        "block.*",
        "complete",
        transactions="listed",
    )


def _nest_transactions(
    txs: DataFrame, *keep: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Collect each block's transactions into the sorted array ``listed``; ``complete`` means all have receipts."""
    available_fields = (
        passthrough("transaction_index", "hash") | TRANSACTION_FIELDS | _OUTCOME_FIELDS
    )
    decoded = project(
        txs,
        *BLOCK_KEY,
        *keep,
        place="transaction_index",
        found="transaction_index IS NULL OR receipt IS NOT NULL",
        tx=struct_of(
            **{name: available_fields[name] for name in columns or available_fields}
        ),
    )
    sorted_txs = expr(
        "sort_array(collect_list(struct(place, tx)) FILTER (WHERE place IS NOT NULL)).tx"
    )
    return decoded.groupBy(*BLOCK_KEY, *keep).agg(
        bool_and("found").alias("complete"), sorted_txs.alias("listed")
    )
