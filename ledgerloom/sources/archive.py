"""The archive source: a directory with one Parquet table per type of collected data."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.settings import INCREMENT_BYTES_PER_CORE
from ledgerloom.storage import SharedPath

# ``seq`` is the arrival offset within a table: monotonically increasing, but not contiguous.
_ARRIVAL_SCHEMA = "seq bigint, received_at timestamp, chain string"

SCHEMAS = {
    "tx_feed": f"""{_ARRIVAL_SCHEMA}, hash string, nonce bigint, transaction_index int, from_address string,
        to_address string, value decimal(38,0), gas bigint, gas_price bigint, input string,
        max_fee_per_gas bigint, max_priority_fee_per_gas bigint, transaction_type int,
        receipt_cumulative_gas_used bigint, receipt_gas_used bigint, receipt_contract_address string,
        receipt_status int, receipt_effective_gas_price bigint, block_number bigint, block_hash string,
        block_time timestamp, block_miner string, block_transaction_count int, block_base_fee_per_gas bigint,
        logs array<struct<index int, address string, data string, topics array<string>>>""",
    "chain_heads": f"""{_ARRIVAL_SCHEMA}, block_number bigint, block_hash string, parent_hash string,
        block_time timestamp, tx_count int""",
    "evm_blocks": f"{_ARRIVAL_SCHEMA}, body string",
    "evm_receipts": f"{_ARRIVAL_SCHEMA}, body string",
    "ws_frames": f"{_ARRIVAL_SCHEMA}, kind string, body string",
    "txpool_snapshots": f"{_ARRIVAL_SCHEMA}, body string",
    "pending_lookups": f"{_ARRIVAL_SCHEMA}, kind string, tx_hash string, body string",
    "btc_responses": f"{_ARRIVAL_SCHEMA}, kind string, asked string, body string",
    "node_responses": f"{_ARRIVAL_SCHEMA}, kind string, asked string, body string",
    "export_lines": f"{_ARRIVAL_SCHEMA}, feed string, line string",
    "rule_requests": """seq bigint, received_at timestamp, rule_id string, request string,
        from_address string, to_address string, min_coins string""",
    "user_lists": "chain string, kind string, entry string",
}

# Raw text compresses about 20x, so a table can have fewer input splits than cores and still be
# slow to parse. Tables within this size range are repartitioned across all cores first.
_REPARTITION_MIN_BYTES = 1 << 20
_REPARTITION_MAX_BYTES_PER_CORE = 16 << 20


@dataclass(frozen=True)
class Archive:
    """Reads the tables at ``<folder>/<name>.parquet``, each a single file or a directory.

    Streaming reads process files in no guaranteed order, with a byte limit per micro-batch.
    Use :mod:`ledgerloom.streaming.replay` for jobs that require arrival order.
    """

    spark: SparkSession
    folder: str
    streaming: bool = False

    def as_streams(self) -> Self:
        return replace(self, streaming=True)

    def table(self, name: str) -> DataFrame:
        if not self.streaming:
            return self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", self.increment_bytes
        )
        # The streaming file source requires a directory or glob; the braces turn a single file path into a glob.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def raw(self, name: str) -> DataFrame:
        """Read a raw text table, repartitioning it if needed so that parsing uses all cores."""
        if (
            _REPARTITION_MIN_BYTES
            < self.size(name)
            < self._cores * _REPARTITION_MAX_BYTES_PER_CORE
        ):
            return self.table(name).repartition(self._cores, "seq")
        return self.table(name)

    @property
    def increment_bytes(self) -> int:
        """The target micro-batch size for the whole cluster, in on-disk bytes."""
        return self._cores * INCREMENT_BYTES_PER_CORE.get(self.spark)

    def size(self, name: str) -> int:
        """Return a table's on-disk size in bytes."""
        return SharedPath(self.spark, f"{self.folder}/{name}.parquet").size()

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism
