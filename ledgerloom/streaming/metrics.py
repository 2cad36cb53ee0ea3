"""Received, written and pending counts for EVM ingestion, collected in the same passes that process the data.

Responses are observed as they are parsed, and transactions as they are written. Block counts come from the
assembler's status output. Neither the input nor the output is rescanned.
"""

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct, when

from ledgerloom.chains import evm
from ledgerloom.functions.sql import project
from ledgerloom.sources.documents import DocumentLayout
from ledgerloom.sources.feeds import union_with_source_tag
from ledgerloom.storage import force_evaluation
from ledgerloom.streaming.assembly import EVM_ASSEMBLER
from ledgerloom.streaming.increments import Increment

METRICS = "metrics"
TRANSACTIONS = "transactions"

# Bounds the observed metrics collected to the driver (a few values per chain).
MAX_CHAINS = 1000

_HAS_INPUT = "coalesce(input, '') NOT IN ('', '0x')"
_TRANSACTION_METRICS = {
    "transactions": "1",
    "log_count": "size(logs)",
    "with_input": f"int({_HAS_INPUT})",
    "without_input": f"int(NOT {_HAS_INPUT})",
}
_OBSERVED_SCHEMA = pa.schema(
    {"chain": pa.string()}
    | dict.fromkeys(("responses", *_TRANSACTION_METRICS), pa.int64())
)
_COUNT_COLUMNS = [
    "responses",
    "new_blocks",
    "written_blocks",
    *_TRANSACTION_METRICS,
    "pending_blocks",
]


def ingest_and_count(increment: Increment, _: DataFrame) -> None:
    """Append the transactions of newly completed blocks, then append per-chain counts to ``metrics``.

    Only chains with responses in this increment get a row. ``pending_blocks`` includes blocks from earlier increments.
    """
    layouts = [_CountingLayout(evm.BLOCK_TRANSACTIONS), _CountingLayout(evm.RECEIPTS)]
    assembled = EVM_ASSEMBLER.admit(increment, *increment.records_of(*layouts))
    response_counts = [row for layout in layouts for row in layout.responses()]
    chains = sorted({row["chain"] for row in response_counts})
    transaction_counts = _write_and_count(
        increment, evm.transactions(assembled.settled()), chains
    )

    counts = {
        "observed": increment.spark.createDataFrame(
            pa.Table.from_pylist(response_counts + transaction_counts, _OBSERVED_SCHEMA)
        ),
        "judged": project(
            assembled.status,
            "chain",
            new_blocks="bigint(is_new)",
            written_blocks="bigint(passed)",
        ),
        "pending": project(
            EVM_ASSEMBLER.pending_after(increment, assembled.status),
            "chain",
            pending_blocks="1L",
        ),
    }
    per_chain = (
        union_with_source_tag(counts)
        .fillna(0)
        .groupBy("chain")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    round_number = lit(increment.number + 1).alias("round_number")
    increment.write_last(
        METRICS, per_chain.where("responses > 0").select(round_number, "*")
    )


@dataclass(frozen=True, eq=False)
class _CountingLayout:
    """A layout wrapper that counts responses per chain during parsing, including invalid ones."""

    layout: DocumentLayout
    observation: Observation = field(default_factory=Observation)

    @property
    def name(self) -> str:
        return self.layout.name

    @property
    def table(self) -> str:
        return self.layout.table

    def parse(self, raw: DataFrame) -> DataFrame:
        # approx_top_k is exact as long as the sketch has capacity for every chain.
        counts = expr(
            f"approx_top_k(chain, {MAX_CHAINS + 1}, {10 * MAX_CHAINS})"
        ).alias("counts")
        return self.layout.parse(raw.observe(self.observation, counts))

    def responses(self) -> list[dict]:
        counts = self.observation.get["counts"]
        if len(counts) > MAX_CHAINS:
            raise ValueError(f"one ingest can count at most {MAX_CHAINS} chains")
        return [{"chain": chain, "responses": count} for chain, count in counts]


def _write_and_count(
    increment: Increment, transactions: DataFrame, chains: list[str]
) -> list[dict]:
    sum_exprs = [
        struct(
            *(
                F.sum(when(col("chain") == chain, expr(sql)))
                for sql in _TRANSACTION_METRICS.values()
            )
        )
        for chain in chains
    ]
    observation = Observation()
    observed = transactions.observe(observation, array(*sum_exprs).alias("sums"))
    increment.write(TRANSACTIONS, observed)
    if increment.repeated:
        force_evaluation(observed)
    chain_sums = zip(chains, observation.get["sums"], strict=True)
    return [
        dict(zip(_TRANSACTION_METRICS, sums, strict=True), chain=chain)
        for chain, sums in chain_sums
    ]
