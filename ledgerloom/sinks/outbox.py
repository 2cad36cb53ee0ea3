"""A persistent outbox that retries failed deliveries indefinitely without blocking other payloads."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import project
from ledgerloom.retry import Retry
from ledgerloom.sinks.webhook import Sender, offer
from ledgerloom.storage import checkpoint
from ledgerloom.streaming.increments import Increment, Tables

_SCHEMA = "payload string, attempts int, delivered_ms bigint, next_attempt_ms bigint"
_NO_RETRY = Retry(attempts=1)


def wall_clock() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


@dataclass(frozen=True)
class Outbox:
    """Delivers a stream's payloads from the executors with at-least-once semantics.

    Attributes:
        sender: Sends a payload. An exception counts as a failed attempt.
        retry_after_ms: Delay before a failed payload is due for retry.
        clock: Returns the current time in milliseconds. Called once per micro-batch.
        at_first: Retry policy for a new payload within its own micro-batch, before it is deferred to later ones.
    """

    sender: Sender
    retry_after_ms: int = 1000
    clock: Callable[[], int] = wall_clock
    at_first: Retry = _NO_RETRY

    def send(self, increment: Increment, name: str, payloads: DataFrame) -> None:
        """Persist each ``payload`` to ``<name>_outbox``, then send the new payloads and any due for retry.

        This micro-batch's deliveries and all pending payloads go to ``<name>_deliveries`` in a single write.
        Later micro-batches read only the pending rows, so their cost does not grow with the delivery history.
        After the first micro-batch, nothing is written if no payloads are new or due.
        """
        now = self.clock()
        payloads = checkpoint(payloads.select("payload"))
        previous = increment.last_written(f"{name}_deliveries", _SCHEMA)
        due = previous.where(f"next_attempt_ms <= {now:d}")
        if increment.number and payloads.union(due.select("payload")).isEmpty():
            return
        new_payloads = project(
            increment.write(f"{name}_outbox", payloads), "payload", attempts="0"
        )
        results = project(
            offer(new_payloads, self.sender, self.at_first).union(
                offer(due, self.sender, _NO_RETRY)
            ),
            "payload",
            "attempts",
            delivered_ms=f"if(accepted, {now:d}L, NULL)",
            next_attempt_ms=f"if(accepted, NULL, {now + self.retry_after_ms:d}L)",
        )
        increment.write(
            f"{name}_deliveries",
            results.union(previous.where(f"next_attempt_ms > {now:d}")),
        )


def read_delivery_records(tables: Tables, name: str) -> DataFrame:
    """Return each payload with its ``attempts`` count and either ``delivered_ms`` or ``next_attempt_ms``."""
    delivered = tables.appended(f"{name}_deliveries").where("delivered_ms IS NOT NULL")
    return delivered.unionByName(
        tables.latest(f"{name}_deliveries").where("delivered_ms IS NULL")
    )
