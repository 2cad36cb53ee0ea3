"""At-least-once delivery of JSON payloads to a webhook from the executors."""

import http.client
import logging
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import project
from ledgerloom.retry import Retry

# Sends a payload and returns whether it was accepted.
Sender = Callable[[str], bool]


@dataclass(frozen=True)
class HttpSender:
    """POSTs each payload to a URL. Returns False on any network or HTTP error."""

    url: str
    timeout: float = 30.0

    def __call__(self, payload: str) -> bool:
        request = urllib.request.Request(
            self.url, payload.encode(), {"Content-Type": "application/json"}
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout):
                return True
        except (OSError, http.client.HTTPException):
            return False


@dataclass
class DryRunSender:
    """Makes no network calls. To exercise retries, it fails the first attempt for payloads matching ``refuse_once``."""

    refuse_once: Callable[[str], bool] = lambda payload: False
    refused: set[str] = field(default_factory=set)

    def __call__(self, payload: str) -> bool:
        if payload in self.refused or not self.refuse_once(payload):
            self.refused.discard(payload)
            return True
        self.refused.add(payload)
        return False


def offer(payloads: DataFrame, sender: Sender, retry: Retry) -> DataFrame:
    """Return each payload with updated ``attempts`` and an ``accepted`` flag. Evaluating the result sends them.

    Failed payloads are retried together after a delay. An exception from the sender counts as a failed attempt.
    """
    send = partial(_send_batches, sender=sender, retry=retry)
    return payloads.select("payload", "attempts").mapInArrow(
        send, "payload string, attempts int, accepted boolean"
    )


def deliver(payloads: DataFrame, sender: Sender, retry: Retry) -> DataFrame:
    """Like :func:`offer`, but fail if a ``payload`` exhausts its retries. For batch runs, which cannot retry later."""
    error_sql = f"raise_error('a payload was refused {retry.attempts} times')"
    results = offer(project(payloads, "payload", attempts="0"), sender, retry)
    return project(results, "payload", attempt=f"if(accepted, attempts, {error_sql})")


def _send_batches(
    batches: Iterable[pa.RecordBatch], sender: Sender, retry: Retry
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads, attempts = (
            batch["payload"].to_pylist(),
            batch["attempts"].to_numpy().copy(),
        )
        accepted = np.zeros(len(payloads), bool)
        for _ in retry:
            attempts[~accepted] += 1
            accepted[~accepted] = [
                _try_send(sender, payloads[index])
                for index in np.flatnonzero(~accepted)
            ]
            if accepted.all():
                break
        yield pa.record_batch(
            {"payload": batch["payload"], "attempts": attempts, "accepted": accepted}
        )


def _try_send(sender: Sender, payload: str) -> bool:
    try:
        return bool(sender(payload))
    except Exception as error:
        logging.getLogger(__name__).warning("the sender failed: %s", error)
        return False
