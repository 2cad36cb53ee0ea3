"""Retry limits and backoff for failed operations."""

import logging
import random
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

Result = TypeVar("Result")


@dataclass(frozen=True)
class Retry:
    """Exponential backoff with jitter; times are in seconds."""

    attempts: int = 5
    first_pause: float = 1.0
    longest_pause: float = 60.0
    jitter: float = 0.2

    def pause(self, failures: int) -> None:
        """Sleep for the backoff delay after the given number of consecutive failures."""
        delay_seconds = min(self.first_pause * 2 ** (failures - 1), self.longest_pause)
        time.sleep(delay_seconds * random.uniform(1, 1 + self.jitter))

    def __iter__(self) -> Iterator[int]:
        """Yield attempt numbers starting at 1, backing off before each retry."""
        for failures in range(self.attempts):
            if failures:
                self.pause(failures)
            yield failures + 1

    def call(
        self, action: Callable[[], Result], *retryable_errors: type[Exception]
    ) -> Result:
        """Call ``action``, retrying on ``retryable_errors`` and re-raising once attempts are exhausted."""
        for attempt in self:
            try:
                return action()
            except retryable_errors as error:
                if attempt == self.attempts:
                    raise
                logging.getLogger(__name__).warning(
                    "attempt %d failed: %s", attempt, error
                )
        raise ValueError("a retry needs at least one attempt")
