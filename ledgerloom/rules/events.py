"""The event envelope used to publish rule results as alerts."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    create_map,
    current_timestamp,
    lit,
    map_concat,
    map_filter,
    map_keys,
    sha2,
    struct,
    to_json,
    try_element_at,
    unix_millis,
)

_ENVELOPE_FIELDS = ("detector", "source", "category", "alert_type", "severity")


@dataclass(frozen=True)
class Envelope:
    """Producer metadata attached to every event. The defaults match what consumers expect.

    ``chain_ids`` maps chain names to the IDs used by consumers; unmapped chains get the ID ''.
    """

    detector: str = "Interceptor"
    source: str = "ledgerloom:interceptor"
    category: str = "EVENT"
    alert_type: str = "monitor"
    severity: float = 0.15
    monitored_contract: str = "0x0000000000000000000000000000000000000007"
    chain_ids: Mapping[str, str] = field(default_factory=dict)

    def wrap(self, results: DataFrame, *key_columns: str) -> DataFrame:
        """Convert rule results with a ``chain`` column and a ``data`` map into events.

        Each event has the envelope fields, its creation time ``ts`` and a ``blockchain`` struct (id, name).
        ``metadata`` is the data map, with an empty ``tx_hash`` and the ``monitored_contract`` added where
        missing. ``event_id`` is a hash of ``key_columns``, so consumers can deduplicate events that are
        redelivered after a failure.
        """
        defaults = _create_string_map(
            {"tx_hash": "", "monitored_contract": self.monitored_contract}
        )
        missing_defaults = map_filter(
            defaults, lambda name, _: ~array_contains(map_keys("data"), name)
        )
        chain_id = coalesce(
            try_element_at(_create_string_map(self.chain_ids), "chain"), lit("")
        )
        events = results.withColumns(
            {
                "event_id": sha2(to_json(struct(*key_columns)), 256),
                "ts": unix_millis(current_timestamp()),
                **{name: lit(getattr(self, name)) for name in _ENVELOPE_FIELDS},
                "blockchain": struct(chain_id.alias("id"), col("chain").alias("name")),
                "metadata": map_concat(missing_defaults, "data"),
            }
        )
        return events.drop("data")


def _create_string_map(entries: Mapping[str, str]) -> Column:
    return create_map(*map(lit, chain.from_iterable(entries.items()))).cast(
        "map<string, string>"
    )
