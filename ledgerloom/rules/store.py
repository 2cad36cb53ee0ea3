"""The condition rule store, maintained from change requests.

``create`` inserts a missing rule, ``update`` upserts a rule, and ``delete`` removes an existing one.
A rule therefore exists if and only if its latest request of these three types is not ``delete``,
so each request can be validated without sequentially replaying earlier ones.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ledgerloom.functions.sql import project, struct_of
from ledgerloom.operators.ordered import Slicing, preceding
from ledgerloom.storage import empty_table

CONDITIONS = ("from_address", "to_address", "min_coins")

# The store also keeps rows for deleted or never-created rule IDs, to keep counting their rejected requests.
STORE_SCHEMA = """rule_id string, from_address string, to_address string, min_coins string, created_at timestamp,
    updated_at timestamp, version bigint, rejected bigint, present boolean, last_seq bigint"""

_IS_KNOWN_REQUEST = "request IN ('create', 'update', 'delete')"
_REJECTION_REASON = f"""CASE WHEN NOT {_IS_KNOWN_REQUEST} THEN 'unknown_request'
    WHEN request = 'create' AND existed THEN 'already_exists'
    WHEN request = 'delete' AND NOT existed THEN 'not_found' END"""


def validate_requests(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Return requests not yet applied to ``store``, with the rejection reason in ``refusal`` (null if accepted)."""
    joined = requests.join(
        store.select("rule_id", "present", "last_seq"), "rule_id", "left"
    )
    scanned = preceding(
        joined.where("last_seq IS NULL OR seq > last_seq"),
        ["rule_id"],
        Slicing.for_tasks(requests, "seq"),
        said=("max", f"if({_IS_KNOWN_REQUEST}, struct(seq, request), NULL)"),
        updates_before=("sum", "int(request = 'update')"),
    )
    existed = "coalesce(said.request <> 'delete', present, false)"
    return project(
        project(scanned, *requests.columns, "updates_before", existed=existed),
        "*",
        refusal=_REJECTION_REASON,
    )


def apply_requests(store: DataFrame, validated_requests: DataFrame) -> DataFrame:
    """Apply the output of :func:`validate_requests` and return the updated store.

    ``version`` resets to 1 when a rule is inserted and increments with each subsequent update.
    """
    request_struct = struct_of("seq", "received_at", "request", *CONDITIONS)
    insert_struct = struct_of(
        "seq", "received_at", updates="updates_before + int(request = 'update')"
    )
    changes = validated_requests.groupBy("rule_id").agg(
        expr(f"max({request_struct}) FILTER (WHERE refusal IS NULL)").alias("last"),
        expr(
            f"max({insert_struct}) FILTER (WHERE refusal IS NULL AND NOT existed)"
        ).alias("added"),
        expr("count_if(request = 'update')").alias("updates"),
        count("refusal").alias("refusals"),
        F.max("seq").alias("newest_seq"),
    )
    return project(
        store.join(changes, "rule_id", "full"),
        "rule_id",
        **{name: f"if(last IS NULL, {name}, last.{name})" for name in CONDITIONS},
        created_at="coalesce(added.received_at, created_at)",
        updated_at="coalesce(last.received_at, updated_at)",
        version="coalesce(1 - added.updates, version) + coalesce(updates, 0)",
        rejected="coalesce(rejected, 0) + coalesce(refusals, 0)",
        present="coalesce(last.request <> 'delete', present, false)",
        last_seq="greatest(last_seq, newest_seq)",
    )


def get_active_rules(store: DataFrame) -> DataFrame:
    """Return the rules that currently exist."""
    return store.where("present").drop("present", "last_seq")


def compute_final_rules(requests: DataFrame) -> DataFrame:
    """Apply ``requests`` to an empty store and return the IDs and conditions of the active rules."""
    empty = empty_table(requests.sparkSession, STORE_SCHEMA)
    return get_active_rules(
        apply_requests(empty, validate_requests(empty, requests))
    ).select("rule_id", *CONDITIONS)


def build_rule_history(requests: DataFrame) -> DataFrame:
    """Return each rule's version history (SCD Type 2), from ``valid_from`` inclusive to ``valid_to`` exclusive.

    Requests are applied in ``received_at``, then ``seq`` order. ``rule_seq`` identifies the request
    that created the version; ``valid_to`` is null for the current version.
    """
    scan = partial(
        preceding,
        keys=["rule_id"],
        slicing=Slicing.for_tasks(requests, "received_at"),
        then_by=["seq"],
    )
    scanned = scan(
        requests,
        said=(
            "max",
            f"if({_IS_KNOWN_REQUEST}, struct(received_at, seq, request), NULL)",
        ),
    )
    with_state = project(
        scanned, *requests.columns, existed="coalesce(said.request <> 'delete', false)"
    )
    intervals = scan(
        with_state.where(f"{_REJECTION_REASON} IS NULL"),
        descending=True,
        valid_to=("min", "received_at"),
    )
    versions = intervals.where("request <> 'delete'")
    return project(
        versions,
        "rule_id",
        *CONDITIONS,
        "valid_to",
        valid_from="received_at",
        rule_seq="seq",
    )
