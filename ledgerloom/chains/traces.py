"""Simulated execution traces of pending transactions: state diffs and call trees."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.chains.mempool import get_first_valid_responses
from ledgerloom.functions.numbers import hex_to_decimal, hex_to_long, whole_to_decimal
from ledgerloom.functions.sql import size_or_zero, or_empty, project, struct_of
from ledgerloom.operators.json_trees import flatten_trees
from ledgerloom.sources.documents import DocumentLayout, texts

_ACCOUNTS_SCHEMA = (
    f"map<string, struct<{texts('balance nonce code')}, storage map<string, string>>>"
)

STATE_TRACES = DocumentLayout(
    "pending_lookups",
    "state",
    schema=f"result struct<pre {_ACCOUNTS_SCHEMA}, post {_ACCOUNTS_SCHEMA}>",
    fields={"state_trace": "item"},
    required=(),
    batches=False,
)

# Spark has no recursive types, so only the top-level call is parsed and the full ``response`` is kept as raw JSON.
CALL_TRACES = DocumentLayout(
    "pending_lookups",
    "calls",
    schema=f"result struct<{texts('type gasUsed error')}, calls array<struct<type string>>>",
    fields={
        "call_trace": struct_of(
            call_type="item.type",
            gas_used=hex_to_long("item.gasUsed"),
            error="item.error",
            direct_calls=size_or_zero("item.calls"),
            response="text",
        )
    },
    required=(),
    batches=False,
    needs_text=True,
)


def attach_traces(pending: DataFrame, states: DataFrame, calls: DataFrame) -> DataFrame:
    """Left join the full ``state_trace`` and ``call_trace`` on chain and hash. Missing traces are null."""
    for records, trace_column in ((states, "state_trace"), (calls, "call_trace")):
        responses = project(
            get_first_valid_responses(records), "chain", trace_column, hash="tx_hash"
        )
        pending = pending.join(responses.hint("merge"), ["chain", "hash"], "left")
    return pending


def summarize_traces(traced: DataFrame, *keep: str) -> DataFrame:
    """Summarize the traces added by :func:`attach_traces`."""
    pre_addresses = or_empty("map_keys(state_trace.pre)")
    post_addresses = or_empty("map_keys(state_trace.post)")
    return project(
        traced,
        *keep,
        traced="state_trace IS NOT NULL OR call_trace IS NOT NULL",
        accounts=f"if(state_trace IS NULL, NULL, size(array_union({pre_addresses}, {post_addresses})))",
        call_type="call_trace.call_type",
        call_gas_used="call_trace.gas_used",
        call_error="call_trace.error",
        direct_calls="call_trace.direct_calls",
    )


def extract_state_changes(states: DataFrame) -> DataFrame:
    """Return one row for each balance, nonce, code and storage slot that a transaction would change.

    Nodes omit both unchanged and deleted values from ``post``. For an account still present in ``post``,
    a missing balance, nonce or code is unchanged, while a missing storage slot has been cleared.
    """

    def zip_maps(before: str, after: str, merge_expr: str = "struct(was, now)") -> str:
        return f"map_zip_with(coalesce({before}, map()), coalesce({after}, map()), (key, was, now) -> {merge_expr})"

    def build_change(field: str, decode: Callable[[str], str] = str) -> str:
        return struct_of(
            field=f"'{field}'",
            slot="''",
            before_value=decode(f"account.was.{field}"),
            after_value=decode(f"account.now.{field}"),
        )

    account = struct_of(
        "was",
        "now",
        remains="now IS NOT NULL OR map_contains_key(state_trace.post, key) IS TRUE",
    )
    by_address = zip_maps("state_trace.pre", "state_trace.post", account)
    accounts = get_first_valid_responses(states).selectExpr(
        "chain", "tx_hash", f"explode({by_address}) AS (address, account)"
    )

    fields = ", ".join(
        [
            build_change("balance", hex_to_decimal),
            build_change("nonce", whole_to_decimal),
            build_change("code"),
        ]
    )
    account_changes = f"filter(array({fields}), item -> item.after_value IS NOT NULL OR NOT account.remains)"
    slot = struct_of(
        field="'storage'",
        slot="slot.key",
        before_value="slot.value.was",
        after_value="slot.value.now",
    )
    storage_changes = f"transform(map_entries({zip_maps('account.was.storage', 'account.now.storage')}), slot -> {slot})"
    changes = accounts.selectExpr(
        "chain",
        "tx_hash",
        "address",
        f"inline(concat({account_changes}, {storage_changes}))",
    )
    return changes.where("before_value IS DISTINCT FROM after_value")


def flatten_calls(calls: DataFrame) -> DataFrame:
    """Flatten call trees into one row per call. ``path`` is the call's position in the tree, such as ``0.2.1``."""
    responses = get_first_valid_responses(calls).select(
        "chain", "tx_hash", "call_trace.response"
    )
    flattened = flatten_trees(
        responses,
        "response",
        root="result",
        children="calls",
        fields=texts("type from to value gas gasUsed error revertReason"),
        inherited="node.error IS NOT NULL",
    )
    return project(
        flattened,
        "chain",
        "tx_hash",
        "path",
        "depth",
        "children",
        call_type="node.type",
        from_address="node.from",
        to_address="node.to",
        value=hex_to_decimal("node.value"),
        gas=hex_to_long("node.gas"),
        gas_used=hex_to_long("node.gasUsed"),
        error="node.error",
        revert_reason="node.revertReason",
        rolled_back="inherited",
    )
