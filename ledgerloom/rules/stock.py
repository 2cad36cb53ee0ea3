"""Built-in rules. The EVM rules apply to both the transaction feed and ingested transactions."""

import re
from collections.abc import Mapping

from ledgerloom.chains.evm import TRANSFER_TOPIC
from ledgerloom.functions.numbers import (
    COINS_PATTERN,
    coins_to_units,
    hex_to_decimal,
    units_to_coins,
)
from ledgerloom.functions.sql import literal
from ledgerloom.operators.transaction_feed import IS_TRANSACTION
from ledgerloom.rules.engine import ScriptRule, SqlRule


def transfer_line() -> SqlRule:
    """Build a rule that summarizes each transaction in one line. A missing status defaults to success."""
    return SqlRule(
        "transfer_line",
        either={"outcome": ("receipt_status", "status")},
        when=IS_TRANSACTION,
        fields={
            "tx_hash": "hash",
            "output": _format_line_sql(
                "hash", "coalesce(outcome, 1)", "from_address", "to_address", "value"
            ),
        },
    )


def large_transfer(
    min_coins: str = "10.0", sender: str = "", recipient: str = ""
) -> SqlRule:
    """Build a rule that flags transfers of at least ``min_coins``. An empty address matches any address."""
    if not re.fullmatch(COINS_PATTERN, min_coins):
        raise ValueError(f"{min_coins!r} is no amount of coins")
    # A numeric string that overflows decimal(38,0) exceeds any threshold.
    min_filter = f"coalesce(try_cast(value AS decimal(38,0)) >= {coins_to_units(literal(min_coins))}, value IS NOT NULL)"
    addresses = {"from_address": sender, "to_address": recipient}
    address_filters = [
        f"lower({column}) = lower({literal(address)})"
        for column, address in addresses.items()
        if address
    ]
    addresses_sql = (
        "', to=', coalesce(to_address, ''), ', from=', coalesce(from_address, '')"
    )
    output = f"concat('value = ', {units_to_coins('value')}, {addresses_sql})"
    return SqlRule(
        "large_transfer",
        when=" AND ".join([IS_TRANSACTION, min_filter, *address_filters]),
        fields={"tx_hash": "hash", "value": "value", "output": output},
    )


def token_transfers(*, as_list: bool = False) -> SqlRule:
    """Build a rule that lists token transfers in a transaction's logs. It fails on a missing sender or recipient.

    Transfers are joined into one ``output`` line, or returned in the ``transfers`` array if ``as_list`` is set.
    """
    amount = f"coalesce({hex_to_decimal('log.data')}, 'NaN')"
    transfers = f"transform(found, log -> concat(log.topics[1], ' -> ', log.topics[2], ': ', {amount}))"
    return SqlRule(
        "token_transfers",
        given={
            "found": f"filter(logs, log -> {IS_TRANSACTION} AND get(log.topics, 0) = '{TRANSFER_TOPIC}')"
        },
        when="size(found) > 0",
        fails_when="exists(found, log -> get(log.topics, 1) IS NULL OR get(log.topics, 2) IS NULL)",
        fields={
            "tx_hash": "hash",
            "transfer_count": "size(found)",
            **(
                {"transfers": transfers}
                if as_list
                else {"output": f"array_join({transfers}, ', ')"}
            ),
        },
    )


FAILED = SqlRule(
    "failed", {"tx_hash": "hash", "to": "to_address"}, when="receipt_status = 0"
)
DEPLOYMENT = SqlRule(
    "deployment",
    {"tx_hash": "hash", "monitored_contract": "receipt_contract_address"},
    when=f"to_address IS NULL AND {IS_TRANSACTION}",
)
EMPTY_BLOCK = SqlRule("empty_block", {"block_hash": "block_hash"}, when="tx_count = 0")

_ICP_FIELDS = {
    "tx_hash": "transaction_hash",
    "transfer_type": "transfer_type",
    "amount": "amount",
}
_ICP_INCOMPLETE = " OR ".join(f"{column} IS NULL" for column in _ICP_FIELDS.values())


def icp_line() -> SqlRule:
    """Build a rule that summarizes each ICP ledger transaction in one line."""
    output = _format_line_sql(
        "transaction_hash", "transfer_type", "from_account", "to_account", "amount"
    )
    return SqlRule(
        "icp_line", _ICP_FIELDS | {"output": output}, fails_when=_ICP_INCOMPLETE
    )


def icp_amount(threshold: int = 10_000) -> SqlRule:
    """Build a rule that flags ICP ledger transactions whose amount exceeds ``threshold``."""
    return SqlRule(
        "icp_amount",
        _ICP_FIELDS,
        when=f"amount > {threshold:d}",
        fails_when=_ICP_INCOMPLETE,
    )


def _format_line_sql(
    tx_hash: str, label: str, sender: str, recipient: str, amount: str
) -> str:
    addresses_sql = f"coalesce({sender}, ''), ' -> ', coalesce({recipient}, '')"
    return f"concat({tx_hash}, ': ', string({label}), ': (', {addresses_sql}, ' (', coalesce(string({amount}), ''), '))')"


def _detect_gas_pressure(row: Mapping) -> dict | None:
    percent = row["receipt_gas_used"] * 100 // row["gas"]
    if percent >= 95 and row["input"] != "0x":
        return {"tx_hash": row["hash"], "percent": percent, "to": row["to_address"]}
    return None


def _detect_deployment(row: Mapping) -> dict | None:
    if row["to_address"] is None and row["hash"] != "":
        return {"contract": row["receipt_contract_address"]}
    return None


# Templates for user-defined scripts: detect calls that nearly ran out of gas, and contract deployments.
EXAMPLE_SCRIPTS = (
    ScriptRule(
        "gas_pressure",
        _detect_gas_pressure,
        reads=("hash", "to_address", "gas", "receipt_gas_used", "input"),
    ),
    ScriptRule(
        "deployment",
        _detect_deployment,
        reads=("hash", "to_address", "receipt_contract_address"),
    ),
)
