"""Match transactions against stored rules on sender, recipient and minimum amount.

Null and '' are wildcards. These rules are data, not code, so there may be millions of them.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.numbers import coins_to_units
from ledgerloom.functions.sql import project
from ledgerloom.operators.joins import low_cardinality_join
from ledgerloom.rules.store import CONDITIONS

_MAX_DIGITS = 38


def compile_conditions(rules: DataFrame) -> DataFrame:
    """Normalize user-entered conditions for comparison. Rules with a malformed amount are flagged ``faulty``."""
    min_value_sql = coins_to_units("min_coins")
    return project(
        rules,
        *(column for column in rules.columns if column not in CONDITIONS),
        "min_coins",
        sender="nullif(lower(from_address), '')",
        recipient="nullif(lower(to_address), '')",
        least_value=min_value_sql,
        faulty=f"coalesce(min_coins, '') <> '' AND {min_value_sql} IS NULL",
    )


def match_conditions(transactions: DataFrame, compiled_rules: DataFrame) -> DataFrame:
    """Join each transaction to the compiled rules it matches. Rules flagged ``faulty`` are excluded.

    A rule's join key is built from the addresses it specifies. A rule without addresses gets one key for
    each possible digit count of a value at or above its minimum amount. Each transaction probes at most
    four keys, so the join produces few non-matching candidates.
    """
    sender = "lower(from_address)"
    recipient = "lower(to_address)"
    digit_counts = f"sequence({_digit_count_sql('least_value')}, {_MAX_DIGITS})"
    rule_keys = f"""if(sender IS NULL AND recipient IS NULL,
        transform({digit_counts}, digits -> {_join_key_sql(digits="digits")}), array({_join_key_sql("sender", "recipient")}))"""
    tx_keys = [
        _join_key_sql(sender, recipient),
        _join_key_sql(sender),
        _join_key_sql(recipient=recipient),
        _join_key_sql(digits=_digit_count_sql("value")),
    ]
    keyed_rules = project(
        compiled_rules.where("NOT faulty"), "*", filed_under=f"explode({rule_keys})"
    )
    keyed_txs = project(
        transactions,
        "*",
        filed_under=f"explode(array_distinct(array({', '.join(tx_keys)})))",
    )
    return low_cardinality_join(
        keyed_txs, keyed_rules, ["filed_under"], spread_by="seq"
    ).where(
        f"""(sender IS NULL OR sender = {sender}) AND (recipient IS NULL OR recipient = {recipient})
        AND (least_value IS NULL OR value >= least_value)"""
    )


def _join_key_sql(
    sender: str = "NULL", recipient: str = "NULL", digits: str = "-1"
) -> str:
    return f"xxhash64(coalesce({sender}, ''), coalesce({recipient}, ''), {digits})"


def _digit_count_sql(amount: str) -> str:
    return f"if({amount} > 0, length(string({amount})), 0)"
