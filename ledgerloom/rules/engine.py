"""Evaluate user-defined rules on the rows of any entity. A failing rule never stops the others."""

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched
from types import MappingProxyType

import pyarrow as pa
from pyspark import errors
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_json, inline
from pyspark.sql.types import MapType, StringType, StructType

from ledgerloom.functions.json_text import NO_JSON_LIMITS
from ledgerloom.functions.sql import let, literal, project, struct_of
from ledgerloom.storage import checkpoint

# SQL rules are evaluated in groups, each of which is one query plan and one pass over the rows.
_RULES_PER_PLAN = 200

_RESULT_TYPE = "struct<data map<string, string>, error string>"
_EXPRESSION_ERROR_JSON = '{"error":"an expression raised an error"}'


@dataclass(frozen=True)
class SqlRule:
    """A Spark SQL rule, evaluated entirely in the JVM.

    Attributes:
        rule_id: The rule's name.
        fields: Output fields, as SQL expressions over the row. Should include ``tx_hash``.
        when: Predicate selecting the rows on which the rule fires.
        fails_when: Predicate marking rows as failed, in addition to those on which an expression raises an error.
        given: Named values that are computed once per row and available to the rule's other expressions.
        either: Aliases for columns whose names vary by entity. Each resolves to the first candidate in the input.
    """

    rule_id: str
    fields: Mapping[str, str]
    when: str = "true"
    fails_when: str = "false"
    given: Mapping[str, str] = field(default_factory=dict)
    either: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def can_fail(self) -> bool:
        return self.fails_when != "false"

    def choose(self, columns: Sequence[str], *, failure: str, result: str) -> str:
        """Build SQL over ``columns`` that returns ``failure`` if the rule fails, ``result`` if it fires, else null."""
        resolved_aliases = {
            name: min(candidates, key=lambda column: column not in columns)
            for name, candidates in self.either.items()
        }
        sql = f"CASE WHEN {self.fails_when} THEN {failure} WHEN {self.when} THEN {result} END"
        for name, value in reversed([*resolved_aliases.items(), *self.given.items()]):
            sql = let(name, value, sql)
        return sql

    def evaluate(self, df: DataFrame, *keep: str) -> DataFrame:
        """Return the typed output fields for each row on which the rule fires or fails, with a ``failed`` flag."""
        result_sql = self.choose(
            df.columns,
            failure="array(NULL)",
            result=f"array({struct_of(**self.fields)})",
        )
        return project(
            project(df, *keep, result=f"explode({result_sql})"),
            *keep,
            "result.*",
            failed="result IS NULL",
        )


@dataclass(frozen=True)
class ScriptRule:
    """A Python rule whose function takes a read-only row and returns a mapping, or None for no result.

    Declare input columns in ``reads`` so that the others are neither scanned nor sent to Python workers.
    """

    rule_id: str
    function: Callable[[Mapping[str, object]], Mapping[str, object] | None]
    reads: Sequence[str] | None = None


Rule = SqlRule | ScriptRule


def apply_rules(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """Apply every rule to every row, in one pass for SQL rules and one for script rules.

    Returns the ``keep`` columns with ``rule_id`` and either a ``data`` string map (nulls become '') or an
    ``error``. ``tx_hash`` is taken from the map and defaults to ''. Errors are isolated to the rule and row
    that caused them. A rule that does not compile against the input schema fails on every row.
    """
    result_dfs = [
        _apply_sql_rules(
            df, [rule for rule in rules if isinstance(rule, SqlRule)], keep
        )
    ]
    if script_rules := [rule for rule in rules if isinstance(rule, ScriptRule)]:
        result_dfs.append(_apply_scripts(df, script_rules, keep))
    return project(
        reduce(DataFrame.unionByName, result_dfs),
        "*",
        tx_hash="coalesce(data['tx_hash'], '')",
    )


def run_rules(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """Run :func:`apply_rules` on any number of rules in groups, checkpointing each group's results."""
    rule_groups = list(batched(rules, _RULES_PER_PLAN)) or [()]
    return reduce(
        DataFrame.unionByName,
        (checkpoint(apply_rules(df, group, keep)) for group in rule_groups),
    )


def _apply_sql_rules(
    df: DataFrame, rules: Sequence[SqlRule], keep: Sequence[str]
) -> DataFrame:
    if not rules:
        return project(
            df.where("false"), *keep, rule_id="''", data="map('', '')", error="''"
        )
    result_structs = ", ".join(
        struct_of(rule_id=literal(rule.rule_id), verdict=_rule_result_sql(rule, df))
        for rule in rules
    )
    json_results = df.selectExpr(
        *keep, f"inline(filter(array({result_structs}), own -> own.verdict <> ''))"
    )
    parsed = json_results.withColumn(
        "verdict", from_json("verdict", _RESULT_TYPE, NO_JSON_LIMITS)
    )
    return parsed.select(*keep, "rule_id", inline(array("verdict")))


def _rule_result_sql(rule: SqlRule, df: DataFrame) -> str:
    """Build SQL for a rule's per-row result as ``_RESULT_TYPE`` JSON, or '' if it neither fires nor fails."""
    entries = ", ".join(
        f"{literal(name)}, coalesce(string({sql}), '')"
        for name, sql in rule.fields.items()
    )
    result_sql = f"to_json({struct_of(data=f'map({entries})')})"
    rule_sql = rule.choose(
        df.columns,
        failure=literal(json.dumps({"error": rule.fails_when})),
        result=result_sql,
    )
    try:
        df.selectExpr(
            guarded_sql := _try_or_default_sql(
                f"coalesce({rule_sql}, '')", literal(_EXPRESSION_ERROR_JSON)
            )
        )
    except errors.AnalysisException as error:
        logging.getLogger(__name__).error(
            "rule %s does not compile: %s", rule.rule_id, error.getCondition()
        )
        return literal(
            json.dumps({"error": f"does not compile: {error.getCondition()}"})
        )
    return guarded_sql


def _try_or_default_sql(string_expr: str, fallback: str) -> str:
    """Build SQL that evaluates the non-null ``string_expr``, returning ``fallback`` on rows where it raises.

    SQL has no general ``try``, but ``try_to_binary`` returns null for any error in its argument. Branching on
    a variable prevents Spark from evaluating constant or common subexpressions outside that guard.
    """
    wrapped_sql = let("attempted", "true", f"if(attempted, {string_expr}, NULL)")
    return f"coalesce(string(try_to_binary({wrapped_sql}, 'utf-8')), {fallback})"


def _apply_scripts(
    df: DataFrame, rules: Sequence[ScriptRule], keep: Sequence[str]
) -> DataFrame:
    input_columns = [
        column
        for column in df.columns
        if any(rule.reads is None or column in rule.reads for rule in rules)
    ]
    schema = (
        StructType([df.schema[column] for column in keep])
        .add("rule_id", StringType())
        .add("data", MapType(StringType(), StringType()))
        .add("error", StringType())
    )
    pruned_df = df.select(*dict.fromkeys([*keep, *input_columns]))
    return pruned_df.mapInArrow(
        partial(_run_scripts, rules=rules, read=input_columns, keep=list(keep)), schema
    )


def _run_scripts(
    batches: Iterable[pa.RecordBatch],
    rules: Sequence[ScriptRule],
    read: list[str],
    keep: list[str],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            (index, rule.rule_id, *result)
            for index, row in enumerate(_iter_read_only_rows(batch, read))
            for rule in rules
            if (result := _run_script(rule, row))
        ]
        if results:
            indices, rule_ids, data, error_messages = zip(*results, strict=True)
            yield (
                batch.select(keep)
                .take(pa.array(indices))
                .append_column("rule_id", pa.array(rule_ids))
                .append_column(
                    "data", pa.array(data, pa.map_(pa.string(), pa.string()))
                )
                .append_column("error", pa.array(error_messages, pa.string()))
            )


def _iter_read_only_rows(
    batch: pa.RecordBatch, column_names: list[str]
) -> Iterator[Mapping[str, object]]:
    def to_list(column: pa.Array) -> list:
        # Converting via NumPy is several times faster, but lossless only for these types.
        is_numpy_safe = pa.types.is_string(column.type) or (
            pa.types.is_integer(column.type) and not column.null_count
        )
        return (
            column.to_numpy(zero_copy_only=False).tolist()
            if is_numpy_safe
            else column.to_pylist()
        )

    rows = (
        zip(*(to_list(batch[name]) for name in column_names), strict=True)
        if column_names
        else [()] * len(batch)
    )
    return (MappingProxyType(dict(zip(column_names, row, strict=True))) for row in rows)


def _run_script(
    rule: ScriptRule, row: Mapping[str, object]
) -> tuple[list | None, str | None] | None:
    try:
        result = rule.function(row)
        if result is None:
            return None
        # Encode here so that invalid Unicode fails only this row.
        fields = (
            (name, "" if value is None else value) for name, value in result.items()
        )
        return [
            (str(name).encode(), str(value).encode()) for name, value in fields
        ], None
    except BaseException as error:
        return None, _format_error(error)


def _format_error(error: BaseException) -> str:
    """Format a script's exception as valid UTF-8 text, falling back to its type name if formatting fails."""
    try:
        return f"{type(error).__name__}: {error}".encode(
            errors="backslashreplace"
        ).decode()
    except BaseException:
        return type(error).__name__
