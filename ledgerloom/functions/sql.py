"""Helpers for building Spark SQL expressions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def project(df: DataFrame, /, *keep: str, **named_exprs: str) -> DataFrame:
    """Select the ``keep`` columns, followed by one column for each named SQL expression."""
    return df.selectExpr(
        *keep, *(f"{expr} AS `{name}`" for name, expr in named_exprs.items())
    )


def passthrough(*names: str) -> dict[str, str]:
    """Return named expressions that select the given columns unchanged."""
    return {name: f"`{name}`" for name in names}


def pick_fields(fields: Mapping[str, str], *names: str) -> dict[str, str]:
    """Return a subset of the named expressions, in the given order."""
    return {name: fields[name] for name in names}


def struct_of(*columns: str, **named_exprs: str) -> str:
    """Build a struct from the given columns, followed by the named expressions."""
    fields = ", ".join(
        f"{literal(name)}, {expr}"
        for name, expr in (passthrough(*columns) | named_exprs).items()
    )
    return f"named_struct({fields})"


def let(var_name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``var_name`` within ``body``."""
    # Aggregating an empty array passes the initial value directly to the finish function, without copying it.
    return f"aggregate(array(), {value}, (start, _) -> start, {var_name} -> {body})"


def or_empty(array_expr: str) -> str:
    """Replace a null array with an empty array."""
    return f"coalesce({array_expr}, array())"


def size_or_zero(array_expr: str) -> str:
    """Return the size of an array, or 0 if it is null."""
    return f"coalesce(array_size({array_expr}), 0)"


def each(array_expr: str, var_name: str, body: str) -> str:
    """Map ``body`` over an array, binding each element to ``var_name``. A null array is treated as empty."""
    return or_empty(f"transform({array_expr}, {var_name} -> {body})")


def first_where(array_expr: str, var_name: str, condition: str) -> str:
    """Return the first array element, bound to ``var_name``, that satisfies ``condition``, or null if none does."""
    return f"get(filter({array_expr}, {var_name} -> {condition}), 0)"


def sum_of(array_expr: str, var_name: str, term: str) -> str:
    """Sum ``term`` over an array as bigint, treating nulls as 0 and returning null on overflow."""
    return f"aggregate({or_empty(array_expr)}, 0L, (total, {var_name}) -> try_add(total, coalesce({term}, 0)))"


def literal(text: str) -> str:
    """Escape and quote arbitrary ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
