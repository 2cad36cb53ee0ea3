"""Compact data lake layouts for EVM tables, with short field names and timestamps in milliseconds."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import project, struct_of
from ledgerloom.sources.lines import LineLayout
from ledgerloom.sources.shapes import (
    AMOUNT,
    INT,
    LONG,
    TEXT,
    TEXT_LIST,
    Field,
    Shape,
    is_malformed,
    optional,
)

# Stored field name -> (table column, shape), in CSV column order.
_BLOCK = {
    "i": ("number", LONG),
    "hash": ("hash", TEXT),
    "phash": ("parent_hash", TEXT),
    "non": ("nonce", optional(TEXT)),
    "uncl": ("sha3_uncles", TEXT),
    "bloom": ("logs_bloom", TEXT),
    "txrt": ("transactions_root", TEXT),
    "strt": ("state_root", TEXT),
    "rert": ("receipts_root", TEXT),
    "miner": ("miner", TEXT),
    "dif": ("difficulty", AMOUNT),
    "dif0": ("total_difficulty", optional(AMOUNT)),
    "sz": ("size", LONG),
    "data": ("extra_data", TEXT),
    "used": ("gas_used", LONG),
    "gas": ("gas_limit", LONG),
    "ts": ("ts", LONG),
    "txn": ("transaction_count", LONG),
    "fee": ("base_fee_per_gas", optional(LONG)),
}
_TRANSACTION = {
    "ts": ("ts", LONG),
    "i": ("transaction_index", INT),
    "hash": ("hash", TEXT),
    "blk": ("block_number", LONG),
    "from": ("from_address", TEXT),
    "to": ("to_address", optional(TEXT)),
    "gas": ("gas", LONG),
    "p": ("gas_price", AMOUNT),
    "inp": ("input", TEXT),
    "v": ("value", AMOUNT),
    "non": ("nonce", AMOUNT),
    "fee": ("max_fee_per_gas", optional(AMOUNT)),
    "tip": ("max_priority_fee_per_gas", optional(AMOUNT)),
    "typ": ("transaction_type", optional(INT)),
    "used2": ("cumulative_gas_used", LONG),
    "used": ("gas_used", LONG),
    "con": ("contract_address", optional(TEXT)),
    "root": ("receipts_root", optional(TEXT)),
    "st": ("status", optional(INT)),
    "p0": ("effective_gas_price", optional(AMOUNT)),
}
_TRANSFER = {
    "ts": ("ts", LONG),
    "blk": ("block_number", LONG),
    "con": ("token_address", TEXT),
    "from": ("from_address", TEXT),
    "to": ("to_address", TEXT),
    "v": ("value", AMOUNT),
    "hash": ("hash", TEXT),
    "i": ("log_index", INT),
}
_LOG = {
    "ts": ("ts", LONG),
    "blk": ("block_number", LONG),
    "con": ("address", TEXT),
    "data": ("data", TEXT),
    "hash": ("hash", TEXT),
    "topics": ("topics", TEXT_LIST),
    "i": ("log_index", INT),
    "tix": ("transaction_index", INT),
}
_NESTED_LOG = {
    "i": _LOG["i"],
    "contract": _LOG["con"],
    "data": _LOG["data"],
    "topics": _LOG["topics"],
}
_FAT_TRANSACTION = {
    name: field for name, field in _TRANSACTION.items() if name not in ("ts", "blk")
} | {
    "block": ("block", _BLOCK),
    "logs": ("logs", [_NESTED_LOG]),
    "sim": ("simulation", optional(TEXT)),
}


def _to_shape(spec: Field | dict | list) -> Shape:
    if isinstance(spec, dict):
        return {name: _to_shape(field_spec) for name, (_, field_spec) in spec.items()}
    return [_to_shape(spec[0])] if isinstance(spec, list) else spec


BLOCKS = LineLayout("block.lake", _to_shape(_BLOCK), header="number")
TRANSACTIONS = LineLayout(
    "transaction.lake", _to_shape(_TRANSACTION), header="hash", lowered=("from", "to")
)
TRANSFERS = LineLayout(
    "transfer.lake", _to_shape(_TRANSFER), header="token_address", trimmed=("ts",)
)
LOGS = LineLayout(
    "log.lake", _to_shape(_LOG), header="log_index", quoted=True, trimmed=("ts",)
)
FAT_TRANSACTIONS = LineLayout("tx.lake", _to_shape(_FAT_TRANSACTION))

_STORED_FIELDS = {
    BLOCKS: _BLOCK,
    TRANSACTIONS: _TRANSACTION,
    TRANSFERS: _TRANSFER,
    LOGS: _LOG,
    FAT_TRANSACTIONS: _FAT_TRANSACTION,
}


def layout_for(entity: str) -> LineLayout:
    """Return the lake layout for an EVM entity, such as ``block`` or ``tx``."""
    for layout in _STORED_FIELDS:
        if layout.name == f"{entity}.lake":
            return layout
    raise ValueError(f"the lake has no layout for {entity!r}")


def reloaded(records: DataFrame) -> DataFrame:
    """Return lake records with their short field names, renaming only the SQL keywords ``from`` and ``to``."""
    return records.drop("received_at").withColumnsRenamed(
        {"from": "from_address", "to": "to_address"}
    )


def to_lines(
    table: DataFrame, layout: LineLayout, *keep: str, csv: bool = False
) -> DataFrame:
    """Serialize an EVM table to JSON or CSV in a lake layout, returning (chain, line, reason).

    Extra columns in ``keep`` are placed after ``chain``.
    ``reason`` is set for rows that would not round-trip: ``bad_field:<name>`` if a required value is missing,
    or ``no_csv_form:<name>`` if a value contains a separator. These rows are always serialized as JSON.
    """
    if csv and not layout.header:
        raise ValueError(f"{layout.name} is nested and has no CSV form")
    stored_fields = _STORED_FIELDS[layout]
    records_df = project(
        table, "chain", *keep, record=_short_name_struct(stored_fields, "")
    )
    field_refs = {name: f"record.`{name}`" for name in stored_fields}
    error_checks = {
        f"bad_field:{name}": is_malformed(layout.shape[name], ref, ref)
        for name, ref in field_refs.items()
    }
    line = "to_json(record)"
    if csv:
        csv_fields = {
            name: _format_csv_field(ref, layout.shape[name], layout.quoted)
            for name, ref in field_refs.items()
        }
        separators = r"[\r\n]" if layout.quoted else r"[,\r\n]"
        error_checks |= {
            f"no_csv_form:{name}": f"{expr} RLIKE r'{separators}'"
            for name, expr in csv_fields.items()
        }
        for name in (name for name in stored_fields if layout.shape[name] == TEXT_LIST):
            error_checks[
                f"no_csv_form:{name}"
            ] += f" OR exists({field_refs[name]}, item -> coalesce(item, '') RLIKE '^$|,')"
        line = f"if(reason IS NULL, array_join(array({', '.join(csv_fields.values())}), ',', ''), {line})"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in error_checks.items()
    )
    return project(
        project(records_df, "*", reason=f"CASE {when_clauses} END"),
        "chain",
        *keep,
        line=line,
        reason="reason",
    )


def _short_name_struct(stored_fields: dict, prefix: str) -> str:
    fields = {}
    for name, (column, field_spec) in stored_fields.items():
        fields[name] = f"{prefix}{column}"
        if isinstance(field_spec, dict):
            fields[name] = _short_name_struct(field_spec, f"{column}.")
        elif isinstance(field_spec, list):
            fields[name] = (
                f"transform({column}, entry -> {_short_name_struct(field_spec[0], 'entry.')})"
            )
    return struct_of(**fields)


def _format_csv_field(column: str, field: Field, quoted: bool) -> str:
    text = f"array_join({column}, ',')" if field == TEXT_LIST else f"string({column})"
    if not quoted:
        return text
    quoted_text = rf"""concat('"', regexp_replace({text}, r'["\\]', r'\\$0'), '"')"""
    return rf"""if({text} RLIKE r'[,"\\]', {quoted_text}, {text})"""
