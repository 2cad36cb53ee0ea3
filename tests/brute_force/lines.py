"""Reference implementations of the CSV and JSON line feed jobs.

A layout lists fields as ``name:type`` in CSV column order; ``?`` marks an optional field.
"""

from tests.brute_force import evm
from tests.brute_force.wire import (
    INT,
    LONG,
    NOT_JSON,
    Json,
    digits,
    grouped,
    deduplicate_and_sort,
    loads,
    to_ms,
    whole,
)

ETL_BLOCK = """number:long hash parent_hash nonce? sha3_uncles logs_bloom transactions_root state_root receipts_root
    miner difficulty:big total_difficulty:big? size:long extra_data gas_limit:long gas_used:long timestamp:seconds
    transaction_count:long base_fee_per_gas:long?"""
ETL_TRANSACTION = """hash nonce:long block_hash? block_number:long transaction_index:int from_address to_address?
    value:big gas:long gas_price:big input block_timestamp:seconds max_fee_per_gas:big? max_priority_fee_per_gas:big?
    transaction_type:int? receipt_cumulative_gas_used:long receipt_gas_used:long receipt_contract_address?
    receipt_root? receipt_status:int? receipt_effective_gas_price:big?"""
ETL_TRANSFER = """token_address from_address to_address value:big transaction_hash log_index:int block_number:long
    block_timestamp:seconds"""
ETL_LOG = """log_index:int transaction_hash transaction_index:int block_hash block_number:long block_timestamp:seconds
    address data topics:list"""
LAKE_BLOCK = """i:long hash phash non? uncl bloom txrt strt rert miner dif:big dif0:big? sz:long data used:long gas:long
    ts:long txn:long fee:long?"""
LAKE_TRANSACTION = """ts:long i:int hash blk:long from to? gas:long p:big inp v:big non:big fee:big? tip:big? typ:int?
    used2:long used:long con? root? st:int? p0:big?"""
LAKE_TRANSFER = "ts:long blk:long con from to v:big hash i:int"
LAKE_LOG = "ts:long blk:long con data hash topics:list i:int tix:int"

ETL_FAT = " ".join(
    field.removeprefix("receipt_")
    for field in ETL_TRANSACTION.split()
    if "block_" not in field
)
ETL_FAT_LOG = "index:int address data topics:list"
LAKE_FAT = LAKE_TRANSACTION.replace("ts:long", "").replace("blk:long", "") + " sim?"
LAKE_FAT_LOG = "i:int contract data topics:list"

_NUMBER_PARSERS = {
    "int": lambda text: whole(text, INT),
    "long": lambda text: whole(text, LONG),
    "big": lambda text: digits(whole(text)),
    "seconds": lambda text: to_ms(whole(text)),
}
_OUTPUT_NAMES = {
    "timestamp": "ts",
    "block_timestamp": "ts",
    "from": "from_address",
    "to": "to_address",
}


class MalformedLineError(Exception):
    pass


def fields(layout):
    """Parse a layout into one (name, type, is_optional) tuple per field."""
    return [
        (*field.rstrip("?").partition(":")[::2], field.endswith("?"))
        for field in layout.split()
    ]


def _parse_record(layout, document):
    record = {}
    for name, field_type, is_optional in fields(layout):
        text = document.text(name)
        if field_type == "list":
            value = (
                document.texts(name) if isinstance(document[name].value, list) else None
            )
        else:
            value = _NUMBER_PARSERS[field_type](text) if field_type else text
        if value is None and not (is_optional and text is None):
            raise MalformedLineError(name)
        record[_OUTPUT_NAMES.get(name, name)] = value
    return record


def _split_quoted_csv(line):
    cells = [""]
    in_quotes = False
    characters = iter(line)
    for character in characters:
        if character == "\\":
            cells[-1] += next(characters, "")
        elif character == '"':
            in_quotes = not in_quotes
        elif character == "," and not in_quotes:
            cells.append("")
        else:
            cells[-1] += character
    if in_quotes:
        raise MalformedLineError("open quote")
    return cells


def _parse_csv_line(feed, layout, line):
    cells = _split_quoted_csv(line) if feed.startswith("log") else line.split(",")
    if feed == "transaction.etl" and len(cells) == 15:
        cells += ["0", "0", "", "", "", ""]
    if feed.startswith("tx") or len(cells) != len(fields(layout)):
        raise MalformedLineError("width")
    document = {}
    for cell, (name, field_type, is_optional) in zip(
        cells, fields(layout), strict=True
    ):
        if feed.startswith("transaction") and name in (
            "from",
            "to",
            "from_address",
            "to_address",
        ):
            cell = cell.lower()
        if feed.startswith(("transfer", "log")) and name in ("ts", "block_timestamp"):
            cell = cell.strip()
        if field_type == "list":
            document[name] = cell.split(",") if cell else []
        elif cell or not is_optional:
            document[name] = cell
    return document


def _import_feed(tables, feed, layout, header_prefix=(), nested=lambda document: {}):
    rows = []
    for row in tables["export_lines"]:
        line = row["line"]
        if row["feed"] != feed or not line or line.startswith(header_prefix):
            continue
        try:
            document = Json(
                loads(line)
                if line.lstrip(" ").startswith("{")
                else _parse_csv_line(feed, layout, line)
            )
            rows.append(row | _parse_record(layout, document) | nested(document))
        except MalformedLineError:
            continue
    return rows


def _make_nested_parser(block_layout, log_layout):
    def parse_nested_fields(document):
        if not isinstance(document["logs"].value, list):
            raise MalformedLineError("logs")
        logs = [_parse_record(log_layout, log) for log in document.items("logs")]
        return {"block": _parse_record(block_layout, document["block"]), "logs": logs}

    return parse_nested_fields


def etl_block_import(tables):
    return _import_feed(tables, "block.etl", ETL_BLOCK, "number")


def etl_transaction_import(tables):
    return _import_feed(tables, "transaction.etl", ETL_TRANSACTION, "hash")


def etl_transfer_import(tables):
    return _import_feed(tables, "transfer.etl", ETL_TRANSFER, "token_address")


def etl_log_import(tables):
    return _import_feed(tables, "log.etl", ETL_LOG, "log_index")


def export_feed_reconcile(tables):
    headers = {
        (row["chain"], row["number"]): row
        for row in deduplicate_and_sort(etl_block_import(tables))
    }
    feeds = [
        grouped(((row["chain"], row["block_number"]), row) for row in job(tables))
        for job in (etl_transaction_import, etl_log_import, etl_transfer_import)
    ]
    rows = []
    for key in set(headers).union(*feeds):
        block_hash, declared_count = (
            headers.get(key, {}).get(name) for name in ("hash", "transaction_count")
        )
        block_txs, *event_groups = (feed.get(key, []) for feed in feeds)
        logs, transfers = (
            {(row["transaction_hash"], row["log_index"]) for row in events}
            for events in event_groups
        )
        matched_hashes = {
            tx["hash"]
            for tx in block_txs
            if block_hash is None or tx["block_hash"] in (None, block_hash)
        }
        orphan_logs = [
            log for log in logs if log[0] not in {tx["hash"] for tx in block_txs}
        ]
        rows.append(
            {
                "chain": key[0],
                "block_number": key[1],
                "block_hash": block_hash,
                "declared": declared_count,
            }
            | {
                "transactions": len(matched_hashes),
                "logs": len(logs),
                "transfers": len(transfers),
            }
            | {
                "orphan_logs": len(orphan_logs),
                "orphan_transfers": len(transfers - logs),
            }
            | {
                "consistent": len(matched_hashes) == declared_count
                and not orphan_logs
                and transfers <= logs
            }
        )
    return rows


def etl_fat_tx_import(tables):
    rows = _import_feed(
        tables, "tx.etl", ETL_FAT, nested=_make_nested_parser(ETL_BLOCK, ETL_FAT_LOG)
    )
    for row in rows:
        row["receipts_root"] = row["root"]
        for log in row["logs"]:
            log["log_index"] = log.pop("index")
    return rows


def lake_block_reload(tables):
    return _import_feed(tables, "block.lake", LAKE_BLOCK, "number")


def lake_transaction_reload(tables):
    return _import_feed(tables, "transaction.lake", LAKE_TRANSACTION, "hash")


def lake_transfer_reload(tables):
    return _import_feed(tables, "transfer.lake", LAKE_TRANSFER, "token_address")


def lake_log_reload(tables):
    return _import_feed(tables, "log.lake", LAKE_LOG, "log_index")


def lake_fat_tx_reload(tables):
    return _import_feed(
        tables,
        "tx.lake",
        LAKE_FAT,
        nested=_make_nested_parser(LAKE_BLOCK, LAKE_FAT_LOG),
    )


def lake_transaction_export(tables):
    """Return the expected export rows, with ``line`` parsed rather than serialized."""
    columns = """ts transaction_index hash block_number from_address to_address gas gas_price input value nonce
        max_fee_per_gas max_priority_fee_per_gas transaction_type cumulative_gas_used gas_used contract_address
        receipts_root status effective_gas_price"""
    column_by_field = {
        name: column
        for (name, _, _), column in zip(
            fields(LAKE_TRANSACTION), columns.split(), strict=True
        )
    }
    return [
        {
            "chain": tx["chain"],
            "line": {
                name: tx[column]
                for name, column in column_by_field.items()
                if tx[column] is not None
            },
        }
        for tx in evm.settled(tables)
        if all(
            is_optional or tx[column_by_field[name]] is not None
            for name, _, is_optional in fields(LAKE_TRANSACTION)
        )
    ]


def raw_line_passthrough(tables):
    """Return the expected rows with ``payload`` parsed, since JSON whitespace and escaping may vary."""
    rows = []
    for row in tables["export_lines"]:
        line = row["line"]
        if not (line or "").strip(" \t\r\n"):
            rows.append(row | {"form": "empty", "payload": {}})
        elif loads(line) is NOT_JSON:
            rows.append(row | {"form": "text", "payload": line})
        else:
            rows.append(row | {"form": "json", "payload": loads(line)})
    return rows
