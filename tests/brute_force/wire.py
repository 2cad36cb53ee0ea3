"""Simple, unoptimized raw JSON parsing helpers for the brute-force reference implementations."""

import json
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
INT = range(-(2**31), 2**31)
LONG = range(-(2**63), 2**63)
DECIMAL = range(-(10**38) + 1, 10**38)
NOT_JSON = object()


class Number(str):
    """An unquoted JSON number, preserved as its original text."""


def _reject_constant(constant):
    raise ValueError(constant)


def loads(raw):
    try:
        return json.loads(
            raw, parse_int=Number, parse_float=Number, parse_constant=_reject_constant
        )
    except (ValueError, TypeError):
        return NOT_JSON


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if isinstance(value, Number)
        else json.dumps(value, ensure_ascii=False)
    )


def within_bounds(number, bounds):
    return (
        number if number is not None and (bounds is None or number in bounds) else None
    )


def parse_quantity(text, bounds=None):
    return (
        within_bounds(int(text, 16), bounds)
        if text and re.fullmatch("0x[0-9a-fA-F]{1,64}", text)
        else None
    )


def whole(text, bounds=None):
    return (
        within_bounds(int(text), bounds)
        if text and re.fullmatch("-?[0-9]+", text)
        else None
    )


def digits(number):
    return None if number is None else str(number)


def to_ms(seconds):
    return None if seconds is None else within_bounds(seconds * 1000, LONG)


def ms(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def default(value, fallback):
    return fallback if value is None else value


class Json:
    """A null-safe wrapper for parsed JSON. Missing or wrongly typed fields are read as None."""

    def __init__(self, value):
        self.value = value

    def __bool__(self):
        return isinstance(self.value, dict)

    def __getitem__(self, path):
        value = self.value
        for key in path.split(".") if path else ():
            value = value.get(key) if isinstance(value, dict) else None
        return Json(value)

    def text(self, path=""):
        value = self[path].value
        if value is None:
            return None
        return str(value) if isinstance(value, str) else compact(value)

    def items(self, path):
        value = self[path].value
        return [Json(item) for item in value] if isinstance(value, list) else []

    def texts(self, path):
        return [item.text() for item in self.items(path)]

    def entries(self, path=""):
        return (
            {key: Json(item) for key, item in self[path].value.items()}
            if self[path]
            else {}
        )

    def hex(self, path, bounds=LONG):
        return parse_quantity(self.text(path), bounds)

    def hex_text(self, path):
        return digits(self.hex(path, None))

    def whole(self, path, bounds=LONG):
        return whole(self.text(path), bounds)

    def decimal(self, path):
        value = self[path].value
        return Decimal(value) if isinstance(value, Number) else None

    def flag(self, path):
        value = self[path].value
        return value if isinstance(value, bool) else None

    def time_ms(self, path):
        try:
            return ms(
                datetime.strptime(self.text(path) or "", "%Y-%m-%dT%H:%M:%SZ").replace(
                    tzinfo=UTC
                )
            )
        except ValueError:
            return None


def deduplicate_and_sort(rows):
    """Deduplicate and sort rows by seq, keeping the last occurrence of each."""
    return [row for _, row in sorted({row["seq"]: row for row in rows}.items())]


def body_documents(body, allow_batches=True):
    value = loads(body)
    values = value if allow_batches and isinstance(value, list) else [value]
    return [Json(item) for item in values if isinstance(item, dict)]


def documents(rows, kind=None, batches=True):
    """Return (row, document) pairs in arrival order."""
    filtered_rows = (
        row for row in deduplicate_and_sort(rows) if kind is None or row["kind"] == kind
    )
    return [
        (row, document)
        for row in filtered_rows
        for document in body_documents(row["body"], batches)
    ]


def firsts(keyed_values):
    """Return the first value for each key."""
    first_by_key = {}
    for key, value in keyed_values:
        first_by_key.setdefault(key, value)
    return first_by_key


def grouped(keyed_values):
    """Group values into lists by key."""
    values_by_key = {}
    for key, value in keyed_values:
        values_by_key.setdefault(key, []).append(value)
    return values_by_key


def list_entries(tables, kind):
    rows = (
        row
        for row in tables["user_lists"]
        if row["kind"] == kind and row["entry"] is not None
    )
    return {(row["chain"], row["entry"].strip(" ").lower()) for row in rows}


def parse_block_number(entry):
    if re.fullmatch("[0-9]+|0x[0-9a-f]+", entry):
        return within_bounds(int(entry, 16 if entry.startswith("0x") else 10), LONG)
    return None


def listed_blocks(tables):
    block_keys = {
        (chain, parse_block_number(entry))
        for chain, entry in list_entries(tables, "block")
    }
    return sorted(key for key in block_keys if key[1] is not None)
