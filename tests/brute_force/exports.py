"""Reference implementations of the hourly partition and keyed message exports."""

from datetime import UTC, datetime

from tests.brute_force.wire import grouped, deduplicate_and_sort, ms


def hourly_folder_export(tables):
    timestamped_rows = (
        (row, row["block_time"].astimezone(UTC)) for row in tables["tx_feed"]
    )
    return [
        {
            "chain": chain,
            "block_date": day,
            "block_hour": hour,
            "row_count": len(rows),
            "log_count": sum(len(row["logs"]) for row in rows),
            "first_block": min(row["block_number"] for row in rows),
            "last_block": max(row["block_number"] for row in rows),
        }
        for (chain, day, hour), rows in grouped(
            ((row["chain"], ts.date(), ts.hour), row) for row, ts in timestamped_rows
        ).items()
    ]


def _to_wire_value(value):
    if isinstance(value, dict):
        return {
            name: _to_wire_value(field)
            for name, field in value.items()
            if field is not None
        }
    if isinstance(value, list):
        return [_to_wire_value(entry) for entry in value]
    return ms(value) if isinstance(value, datetime) else value


def keyed_message_export(tables):
    """Return the expected messages, with ``message_value`` parsed rather than serialized."""
    return [
        {
            "topic": f"{row['chain']}.{entity}",
            "seq": row["seq"],
            "ts": ms(row["block_time"]),
        }
        | {"message_key": str(row[key_column]), "message_value": _to_wire_value(row)}
        for table, entity, key_column in (
            ("tx_feed", "tx", "hash"),
            ("chain_heads", "block", "block_number"),
        )
        for row in deduplicate_and_sort(tables[table])
    ]
