"""Reference implementation of per-chain session statistics, processing the feed row by row."""

from itertools import accumulate

from tests.brute_force.wire import deduplicate_and_sort, ms


def chain_silence_stream(tables, idle_ms=60_000):
    feed = deduplicate_and_sort(tables["tx_feed"])
    sessions = []
    session_by_chain = {}
    watermarks = list(accumulate((ms(row["received_at"]) for row in feed), max))
    for row, watermark_ms in zip(feed, watermarks, strict=True):
        session = session_by_chain.get(
            row["chain"],
            {"due_ms": watermark_ms, "total_blocks": 0, "total_tx": 0, "highest": 0},
        )
        if watermark_ms >= session["due_ms"]:
            session = session_by_chain[row["chain"]] = session | {
                "first_seq": row["seq"],
                "count_blocks": 0,
                "count_tx": 0,
            }
            sessions.append(session)
        for metric, increment in (
            ("blocks", row["block_number"] > session["highest"]),
            ("tx", row["hash"] != ""),
        ):
            session[f"count_{metric}"] += increment
            session[f"total_{metric}"] += increment
        max_block = max(session["highest"], row["block_number"])
        session.update(
            chain=row["chain"],
            last_seq=row["seq"],
            due_ms=watermark_ms + idle_ms,
            highest=max_block,
        )
    return [
        session | {"published": session["due_ms"] <= watermarks[-1]}
        for session in sessions
    ]
