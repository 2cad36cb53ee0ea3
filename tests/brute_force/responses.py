"""Reference implementation of the node RPC response audit."""

from tests.brute_force.wire import body_documents, grouped


def _classify_response(body):
    if not (body or "").strip(" "):
        return [("empty", 0)]
    outcomes = []
    for document in body_documents(body):
        if document.text("error") is not None:
            outcomes.append(("error", document.whole("error.code") or 0))
        else:
            outcomes.append(
                ("no_result" if document.value.get("result", "") is None else "ok", 0)
            )
    return outcomes or [("broken", 0)]


def rpc_response_audit(tables):
    seqs_by_key = grouped(
        ((source, row["chain"], *outcome), row["seq"])
        for source in ("evm_blocks", "evm_receipts", "btc_responses", "node_responses")
        for row in tables[source]
        for outcome in _classify_response(row["body"])
    )
    return [
        dict(zip(("source", "chain", "outcome", "error_code"), key, strict=True))
        | {"item_count": len(seqs), "first_seq": min(seqs), "last_seq": max(seqs)}
        for key, seqs in seqs_by_key.items()
    ]
