"""Sequential reference implementations of reorg detection, lagged block release and canonical chain resolution."""

from collections import defaultdict

from tests.brute_force.wire import firsts, grouped, deduplicate_and_sort, ms


def judged(heads, depth):
    """Classify each head as new, repeat or reorg, yielding (head, outcome, displaced heads) in arrival order."""
    history_by_chain = defaultdict(list)
    for head in heads:
        history = history_by_chain[head["chain"]]
        numbers = [entry["block_number"] for entry in history]
        index = (
            numbers.index(head["block_number"])
            if head["block_number"] in numbers
            else len(history)
        )
        displaced = history[index:]
        if displaced and displaced[0]["block_hash"] == head["block_hash"]:
            yield head, "repeat", []
        else:
            history_by_chain[head["chain"]] = [*history[:index], head][-depth:]
            yield head, "reorg" if displaced else "new", displaced


def reorg_detect_stream(tables, depth=10):
    return [
        head
        | {
            "outcome": outcome,
            "displaced": len(displaced),
            "fresh": outcome != "repeat",
        }
        for head, outcome, displaced in judged(
            deduplicate_and_sort(tables["chain_heads"]), depth
        )
    ]


def reorg_displaced_blocks(tables, depth=2):
    return [
        {
            "chain": new["chain"],
            "lived_ms": ms(new["received_at"]) - ms(old["received_at"]),
        }
        | {
            "old_seq": old["seq"],
            "old_number": old["block_number"],
            "old_hash": old["block_hash"],
        }
        | {
            "reorg_seq": new["seq"],
            "new_number": new["block_number"],
            "new_hash": new["block_hash"],
        }
        for new, _, displaced in judged(
            deduplicate_and_sort(tables["chain_heads"]), depth
        )
        for old in displaced
    ]


def lagged_block_stream(tables, lag=2):
    rows = []
    for chain, heads in grouped(
        (head["chain"], head) for head in deduplicate_and_sort(tables["chain_heads"])
    ).items():
        latest_hashes, released = {}, {}
        for head in heads:
            latest_hashes[head["block_number"]] = head["block_hash"]
            for number in latest_hashes.keys() - released.keys():
                if number <= max(latest_hashes) - lag:
                    released[number] = {
                        "block_hash": latest_hashes[number],
                        "released_seq": head["seq"],
                    }
        rows += [
            {
                "chain": chain,
                "block_number": number,
                "replaced_later": latest_hashes[number] != row["block_hash"],
            }
            | row
            for number, row in released.items()
        ]
    return rows


def canonical_chain(tables):
    heads = [
        ((row["chain"], row["block_number"], row["block_hash"]), row)
        for row in deduplicate_and_sort(tables["chain_heads"])
    ]
    parents = {
        block: (block[0], block[1] - 1, row["parent_hash"])
        for block, row in firsts(heads).items()
    }
    last_seq = {block: row["seq"] for block, row in heads}

    def walk_to_root(block):
        while block in parents:
            yield block
            block = parents[block]

    rows = []
    for root, tree in grouped(
        (list(walk_to_root(block))[-1], block) for block in parents
    ).items():
        tip = max(tree, key=lambda block: (block[1], last_seq[block]))
        canonical_blocks = set(walk_to_root(tip))
        for block in tree:
            rows.append(
                dict(zip(("chain", "block_number", "block_hash"), block, strict=True))
                | {"root_number": root[1], "root_hash": root[2], "tip_hash": tip[2]}
                | {
                    "canonical": block in canonical_blocks,
                    "orphan_depth": len(set(walk_to_root(block)) - canonical_blocks),
                }
            )
    return rows
