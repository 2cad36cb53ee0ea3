"""Check SQL JSON tree flattening against a recursive traversal, using synthetic documents that break naive bracket counting."""

import json
import random

from ledgerloom.operators.json_trees import flatten_trees
from tests.brute_force.wire import Json, loads

VALUES = [
    None,
    "x",
    '}],"kids":[{',
    "\\",
    7,
    True,
    {"kids": [{"id": 1}]},
    [{"a": []}, 2],
    '{"id":1}',
]


def generate_tree(rng, depth):
    node = {
        name: rng.choice(VALUES)
        for name in rng.sample(["name", "fault", "id", 'x"kids', "top"], 2)
    }
    if depth and rng.random() < 0.8:
        children = [
            (
                generate_tree(rng, depth - 1)
                if rng.random() < 0.8
                else rng.choice([None, 3, [{}]])
            )
            for _ in range(3)
        ]
        node["kids"] = rng.choice(
            [children, children, children[:1], [], None, {"kids": children}]
        )
    return dict(rng.sample(list(node.items()), len(node)))


def walk_tree(node, path="0", has_fault=False):
    has_fault = has_fault or node.text("fault") is not None
    yield path, path.count("."), len(node.items("kids")), has_fault, node.text("name")
    for index, child in enumerate(node.items("kids")):
        yield from walk_tree(child, f"{path}.{index}", has_fault)


def test_flatten_trees_returns_path_fields_and_inherited_flag_per_node(spark):
    rng = random.Random(1)
    bodies = [
        json.dumps(
            {"other": generate_tree(rng, 1), "top": generate_tree(rng, 5)},
            indent=n % 2 or None,
        )
        for n in range(300)
    ]
    bodies += [
        '{"top":{"kids":[{"kids":[{}]}],"\\u006Bids":[{"name":"last"}]}}',
        ' {"top":{"name":1},"top":{}} ',
    ]
    options = {"root": "top", "children": "kids", "fields": "name string, fault string"}
    documents_df = spark.createDataFrame(enumerate(bodies), "doc int, body string")
    flattened_df = flatten_trees(
        documents_df, "body", inherited="node.fault IS NOT NULL", **options
    )
    rows = flattened_df.select(
        "doc", "path", "depth", "children", "inherited", "node.name"
    ).collect()
    expected = [
        (doc_id, *row)
        for doc_id, body in enumerate(bodies)
        for row in walk_tree(Json(loads(body))["top"])
    ]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)
