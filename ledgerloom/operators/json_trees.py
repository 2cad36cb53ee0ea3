"""Flatten arbitrarily nested JSON trees in SQL, working around Spark's lack of recursive types.

1. Split the text after every bracket outside a string literal, and compute nesting levels with a running sum.
2. Assign each fragment to a node using the brackets that open and close nodes. Concatenating a node's fragments,
   with ``{"id":n}`` in place of each child, gives flat JSON that ``from_json`` can parse.
3. Resolve each node's path by pointer jumping, in a number of iterations logarithmic in the tree's size.

All windows and groups are scoped to one document, so they share one partitioning and need no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json

from ledgerloom.functions.json_text import NO_JSON_LIMITS
from ledgerloom.functions.sql import each, size_or_zero, let, project, struct_of

_NEXT_BRACKET_PATTERN = r'\G(?:[^"{}\[\]]++|"(?:[^"\\]++|\\.)*+")*+[{}\[\]]'


def flatten_trees(
    documents: DataFrame,
    text: str,
    *,
    root: str,
    children: str,
    fields: str,
    inherited: str,
) -> DataFrame:
    """Flatten the tree in each JSON document into one row per node.

    Args:
        documents: One row per document. All columns other than ``text`` must form the document key.
        text: The name of the column with the JSON text, which must be valid.
        root: The document field that holds the root node.
        children: The node field that lists its children. A non-object entry becomes a node without fields.
        fields: The other fields to parse, as DDL.
        inherited: A SQL predicate on ``node``.

    Returns:
        The key, the ``node`` as a struct, its ``path`` such as ``0.2.1``, its ``depth``, its number of ``children``
        and, as ``inherited``, whether the predicate holds for the node or any of its ancestors.
    """
    keys = [column for column in documents.columns if column != text]
    node_texts = _extract_node_texts(
        _pieces(documents, keys, text, root, children), keys
    )
    schema = f"{fields}, `{children}` array<string>, `{root}` string"
    parsed = node_texts.select(
        *keys, "id", from_json("text", schema, NO_JSON_LIMITS).alias("node")
    )

    # The document itself has id 0. Non-object entries get synthetic ids greater than any object id.
    entries = f"if(id = 0, array(node.`{root}`), node.`{children}`)"
    child_id = r"""coalesce(try_cast(regexp_extract(entry, r'^\{"id":(\d+)\}', 1) AS bigint), (id + 1L << 31) + place)"""
    edge = struct_of(id=child_id, node="NULL", parent="id", step="string(place)")
    vertex = struct_of(id="bigint(id)", node="node", parent="NULL", step="NULL")
    graph_rows = parsed.selectExpr(
        *keys,
        f"inline(concat(array({vertex}), {each(entries, '(entry, place)', edge)}))",
    )
    nodes = graph_rows.groupBy(*keys, "id").agg(
        *(F.max(name).alias(name) for name in ("node", "parent", "step"))
    )

    initial_path = struct_of(
        up="parent", path="step", inherited=f"coalesce({inherited}, false)"
    )
    sorted_nodes = expr(
        f"sort_array(collect_list({struct_of('id', 'node', way=initial_path)}))"
    ).alias("nodes")
    trees = nodes.groupBy(*keys).agg(sorted_nodes)
    nodes_with_paths = f"zip_with(nodes.node, {_root_paths_sql('nodes.way')}, (node, way) -> struct(node, way))"
    return project(
        trees.selectExpr(*keys, f"inline({nodes_with_paths})").where(
            "way.path IS NOT NULL"
        ),
        *keys,
        "node",
        path="way.path",
        depth="length(way.path) - length(replace(way.path, '.'))",
        children=size_or_zero(f"node.`{children}`"),
        inherited="way.inherited",
    )


def _pieces(
    documents: DataFrame, keys: Sequence[str], text: str, root: str, children: str
) -> DataFrame:
    """Split the text into one ``piece`` per bracket. ``move`` is 1 if it opens a node, -1 if it closes one, else 0."""
    split_sql = f"posexplode(regexp_extract_all({text}, r'{_NEXT_BRACKET_PATTERN}', 0)) AS (at, piece)"
    tokens = project(
        documents.selectExpr(*keys, split_sql),
        "*",
        opens="endswith(piece, '{') OR endswith(piece, '[')",
    )
    with_level = project(
        tokens,
        "*",
        level=f"sum(if(opens, 1, -1)) {_cumulative_window_sql(keys)} + int(NOT opens)",
    )
    in_tree = f"""CASE WHEN level = 1 THEN true WHEN level = 2 THEN {_opens_field(root, "{")}
        WHEN level % 2 = 1 THEN {_opens_field(children, "[")} ELSE endswith(piece, '{{') END"""
    close_position = (
        f"lead(at) OVER (PARTITION BY {', '.join(keys)}, level ORDER BY at)"
    )
    # Brackets that are not part of the tree structure enclose a field value, which is left intact.
    with_value_end = project(
        with_level,
        "*",
        value_until=f"if(opens AND NOT {in_tree}, {close_position}, -1)",
    )
    depth_delta = f"if(level % 2 = 1 OR at <= max(value_until) {_cumulative_window_sql(keys)}, 0, if(opens, 1, -1))"
    return project(with_value_end, *keys, "at", "piece", move=depth_delta)


def _extract_node_texts(tokens: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each node's JSON ``text``, with its children replaced by references, and its preorder ``id``."""
    with_depth = project(
        tokens,
        "*",
        opened=f"int(count_if(move = 1) {_cumulative_window_sql(keys)})",
        height=f"sum(move) {_cumulative_window_sql(keys)} - move",
        is_first=f"lag(move) OVER (PARTITION BY {', '.join(keys)} ORDER BY at) = 1",
    )
    with_node_id = project(
        with_depth,
        *keys,
        "at",
        id=f"max(if(is_first, opened - int(move = 1), 0)) {_cumulative_window_sql([*keys, 'height'])}",
        text="""concat(if(is_first, '{', ''), piece, if(move = 1, concat('"id":', opened, '}'), ''))""",
    )
    node_text = expr("array_join(sort_array(collect_list(struct(at, text))).text, '')")
    return with_node_id.groupBy(*keys, "id").agg(node_text.alias("text"))


def _root_paths_sql(paths: str) -> str:
    """Build SQL that resolves full paths by pointer jumping, doubling each partial path's length per iteration."""
    merged_path = struct_of(
        up="above.up",
        path="concat(above.path, '.', way.path)",
        inherited="above.inherited OR way.inherited",
    )
    jump_sql = f"transform(ways, way -> if(way.up > 0, {let('above', 'ways[way.up]', merged_path)}, way))"
    return f"aggregate(sequence(0, int(log2(size({paths})))), {paths}, (ways, _) -> {jump_sql})"


def _cumulative_window_sql(partition_by: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY at ROWS UNBOUNDED PRECEDING)"


def _opens_field(name: str, bracket: str) -> str:
    """Build a predicate for a ``piece`` ending in the field ``name`` (Unicode escapes allowed) and ``bracket``."""
    name_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
    return rf"""piece RLIKE r'(?:^|,)\s*+"{name_pattern}"\s*+:\s*+\{bracket}\z'"""
