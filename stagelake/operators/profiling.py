"""Profile the paths and value types of schemaless JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    regexp_count,
    split,
    to_json,
)

from stagelake.functions.json_values import Json
from stagelake.operators.documents import is_variant_column, parse_valid_documents
from stagelake.operators.execution import compute_once

_NODE_TYPE_SQL = f"coalesce({Json('node.value').kind_sql()}, 'null')"
_CHILD_NODES_SQL = """coalesce(
    transform(map_entries(try_variant_get(node.value, '$', 'map<string, variant>')),
              member -> struct(concat(node.path, '.', member.key) AS path, member.value AS value)),
    transform(try_variant_get(node.value, '$', 'array<variant>'),
              item -> struct(concat(node.path, '[]') AS path, item AS value)),
    array())"""
# Each step records the current level's nodes as "<type> <path>", then descends to their children.
_TRAVERSAL_SQL = f"""aggregate(
    sequence(0, brackets),
    struct(CAST(array() AS array<string>) AS found, array(struct('$' AS path, root AS value)) AS level),
    (walk, step) -> if(size(walk.level) = 0, walk, struct(
        concat(walk.found, transform(walk.level, node -> concat({_NODE_TYPE_SQL}, ' ', node.path))) AS found,
        flatten(transform(walk.level, node -> {_CHILD_NODES_SQL})) AS level)),
    walk -> walk.found)"""


def profile_paths(df: DataFrame, column: str) -> DataFrame:
    """Count values, and the documents that contain them, per JSON path and value type.

    Paths use ``$`` for the root, ``.key`` for object members and ``[]`` for array elements. One
    expression traverses each document breadth-first to any depth, bounded by its opening bracket count.
    """
    valid_df, document = parse_valid_documents(df, column)
    text = to_json(column) if is_variant_column(df, column) else col(column)
    roots = valid_df.select(
        document.variant().alias("root"),
        regexp_count(text, lit(r"[\[{]")).alias("brackets"),
    )
    paths = compute_once(roots, found=expr(_TRAVERSAL_SQL)).select(
        posexplode(array("found", array_distinct("found")))
    )
    counts = (
        paths.select((col("pos") == 1).alias("once"), explode("col").alias("seen"))
        .groupBy("seen")
        .agg(
            count_if(~col("once")).alias("num_values"),
            count_if("once").alias("num_records"),
        )
    )
    parts = split("seen", " ", 2)
    return counts.select(
        parts[1].alias("json_path"),
        parts[0].alias("value_kind"),
        "num_values",
        "num_records",
    )
