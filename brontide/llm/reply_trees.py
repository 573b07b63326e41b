"""Convert reply trees into training conversations using only DataFrame operations.

*Messages* have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Each
root-to-leaf path is one branch of the conversation.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    inline,
    lit,
    nanvl,
    nullif,
    sort_array,
    struct,
    try_divide,
)

from brontide.llm.chat_template import ChatTemplate
from brontide.llm.frames import Store, keep, with_struct_fields, working_tables
from brontide.operators.ordering import top_per_group

# Columns summed along a path: total score, scored message count and message count.
_SUMS = ("total", "scored", "turns")


def link_turns(turns: DataFrame) -> DataFrame:
    """Convert numbered ``turns`` into messages, each with the previous turn as its parent.

    No rows are dropped. Duplicate turn numbers are ordered by role and text, and null turn numbers
    sort last. Each conversation is eventually collected into one row, so it must fit in a task.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    row_number = F.row_number().over(turn_window)
    return turns.select("conv_id", "turn", "role", "text").select(
        "conv_id",
        row_number.alias("message_id"),
        nullif(row_number - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )


def format_reply_trees(
    messages: DataFrame, template: ChatTemplate, branches: int = 1
) -> DataFrame:
    """Select the top ``branches`` paths per conversation and render each as one text.

    Returns ``conv_id``, ``leaf_id``, a 1-based ``rank``, ``score``, ``formatted`` and
    ``loss_spans``. A path's score is the mean of its message scores, ignoring nulls and NaN.
    Unscored paths rank last; ties go to the longer path and then to the smaller leaf id.

    A null ``conv_id`` is a valid conversation key, and a null role or text is treated as empty. A
    message whose parent is null or missing is a root. Rows with the same ids are deduplicated,
    keeping the highest score. Messages with a null id or a cycle among their ancestors are dropped.
    """
    nodes = keep(_deduplicate_messages(messages))
    with working_tables() as store:
        jumps, leaves = _find_ancestors_and_leaves(nodes, store)
        rank_order = [desc_nulls_last("score"), desc("turns"), "leaf_id"]
        ranked = top_per_group(
            _score_paths(leaves, jumps), ["tree"], rank_order, branches, "rank"
        )
        path_nodes = keep(_expand_paths(store(ranked.drop("turns")), jumps))
    ordered_turns = sort_array(
        collect_list(struct("height", "role", "text")), asc=False
    )
    paths = (
        path_nodes.join(nodes.select("tree", "node", "role", "text"), ["tree", "node"])
        .groupBy(col("tree.conv_id").alias("conv_id"), "leaf_id", "rank", "score")
        .agg(ordered_turns.alias("turns"))
    )
    return with_struct_fields(paths, template.render(col("turns"))).drop("turns")


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    content = struct(
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
        col("parent_id").alias("parent"),
        col("role").cast("string").alias("role"),
        col("text").cast("string").alias("text"),
    )
    return (
        messages.filter(col("message_id").isNotNull())
        .groupBy("conv_id", "message_id")
        .agg(F.max(content).alias("content"))
        # Wrap the id in a struct to make the join key null-safe.
        .select(
            struct("conv_id").alias("tree"),
            col("message_id").alias("node"),
            "content.*",
        )
    )


def _find_ancestors_and_leaves(
    nodes: DataFrame, store: Store
) -> tuple[list[DataFrame], DataFrame]:
    """Build binary lifting jump tables and find the leaves reachable from a root.

    Table ``k`` maps each node to its ``ancestor`` ``2**k`` levels up. Each self-join doubles the
    distance, so a thread of 1,000 replies takes ten joins. A jump row carries the sums for the
    messages it adds to a path; a leaf row carries its own values and is its own ``ancestor``.
    """
    single_node_paths = nodes.select(
        "tree",
        "node",
        col("node").alias("ancestor"),
        coalesce("score", lit(0.0)).alias("total"),
        col("score").isNotNull().cast("bigint").alias("scored"),
        lit(1).cast("bigint").alias("turns"),
    )
    parents = nodes.select("tree", "node", col("parent").alias("ancestor"))
    jump = store(parents.join(single_node_paths.drop("node"), ["tree", "ancestor"]))
    internal_nodes = jump.select("tree", col("ancestor").alias("node"))

    # If the row count stops shrinking, every remaining node has a cycle among its ancestors.
    jumps, prev_count = [], None
    while (row_count := jump.count()) not in (0, prev_count):
        jumps.append(jump)
        jump = store(_extend_paths(jump, jump, "inner"))
        prev_count = row_count

    excluded_nodes = internal_nodes.union(jump.select("tree", "node")).distinct()
    return jumps, single_node_paths.join(excluded_nodes, ["tree", "node"], "left_anti")


def _extend_paths(
    stretches: DataFrame, jump: DataFrame, how: str = "left"
) -> DataFrame:
    """Extend each ``node``-to-``ancestor`` path by one jump and accumulate its sums."""
    hops = jump.select("tree", "node", struct("ancestor", *_SUMS)).toDF(
        "tree", "ancestor", "on"
    )
    sums = {name: col(name) + coalesce(col("on")[name], lit(0)) for name in _SUMS}
    return (
        stretches.join(hops, ["tree", "ancestor"], how)
        .withColumns(sums | {"ancestor": coalesce("on.ancestor", "ancestor")})
        .drop("on")
    )


def _score_paths(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Score each root-to-leaf path as a single row, without duplicating shared messages."""
    mean_score = nanvl(try_divide("total", "scored"), lit(None))
    # Round so that floating-point summation order does not affect tie-breaking.
    return reduce(_extend_paths, reversed(jumps), leaves).select(
        "tree",
        col("node").alias("leaf_id"),
        F.round(mean_score, 9).alias("score"),
        "turns",
    )


def _expand_paths(paths: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Expand each path into one row per ``node``, with its ``height`` above the leaf."""
    path_nodes = paths.withColumns(
        {"node": col("leaf_id"), "height": lit(0).cast("bigint")}
    )
    for level, jump in reversed(list(enumerate(jumps))):
        height = col("height") + 2**level
        ancestor = struct(col("ancestor").alias("node"), height.alias("height"))
        path_nodes = (
            path_nodes.join(
                jump.select("tree", "node", "ancestor"), ["tree", "node"], "left"
            )
            .select(*paths.columns, inline(array(struct("node", "height"), ancestor)))
            .filter(col("node").isNotNull())
        )
    return path_nodes
