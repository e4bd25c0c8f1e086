"""Train exact Gini decision trees level by level, sharing each pass across all trees.

MLlib fits one tree per job, evaluates only sampled thresholds and merges sibling leaves of the same
class. Here one query per level serves all trees, so the fifty trees of a default experiment take
three passes over the feature table. Each pass collects one row per split node to the driver.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinegrove.operators.forest import Forest
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.split_search import (
    Nodes,
    select_best_splits,
    find_candidate_splits,
    build_value_cells,
)
from cinegrove.options import TreeOptions
from cinegrove.session import checkpoint, repartition_for_fanout
from cinegrove.sizing import bounded_tasks
from cinegrove.sources.tables import TREE_NODES_TYPE

logger = logging.getLogger(__name__)

# A node's global ID across trees is ``tree_id * _MAX_NODES_PER_TREE + node_no``.
_MAX_NODES_PER_TREE = 1 << 31


@dataclass
class _Node:
    node_no: int
    bad_rows: int
    good_rows: int
    feature: str | None = None
    threshold: float | None = None
    left_no: int | None = None
    right_no: int | None = None


class _Tree:
    """A tree under construction, with nodes numbered in breadth-first order."""

    def __init__(self, options: TreeOptions, rows: int, good: int) -> None:
        self.options = options
        self.nodes: list[_Node] = []
        self._depths: list[int] = []
        self._add(rows, good, depth=0)

    def open_nodes(self, depth: int) -> list[_Node]:
        """Return the nodes at ``depth`` that are impure and large enough to split."""
        return [
            node
            for node, node_depth in zip(self.nodes, self._depths, strict=True)
            if node_depth == depth < self.options.max_depth
            and min(node.bad_rows, node.good_rows) > 0
            and node.bad_rows + node.good_rows >= 2 * self.options.min_leaf
        ]

    def split(self, node_no: int, best_split: Row) -> None:
        """Set a node's split feature and threshold, and add its two children."""
        node = self.nodes[node_no]
        depth = self._depths[node_no] + 1
        node.feature, node.threshold = best_split.feature, best_split.threshold
        node.left_no = self._add(best_split.left_rows, best_split.left_good, depth)
        node.right_no = self._add(best_split.right_rows, best_split.right_good, depth)

    def _add(self, rows: int, good: int, depth: int) -> int:
        self.nodes.append(_Node(len(self.nodes), rows - good, good))
        self._depths.append(depth)
        return len(self.nodes) - 1


def prepare_examples(vectors: DataFrame) -> DataFrame:
    """Checkpoint rows of ``movie_id``, ``label``, ``features`` and ``tree_ids`` for reuse.

    Adds a copy of the features keyed by 64-bit hashes of their names, which aggregate more than
    twice as fast as strings. With a million names, the collision odds are below 1 in 30 million.
    """
    hashed_features = F.transform_keys("features", lambda name, _: F.xxhash64(name))
    return checkpoint(
        repartition_for_fanout(vectors).withColumn("coded_features", hashed_features)
    )


def grow_trees(examples: DataFrame, options: Mapping[int, TreeOptions]) -> Forest:
    """Train one tree per key of ``options``, on the examples whose ``tree_ids`` contain that key.

    Each node splits at the midpoint with the lowest Gini index over all features and values, even
    if the gain is zero. The result does not depend on row order or partitioning.
    """
    spark = examples.sparkSession
    tree_examples = examples.withColumn("tree_id", F.explode("tree_ids"))
    root_counts, feature_codes = _collect_root_counts_and_feature_codes(examples)
    trees = {
        key: _Tree(tree_options, *root_counts.get(key, (0, 0)))
        for key, tree_options in options.items()
    }

    depth = 0
    total_rows = sum(rows for rows, _ in root_counts.values())
    while frontier := _frontier(trees, depth):
        logger.info(
            "splitting %d nodes at depth %d of %d trees",
            len(frontier),
            depth,
            len(trees),
        )
        nodes = Nodes.of(spark, frontier)
        routed_df = _with_node(tree_examples, trees, depth)
        if sum(node["node_rows"] for node in frontier) < total_rows:
            routed_df = nodes.lookup.join(routed_df, "node", how="left_semi")
        for best_split in _find_best_split_per_node(routed_df, nodes, feature_codes):
            tree_id, node_no = divmod(best_split.node, _MAX_NODES_PER_TREE)
            trees[tree_id].split(node_no, best_split)
        depth += 1
    return _to_forest(spark, trees, depth)


def grow_tree(vectors: DataFrame, options: TreeOptions = TreeOptions()) -> DataFrame:
    """Train a single tree on all labelled vectors and return it as a table of trees."""
    examples = prepare_examples(
        vectors.withColumn("tree_ids", F.array(F.lit(0).cast("long")))
    )
    return grow_trees(examples, {0: options}).trees.table


def _collect_root_counts_and_feature_codes(
    examples: DataFrame,
) -> tuple[dict[int, tuple[int, int]], Lookup]:
    """Count each tree's total and positive examples and build the feature lookup, in one pass."""
    trees_sql = "transform(coalesce(tree_ids, array()), id -> (id AS tree_id, string(NULL) AS name))"
    names_sql = (
        "transform(map_keys(features), key -> (bigint(NULL) AS tree_id, key AS name))"
    )
    exploded_df = examples.selectExpr(
        "label", f"inline(concat({trees_sql}, coalesce({names_sql}, array())))"
    )
    counts = checkpoint(
        exploded_df.groupBy("tree_id", "name").agg(F.count("*"), F.sum("label"))
    )
    root_counts = counts.where("tree_id IS NOT NULL").collect()
    feature_codes = counts.where("name IS NOT NULL").select(
        "name", F.xxhash64("name").alias("feature")
    )
    return {
        tree_id: (rows, good) for tree_id, _, rows, good in root_counts
    }, Lookup.of_stored(feature_codes)


def _frontier(trees: Mapping[int, _Tree], depth: int) -> list[dict]:
    return [
        {
            "node": tree_id * _MAX_NODES_PER_TREE + node.node_no,
            "node_rows": node.bad_rows + node.good_rows,
            "node_good": node.good_rows,
            "min_leaf": tree.options.min_leaf,
        }
        for tree_id, tree in trees.items()
        for node in tree.open_nodes(depth)
    ]


def _with_node(
    tree_examples: DataFrame, trees: Mapping[int, _Tree], depth: int
) -> DataFrame:
    """Add ``node``, the global ID of the node each row is routed to in its tree."""
    root_id = F.col("tree_id") * _MAX_NODES_PER_TREE
    if depth == 0:
        return tree_examples.withColumn("node", root_id)
    routed_df = _to_forest(tree_examples.sparkSession, trees, depth).route(
        tree_examples
    )
    return routed_df.withColumn("node", root_id + F.col("leaf_no"))


def _find_best_split_per_node(
    routed_df: DataFrame, nodes: Nodes, feature_codes: Lookup
) -> list[Row]:
    entries = routed_df.select(
        "node", "label", F.explode("coded_features").alias("feature", "value")
    )
    splits = feature_codes.join(
        find_candidate_splits(build_value_cells(entries), nodes), "feature"
    )
    named_splits = splits.drop("feature").withColumnRenamed("name", "feature")
    with bounded_tasks(named_splits):
        return sorted(select_best_splits(named_splits, "node").collect())


def _to_forest(spark: SparkSession, trees: Mapping[int, _Tree], depth: int) -> Forest:
    records = [
        {"tree_id": tree_id, "nodes": [vars(node) for node in tree.nodes]}
        for tree_id, tree in trees.items()
    ]
    lookup = Lookup.of_records(
        spark, records, f"tree_id BIGINT, nodes {TREE_NODES_TYPE}"
    )
    return Forest(lookup, tuple(trees), depth)
