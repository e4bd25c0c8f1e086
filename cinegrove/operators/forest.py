"""Inference and inspection for fitted decision trees.

A trees DataFrame has one row per tree, with a ``tree_id``, its ``nodes`` and any other columns.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinegrove.functions.evaluation import expand_struct_once
from cinegrove.functions.trees import (
    good_share,
    impurity_decreases,
    node_class,
    node_gini,
    node_paths,
    node_rows,
)
from cinegrove.operators.lookup import Lookup
from cinegrove.session import checkpoint, repartition_for_fanout

MIN_IMPURITY_DECREASE = 1e-9

_NEXT_NODE_SQL = """CASE
    WHEN nodes[node_no].feature IS NULL THEN node_no
    WHEN coalesce(features[nodes[node_no].feature], 0) <= nodes[node_no].threshold + {slack}
        THEN nodes[node_no].left_no
    ELSE nodes[node_no].right_no
END"""


@dataclass(frozen=True)
class Forest:
    """Trees prepared for inference. ``depth`` is the maximum root-to-leaf depth of any tree."""

    trees: Lookup
    tree_ids: tuple[int, ...]
    depth: int

    @classmethod
    def of(cls, trees: DataFrame) -> "Forest":
        """Create a forest from a DataFrame of stored trees."""
        lookup = Lookup.of(trees)
        longest_path = F.array_max(
            F.transform(node_paths(F.col("nodes")), lambda path: F.length(path))
        )
        tree_ids, max_length = lookup.table.agg(
            F.collect_list("tree_id"), F.max(longest_path)
        ).first()
        return cls(lookup, tuple(tree_ids), (max_length or 1) - 1)

    def cut_at(self, depth: int) -> "Forest":
        """Truncate the trees at ``depth``, equivalent to training with that maximum depth."""
        return replace(self, depth=min(self.depth, depth))

    def route(self, df: DataFrame, tolerance: float = 0.0) -> DataFrame:
        """Route each row's ``features`` to a leaf of the tree identified by its ``tree_id``.

        Adds the tree's other columns and ``leaf_no``, ``good_share`` and ``predicted``. Values up
        to a node's threshold plus ``tolerance`` go left. The trees are data rather than generated
        code, so one small compiled stage handles any number of them.
        """
        node = F.col("nodes")[F.col("node_no")]
        next_node = F.expr(_NEXT_NODE_SQL.format(slack=tolerance))
        root = F.col("nodes")[0]["node_no"]
        routed_df = self.trees.join(df, "tree_id").withColumn("node_no", root)
        for _ in range(self.depth):
            routed_df = routed_df.withColumn("node_no", next_node)
        leaf = F.struct(
            F.col("node_no").alias("leaf_no"),
            good_share(node).alias("good_share"),
            node_class(node).alias("predicted"),
        )
        # Predicate pushdown would inline each step into the next, growing the plan exponentially.
        return routed_df.select("*", expand_struct_once(leaf)).drop("nodes", "node_no")

    def predict(self, movies: DataFrame, tolerance: float = 0.0) -> DataFrame:
        """Return one prediction per movie and tree."""
        tree_ids = F.lit(list(self.tree_ids)).cast("array<bigint>")
        return self.route(
            repartition_for_fanout(movies).withColumn("tree_id", F.explode(tree_ids)),
            tolerance,
        )


def majority_votes(predictions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Aggregate tree predictions per model and movie. Predicting good requires a strict majority."""
    votes = F.sum("predicted")
    return predictions.groupBy("model_name", "movie_id", *passthrough_cols).agg(
        votes.cast("int").alias("good_votes"),
        (2 * votes > F.count("*")).cast("int").alias("predicted"),
    )


def node_table(trees: DataFrame) -> DataFrame:
    """Flatten trees to one row per node."""
    node = F.col("nodes")[F.col("node_no")]
    paths = F.posexplode(node_paths(F.col("nodes"))).alias("node_no", "node_path")
    return trees.select("tree_id", "nodes", paths).select(
        "tree_id",
        "node_no",
        "node_path",
        (F.length("node_path") - 1).alias("node_depth"),
        node["feature"].alias("feature"),
        node["threshold"].alias("threshold"),
        node_rows(node).alias("row_count"),
        node["good_rows"].alias("good_rows"),
        node_gini(node).alias("gini"),
        node_class(node).alias("predicted"),
    )


def with_visit_counts(nodes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add the counts of labelled movies and good movies that reach each node of a node table."""
    leaf_counts = predictions.groupBy("tree_id", F.col("leaf_no").alias("node_no")).agg(
        F.count("*").alias("rows"), F.sum("label").alias("good")
    )
    prefix_lengths = F.sequence(F.lit(1), F.length("node_path"))
    path_prefixes = F.explode(
        F.transform(prefix_lengths, lambda length: F.left("node_path", length))
    )
    visit_counts = (
        checkpoint(leaf_counts)
        .join(nodes, ["tree_id", "node_no"])
        .select("tree_id", "rows", "good", path_prefixes.alias("node_path"))
        .groupBy("tree_id", "node_path")
        .agg(F.sum("rows").alias("current_rows"), F.sum("good").alias("current_good"))
    )
    count_cols = ["current_rows", "current_good"]
    joined_df = nodes.join(visit_counts, ["tree_id", "node_path"], "left")
    return joined_df.select(*nodes.columns, *count_cols).fillna(0, count_cols)


def feature_importances(trees: DataFrame) -> DataFrame:
    """Compute each feature's share of its tree's impurity decrease, omitting negligible ones."""
    total_decrease = F.sum("decrease").over(Window.partitionBy("tree_id"))
    return (
        trees.select("tree_id", F.inline(impurity_decreases(F.col("nodes"))))
        .groupBy("tree_id", "feature")
        .agg(F.sum("decrease").alias("decrease"))
        .where(F.col("decrease") > MIN_IMPURITY_DECREASE)
        .select(
            "tree_id",
            "feature",
            (F.col("decrease") / total_decrease).alias("importance"),
        )
    )
