"""Exact or approximate ranking of features by how well each separates good from bad movies."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinegrove.functions.numbers import total
from cinegrove.operators.lookup import Lookup
from cinegrove.operators.split_search import (
    Nodes,
    select_best_splits,
    find_candidate_splits,
    score_cell_splits,
    split_gini_sql,
    build_value_cells,
)
from cinegrove.session import checkpoint

# A logarithmic grid bounds the cell count by the range of doubles, regardless of data size.
CELLS_PER_DOUBLING = 16


def find_best_split_per_feature(
    vectors: DataFrame, min_leaf: int, tolerance: float = 0.0
) -> DataFrame:
    """Find the best split threshold for each feature.

    Args:
        vectors: One row per movie with its ``label`` and ``features``.
        min_leaf: Minimum number of movies on each side. Features with no valid split are omitted.
        tolerance: Maximum amount by which ``split_gini`` may exceed the feature's minimum. If
            positive, the search uses a grid instead of every value. Counts are exact either way.
    """
    vectors = checkpoint(
        vectors.select(F.lit(0).cast("long").alias("node"), "label", "features")
    )
    row_count, good_count = vectors.agg(F.count("*"), total("label")).first()
    root = {
        "node": 0,
        "node_rows": row_count,
        "node_good": good_count,
        "min_leaf": min_leaf,
    }
    nodes = Nodes.of(vectors.sparkSession, [root])
    entries = vectors.select(
        "node", "label", F.explode("features").alias("feature", "value")
    )
    cells = (
        _build_adaptive_cells(entries, nodes, tolerance)
        if tolerance
        else build_value_cells(entries)
    )
    # Checkpoint here, or the caller's action would sort any number of cells in a fixed task count.
    return checkpoint(
        select_best_splits(find_candidate_splits(cells, nodes), "node", "feature").drop(
            "node"
        )
    )


def _grid_position(value: Column) -> dict[str, Column]:
    step = F.floor(F.log2(F.abs(value)) * CELLS_PER_DOUBLING)
    return {"is_positive": value > 0, "step": step}


def _aggregate_grid_cells(entries: DataFrame, *extra_keys: Column) -> DataFrame:
    return entries.groupBy("node", "feature", "is_positive", "step", *extra_keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
        F.sum("label").alias("good"),
    )


def _gini_lower_bound() -> Column:
    """Return a lower bound on the Gini index of any split inside a cell.

    The index is concave in the left-side class counts, so no such split beats sending none, all,
    only the good or only the bad movies of the cell left (Alsabti, Ranka and Singh, 1998).
    """
    corners = [("0", "0"), ("rows", "good"), ("good", "good"), ("rows - good", "0")]
    gini_exprs = (
        split_gini_sql(f"rows_below + {n}", f"good_below + {good}")
        for n, good in corners
    )
    return F.least(*map(F.expr, gini_exprs))


def _build_adaptive_cells(
    entries: DataFrame, nodes: Nodes, tolerance: float
) -> DataFrame:
    """Aggregate by grid cell, or by value where a split may improve by more than ``tolerance``."""
    entries = entries.where(F.col("value") != 0).withColumns(
        _grid_position(F.col("value"))
    )
    grid = score_cell_splits(
        _aggregate_grid_cells(entries), replace(nodes, is_large=False)
    )
    best_grid_gini = F.min("split_gini").over(Window.partitionBy("node", "feature"))
    may_improve = best_grid_gini.isNull() | (
        _gini_lower_bound() + tolerance < best_grid_gini
    )
    flagged_df = grid.withColumn(
        "is_open", may_improve & (F.col("low") < F.col("high"))
    )

    cell_keys = ["feature", "is_positive", "step"]
    cells_to_refine = Lookup.of(
        flagged_df.where("is_open").select(*cell_keys, "is_open")
    )
    exact_value = F.when(F.col("is_open"), F.col("value"))
    return _aggregate_grid_cells(
        cells_to_refine.join(entries, *cell_keys, how="left"),
        exact_value.alias("own_value"),
    )
