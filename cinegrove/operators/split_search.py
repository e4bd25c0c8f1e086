"""Find the split thresholds with the lowest Gini index, for many nodes and features at once.

The search has two inputs. *Entries* has one row per ``node``, movie and ``feature`` present on that
movie, with its ``value`` and ``label``. *Nodes* holds each node's ``node_rows``, ``node_good`` and
``min_leaf``. Entries are aggregated into histogram *cells*: value ranges from ``low`` to ``high``
with a row count (``rows``) and a positive-label count (``good``). Cumulative sums over the cells
score every split between adjacent cells. Zero counts are derived by subtraction, so the cost scales
with the number of non-zero entries regardless of table width.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrove.operators.lookup import Lookup
from cinegrove.operators.ranking import SLICE_COLUMN, with_range_slices, running_totals

# Absolute tolerances for treating feature values and Gini indexes as equal.
MIN_GAP = 1e-7
GINI_TIE = 1e-12

# Maximum rows in a node for which a single task may sort a feature's distinct values.
ROWS_PER_WINDOW = 2_000_000


@dataclass(frozen=True)
class Nodes:
    """The nodes to split. ``is_large`` is set if any is too big to sort a feature in one task."""

    lookup: Lookup
    is_large: bool

    @classmethod
    def of(cls, spark: SparkSession, records: list[dict]) -> "Nodes":
        """Build from records with ``node``, ``node_rows``, ``node_good`` and ``min_leaf``."""
        schema = "node BIGINT, node_rows BIGINT, node_good BIGINT, min_leaf BIGINT"
        is_large = any(record["node_rows"] > ROWS_PER_WINDOW for record in records)
        return cls(Lookup.of_records(spark, records, schema), is_large)


def build_value_cells(entries: DataFrame) -> DataFrame:
    """Aggregate entries into one cell per non-zero value, so every possible split is evaluated."""
    return (
        entries.where(F.col("value") != 0)
        .groupBy("node", "feature", F.col("value").alias("low"))
        .agg(F.count("*").alias("rows"), F.sum("label").alias("good"))
        .withColumn("high", F.col("low"))
    )


def score_cell_splits(cells: DataFrame, nodes: Nodes) -> DataFrame:
    """Score a split at each cell's boundary nearest zero, covering every gap between values.

    Adds the split's ``threshold``, ``left_rows``, ``left_good`` and ``split_gini`` (null for
    invalid splits). ``rows_below`` and ``good_below`` count all movies below the cell.
    """
    partition_keys = ["node", "feature"]
    if nodes.is_large:
        cells = with_range_slices(cells, [*partition_keys, "low"])
    measures = {"rows": F.col("rows"), "good": F.col("good")}
    cumulative_df = running_totals(
        cells, ["low"], measures, partition_keys, neighbours=["low", "high"]
    )
    # Movies in no cell have an implicit value of 0 and sort between negative and positive cells.
    splits = nodes.lookup.join(cumulative_df, "node").selectExpr(
        "*",
        "rows_before + if(low > 0, node_rows - rows_total, 0) AS rows_below",
        "good_before + if(low > 0, node_good - good_total, 0) AS good_below",
        "rows_before + if(low > 0, node_rows - rows_total, rows) AS left_rows",
        "good_before + if(low > 0, node_good - good_total, good) AS left_good",
        "if(low < 0, high, greatest(previous_high, if(rows_total < node_rows, 0, NULL))) AS below",
        "if(low > 0, low, least(next_low, if(rows_total < node_rows, 0, NULL))) AS above",
    )
    meets_min_leaf = "left_rows BETWEEN min_leaf AND node_rows - min_leaf"
    split_gini = split_gini_sql("left_rows", "left_good")
    return splits.selectExpr(
        "*",
        # The midpoint of adjacent doubles can round up, which would send both values left.
        "if((below + above) / 2 < above, (below + above) / 2, below) AS threshold",
        f"if({meets_min_leaf} AND above - below > {MIN_GAP}, {split_gini}, NULL) AS split_gini",
    )


def split_gini_sql(left_rows: str, left_good: str) -> str:
    """Return a SQL expression for the size-weighted mean Gini index of a split's two children."""
    left = f"({left_rows})", f"({left_good})"
    right = f"(node_rows - {left[0]})", f"(node_good - {left[1]})"
    gini_terms = (
        f"2 * double({good}) * ({n} - {good}) / greatest({n}, 1)"
        for n, good in (left, right)
    )
    return f"({' + '.join(gini_terms)}) / greatest(node_rows, 1)"


def _filter_near_min_gini(splits: DataFrame, within: Sequence[str]) -> DataFrame:
    min_gini = F.min("split_gini").over(Window.partitionBy(*within))
    flagged_df = splits.withColumn(
        "is_near", F.col("split_gini") <= min_gini + GINI_TIE
    )
    return flagged_df.where("is_near").drop("is_near")


def find_candidate_splits(cells: DataFrame, nodes: Nodes) -> DataFrame:
    """Score all valid splits and keep those that could be the best for their node and feature."""
    partition_keys = (
        ["node", "feature", SLICE_COLUMN] if nodes.is_large else ["node", "feature"]
    )
    splits = score_cell_splits(cells, nodes).selectExpr(
        *partition_keys,
        "threshold",
        "split_gini",
        "left_rows",
        "left_good",
        "node_rows - left_rows AS right_rows",
        "node_good - left_good AS right_good",
    )
    return _filter_near_min_gini(splits, partition_keys).drop(SLICE_COLUMN)


def select_best_splits(splits: DataFrame, *within: str) -> DataFrame:
    """Select each group's lowest-Gini split, breaking ties by feature name, then threshold."""
    # The rank limit is applied before the shuffle, so a node never receives one split per feature.
    # Every split tied with the minimum falls in the first two buckets of width GINI_TIE.
    rank_window = Window.partitionBy(*within).orderBy(
        F.floor(F.col("split_gini") / GINI_TIE)
    )
    top_splits = splits.withColumn("step", F.dense_rank().over(rank_window)).where(
        "step <= 2"
    )

    fields = [name for name in ("feature", "threshold") if name not in within]
    fields += [name for name in splits.columns if name not in (*within, *fields)]
    best_split = F.min(F.struct(*fields)).alias("cut")
    return (
        _filter_near_min_gini(top_splits, within)
        .groupBy(*within)
        .agg(best_split)
        .select(*within, "cut.*")
    )
