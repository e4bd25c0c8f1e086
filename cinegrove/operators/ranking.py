"""Ranks and running totals over groups that are too large for one task.

A window function processes a whole group in one task. To avoid that, each group is first split into
*slices*, contiguous ranges of its sort order. A prefix sum over the few slice totals gives each
slice an offset, which is added to the running total from that slice's own window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinegrove.session import checkpoint, get_partition_count

SLICE_COLUMN = "slice_no"

SortOrder = Sequence[Column | str]


def with_range_slices(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add ``slice_no`` by range partitioning on ``order_by`` into roughly equal slices.

    The boundaries come from a sample, so the result is checkpointed to keep them fixed.
    """
    partitioned_df = df.repartitionByRange(get_partition_count(df), *order_by)
    return checkpoint(partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def with_hash_slices(df: DataFrame, hash_col: str) -> DataFrame:
    """Add ``slice_no`` from the leading bits of a 64-bit hash, which split its order evenly."""
    num_bits = get_partition_count(df).bit_length() + 1
    return df.withColumn(SLICE_COLUMN, F.shiftright(hash_col, 64 - num_bits))


def running_totals(
    df: DataFrame,
    order_by: SortOrder,
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals over a sort order that has no ties.

    Args:
        df: With a ``slice_no`` column that increases with ``order_by``, groups may be any size.
            Without one, the caller must ensure that each group fits in a task.
        order_by: The sort order within a group.
        measures: For each name, ``<name>_before`` sums the measure over the group's preceding rows
            and ``<name>_total`` over all of its rows.
        within: The grouping columns, which must not be null.
        neighbours: Columns that increase with the sort order. For each, ``previous_<name>`` and
            ``next_<name>`` hold its lag and lead values.
    """
    if SLICE_COLUMN not in df.columns:
        return df.withColumns(
            _build_window_columns(within, order_by, measures, neighbours)
        )

    slice_keys = [*within, SLICE_COLUMN]
    slices_df = df.groupBy(*slice_keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items()),
        *(F.array(F.min(name), F.max(name)).alias(name) for name in neighbours),
    )
    offset_cols = _build_window_columns(
        within, [SLICE_COLUMN], {name: F.col(name) for name in measures}, neighbours
    )
    offsets_df = slices_df.select(
        *slice_keys, *(value.alias(f"_{name}") for name, value in offset_cols.items())
    )

    columns = _build_window_columns(slice_keys, order_by, measures, neighbours)
    for name in measures:
        columns[f"{name}_before"] += F.col(f"_{name}_before")
        columns[f"{name}_total"] = F.col(f"_{name}_total")
    for name in neighbours:
        for output_col, bound_index in ((f"previous_{name}", 1), (f"next_{name}", 0)):
            columns[output_col] = F.coalesce(
                columns[output_col], F.col(f"_{output_col}")[bound_index]
            )
    # The window needs this shuffle anyway, and Spark must not mistake ``df`` for the small side.
    joined_df = df.join(offsets_df.hint("shuffle_hash"), slice_keys)
    return joined_df.select(
        *df.columns, *(value.alias(name) for name, value in columns.items())
    )


def _build_window_columns(
    within: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, Column],
    neighbours: Sequence[str],
) -> dict[str, Column]:
    window = Window.partitionBy(*within).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name, measure in measures.items():
        columns[f"{name}_before"] = F.coalesce(
            F.sum(measure).over(preceding_window), F.lit(0)
        )
        columns[f"{name}_total"] = F.sum(measure).over(full_window)
    for name in neighbours:
        columns[f"previous_{name}"] = F.lag(name).over(window)
        columns[f"next_{name}"] = F.lead(name).over(window)
    return columns


def flag_best_row(
    df: DataFrame, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Flag each group's first row as ``is_best``. For small groups, such as a model's folds."""
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("is_best", row_number == 1)
