"""Equal-frequency (quantile) and equal-width (uniform) ordinal binning."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.operators.ranking import SLICE_COLUMN, running_totals

QUANTILE_BINS = 10
UNIFORM_BINS = 3
EDGE_TOLERANCE = 1e-8

_VALUES_PER_SLICE = 4096


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges from a column's minimum to its maximum. Constant columns have one."""

    edges: tuple[float, ...]

    def number(self, value: Column) -> Column:
        """Return the zero-based bin index. Bins are left-closed; the last includes the maximum."""
        adjusted = value + EDGE_TOLERANCE
        return sum(
            ((adjusted >= edge).cast("int") for edge in self.edges[1:-1]), F.lit(0)
        )

    def bounds(self, bin_index: Column) -> tuple[Column, Column]:
        """Return the lower and upper edge of a bin."""
        return (
            F.lit(list(self.edges))[bin_index],
            F.lit(list(self.edges[1:] or self.edges))[bin_index],
        )


def fit_uniform_bins(
    df: DataFrame, columns: Sequence[str], num_bins: int = UNIFORM_BINS
) -> dict[str, Bins]:
    """Fit equal-width bins for all of the given columns in a single pass."""

    def build_bins(low: float | None, high: float | None) -> Bins:
        if low == high:
            return Bins((float(low or 0),))
        return Bins(
            tuple(low + (high - low) * i / num_bins for i in range(num_bins + 1))
        )

    ranges = df.agg(*(F.struct(F.min(name), F.max(name)) for name in columns)).first()
    return {
        name: build_bins(*min_max)
        for name, min_max in zip(columns, ranges, strict=True)
    }


def fit_quantile_bins(
    df: DataFrame, column: str, num_bins: int = QUANTILE_BINS
) -> Bins:
    """Fit bins for a count column using exact, linearly interpolated quantiles.

    Duplicate edges are merged, so there may be fewer than ``num_bins`` bins. The column is reduced
    to a histogram, and only the one or two rows around each quantile are collected to the driver.
    """
    histogram = (
        df.groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("rows"))
        .dropna()
        .withColumn(SLICE_COLUMN, F.floor(F.col("value") / _VALUES_PER_SLICE))
    )
    start = F.col("rows_before")
    end = F.col("rows_before") + F.col("rows")

    def is_adjacent_to_quantile(edge_index: Column) -> Column:
        scaled_position = edge_index * (F.col("rows_total") - 1)
        return ((start - 1) * num_bins < scaled_position) & (
            scaled_position < end * num_bins
        )

    boundary_rows = (
        running_totals(histogram, ["value"], {"rows": F.col("rows")})
        .where(F.exists(F.sequence(F.lit(0), F.lit(num_bins)), is_adjacent_to_quantile))
        .collect()
    )
    if not boundary_rows:
        return Bins((0.0,))

    def get_value_at(position: int) -> int:
        return max(row.value for row in boundary_rows if row.rows_before <= position)

    def compute_quantile(edge_index: int) -> float:
        position, remainder = divmod(
            edge_index * (boundary_rows[0].rows_total - 1), num_bins
        )
        lower = get_value_at(position)
        upper = get_value_at(position + 1)
        return lower + (upper - lower) * remainder / num_bins

    edges = [compute_quantile(i) for i in range(num_bins + 1)]
    distinct_edges = [
        edge for prev_edge, edge in pairwise(edges) if edge - prev_edge > EDGE_TOLERANCE
    ]
    return Bins((edges[0], *distinct_edges))
