"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into columns through a single-row generator, so it is evaluated once.

    Predicate pushdown inlines a projection's expressions into downstream filters, which repeats a
    parse for every condition. Filters on a generator's output cannot be pushed down.
    """
    return F.inline_outer(F.array(struct))
