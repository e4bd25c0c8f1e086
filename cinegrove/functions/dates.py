"""UTC date helpers that use epoch arithmetic to stay independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def epoch_day(epoch_s: Column) -> Column:
    """Convert epoch seconds to UTC days since 1970-01-01, rounding down (second -1 is day -1)."""
    return F.floor(epoch_s / SECONDS_PER_DAY)


def epoch_day_to_date(day: Column) -> Column:
    """Convert an epoch day to a date."""
    return F.date_from_unix_date(day.cast("int"))


def day_key(day: Column) -> Column:
    """Format an epoch day as ``yyyy_MM_dd``, e.g. ``2019_03_07``."""
    return F.replace(epoch_day_to_date(day).cast("string"), F.lit("-"), F.lit("_"))
