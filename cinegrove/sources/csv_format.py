"""Schemas of the three CSV files in a delivery, plus null handling and type inference rules."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values, whether quoted or not.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The regex a field must match for each numeric type. Up to 18 digits always fit in a BIGINT.
NUMBER_PATTERNS = {"bigint": r"-?[0-9]{1,18}", "double": r"-?[0-9]{1,18}(?:\.[0-9]++)?"}

# Direct file reads also accept plus signs, leading or trailing decimal points, and exponents.
FILE_NUMBER_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
}


@dataclass(frozen=True)
class CsvColumn:
    """Mapping from a CSV ``header`` to the target column's ``name`` and ``data_type``."""

    header: str
    name: str
    data_type: str


@dataclass(frozen=True)
class CsvLayout:
    """The schema of one CSV file and the table it is loaded into."""

    file_name: str
    table_name: str
    columns: tuple[CsvColumn, ...]

    @property
    def headers(self) -> list[str]:
        """The column names in the file's header row."""
        return [column.header for column in self.columns]


_USER_ID = CsvColumn("userId", "user_id", "bigint")
_MOVIE_ID = CsvColumn("movieId", "movie_id", "bigint")
_TIMESTAMP = CsvColumn("timestamp", "epoch_s", "bigint")
_TITLE = CsvColumn("title", "title", "string")
_GENRES = CsvColumn("genres", "genres", "string")
_RATING = CsvColumn("rating", "rating", "double")
_TAG = CsvColumn("tag", "tag", "string")

MOVIES_CSV = CsvLayout("movies.csv", "movies", (_MOVIE_ID, _TITLE, _GENRES))
RATINGS_CSV = CsvLayout(
    "ratings.csv", "ratings", (_USER_ID, _MOVIE_ID, _RATING, _TIMESTAMP)
)
TAGS_CSV = CsvLayout("tags.csv", "movie_tags", (_USER_ID, _MOVIE_ID, _TAG, _TIMESTAMP))
LAYOUTS = (MOVIES_CSV, RATINGS_CSV, TAGS_CSV)


def nullify_missing(field: Column, markers: Iterable[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~field.isin(*markers), field)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex ``pattern``."""
    return text.rlike(rf"\A{pattern}\z")


def inferred_type(
    value: Column, patterns: Mapping[str, str] = NUMBER_PATTERNS
) -> Column:
    """Return an aggregate expression that infers the data type of a string column.

    Missing values must already be null. The result is ``bigint`` if all values are non-null
    integers, ``double`` if all are numeric or null, and ``string`` otherwise.
    """
    type_index = (
        F.when(
            matches(value, patterns["bigint"]) & value.try_cast("bigint").isNotNull(), 0
        )
        .when(value.isNull() | matches(value, patterns["double"]), 1)
        .otherwise(2)
    )
    return F.lit(["bigint", "double", "string"])[
        F.coalesce(F.max(type_index), F.lit(0))
    ]


def drop_headers(headers: list[str], drop: Iterable[str]) -> list[str]:
    """Return ``headers`` without the names in ``drop``, raising on unknown names to catch typos."""
    drop = set(drop)
    if unknown := sorted(drop.difference(headers)):
        raise ValueError(f"cannot drop {unknown}: the header has only {headers}")
    return [header for header in headers if header not in drop]
