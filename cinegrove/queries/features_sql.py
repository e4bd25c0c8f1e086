"""DuckDB reference queries for the jobs in ``features``."""

from cinegrove.queries.common_sql import (
    BINNED_FEATURE_ROWS,
    COUNTED_TAG_VALUES,
    HASHED_TAG_VALUES,
    LABEL_CTES,
    UNBINNED_FEATURE_ROWS,
    build_activity_ctes,
    feature_values,
    build_query,
)
from cinegrove.queries.deliveries_sql import DELIVERY_CTES, MERGED_MOVIES

_SELECT_FEATURE_ROWS = "SELECT * FROM feature_rows"
_SELECT_FEATURE_VALUES = "SELECT * FROM feature_values"

FEATURE_TABLE_DEFAULT = build_query(
    LABEL_CTES,
    build_activity_ctes(),
    UNBINNED_FEATURE_ROWS,
    select=_SELECT_FEATURE_ROWS,
)

FEATURE_TABLE_BINNED = build_query(
    LABEL_CTES, build_activity_ctes(), BINNED_FEATURE_ROWS, select=_SELECT_FEATURE_ROWS
)


def build_counted_tag_values_query(top_n: int) -> str:
    """Build the feature values query with term counts of the ``top_n`` most frequent tags."""
    return build_query(
        feature_values(COUNTED_TAG_VALUES, UNBINNED_FEATURE_ROWS, top_n),
        select=_SELECT_FEATURE_VALUES,
    )


FEATURE_TABLE_COUNTED_TAGS = build_counted_tag_values_query(10)

FEATURE_TABLE_COUNTED_TAGS_BINNED = build_query(
    feature_values(COUNTED_TAG_VALUES, BINNED_FEATURE_ROWS),
    select=_SELECT_FEATURE_VALUES,
)

FEATURE_TABLE_HASHED_TAGS = build_query(
    feature_values(HASHED_TAG_VALUES, UNBINNED_FEATURE_ROWS),
    select=_SELECT_FEATURE_VALUES,
)

FEATURE_TABLE_HASHED_TAGS_BINNED = build_query(
    feature_values(HASHED_TAG_VALUES, BINNED_FEATURE_ROWS),
    select=_SELECT_FEATURE_VALUES,
)


def _build_default_features_query(
    movies_table: str, ratings_table: str, tags_table: str
) -> str:
    return f"""
SELECT * FROM (
    WITH movies AS (FROM {movies_table}), ratings AS (FROM {ratings_table}), movie_tags AS (FROM {tags_table})
    SELECT * FROM ({FEATURE_TABLE_DEFAULT})
)"""


FEATURE_TABLE_FROM_CSV = build_query(
    DELIVERY_CTES,
    select=_build_default_features_query("latest_movies", "new_ratings", "new_tags"),
)

FEATURE_TABLE_INCREMENTAL = build_query(
    DELIVERY_CTES,
    MERGED_MOVIES,
    f"""
merged_ratings AS (FROM ratings UNION ALL SELECT * EXCLUDE (line_id, delivery_id) FROM new_ratings),
merged_tags AS (FROM movie_tags UNION ALL SELECT * EXCLUDE (line_id, delivery_id) FROM new_tags),
earlier AS (SELECT movie_id, label AS previous_label FROM ({FEATURE_TABLE_DEFAULT})),
later AS ({_build_default_features_query("merged_movies", "merged_ratings", "merged_tags")})""",
    select="SELECT * FROM later LEFT JOIN earlier USING (movie_id)",
)

FEATURE_MATRIX = build_query(
    LABEL_CTES,
    build_activity_ctes(),
    UNBINNED_FEATURE_ROWS,
    """
entries AS (
    SELECT movie_id, label, 'genre:' || term AS feature, count(*)::DOUBLE AS feature_value
    FROM (SELECT movie_id, label, unnest(genre_terms) AS term FROM feature_rows) GROUP BY ALL
    UNION ALL
    SELECT movie_id, label, name, value FROM (UNPIVOT feature_rows ON COLUMNS('.*_interacts'))
)""",
    select="""
SELECT movie_id, label,
       (dense_rank() OVER (ORDER BY feature = 'total_interacts', feature) - 1)::INT
           AS feature_index,
       feature, least(feature_value, 1e11) AS feature_value
FROM entries""",
)

LABEL_RATE_BY_TERM = build_query(
    feature_values(COUNTED_TAG_VALUES, UNBINNED_FEATURE_ROWS),
    select="""
SELECT feature, count(*) AS movie_count, sum(label)::BIGINT AS good_movies,
       avg(label) AS good_share,
       ((SELECT sum(label) FROM labelled) - sum(label))
           / nullif((SELECT count(*) FROM labelled) - count(*), 0) AS others_good_share
FROM feature_values WHERE feature LIKE 'genre:%' OR feature LIKE 'tag:%' GROUP BY feature""",
)
