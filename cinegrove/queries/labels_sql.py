"""DuckDB reference queries for the jobs in ``labels``."""

from cinegrove.queries.common_sql import (
    LABEL_CTES,
    build_activity_ctes,
    kept_tags,
    build_query,
)

MOVIE_LABELS = build_query(
    LABEL_CTES, select="SELECT * EXCLUDE (title, genres) FROM labelled"
)

LABEL_THRESHOLD = build_query(
    LABEL_CTES,
    select="""
SELECT (SELECT avg(mean) FROM means) AS threshold, (SELECT count(mean) FROM means) AS rated_ids,
       count(*) FILTER (label = 1) AS good_movies, count(*) FILTER (label = 0) AS bad_movies,
       greatest(good_movies, bad_movies) / nullif(count(*), 0) AS majority_share
FROM labelled""",
)

_MISSING_VALUE_CONDITIONS = {
    "movies": {name: f"{name} IS NULL" for name in ("movie_id", "title", "genres")},
    "ratings": {
        name: f"{name} IS NULL OR isnan({name})"
        for name in ("user_id", "movie_id", "rating", "epoch_s")
    },
    "movie_tags": {
        name: f"{name} IS NULL" for name in ("user_id", "movie_id", "tag", "epoch_s")
    },
    "features": {
        "mean_rating": "rating_count = 0",
        "max_day_interacts": "active_days = 0",
        "mean_day_interacts": "active_days = 0",
        "var_day_interacts": "active_days < 2",
        "total_interacts": "active_days = 0",
    },
}

MISSING_VALUE_AUDIT = build_query(
    LABEL_CTES,
    build_activity_ctes(),
    """
features AS (
    SELECT movie_id, rating_count, count(day_key) AS active_days
    FROM labelled LEFT JOIN days USING (movie_id) GROUP BY ALL
)""",
    select="\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,"
        f" count(*) FILTER ({condition}) AS missing_count FROM {table}"
        for table, column_conditions in _MISSING_VALUE_CONDITIONS.items()
        for column, condition in column_conditions.items()
    ),
)

UNMATCHED_MOVIES = """
SELECT movie_id, if(is_listed, 'unrated', 'uncatalogued') AS reason, title,
       coalesce(rated, 0) AS rating_rows, coalesce(tagged, 0) AS tag_rows
FROM (SELECT *, true AS is_listed FROM movies)
FULL JOIN (SELECT movie_id, count(*) AS rated FROM ratings GROUP BY ALL) USING (movie_id)
FULL JOIN (SELECT movie_id, count(*) AS tagged FROM movie_tags GROUP BY ALL) USING (movie_id)
WHERE movie_id IS NOT NULL AND (is_listed IS NULL OR rated IS NULL)"""

DATASET_COUNTS = build_query(
    LABEL_CTES,
    kept_tags(10),
    select="""
SELECT (SELECT count(*) FROM movies) AS catalog_rows,
       (SELECT count(*) FROM ratings) AS rating_rows,
       (SELECT count(*) FROM movie_tags) AS tag_rows,
       (SELECT count(*) FROM ranked_tags) AS distinct_tags,
       (SELECT count(DISTINCT tag) FROM kept_rows) AS kept_tags,
       (SELECT count(*) FROM kept_rows) AS kept_tag_rows,
       (SELECT count(*) FROM labelled) AS feature_rows,
       (SELECT count(*) FROM labelled SEMI JOIN kept_rows USING (movie_id)) AS tagged_feature_rows
""",
)
