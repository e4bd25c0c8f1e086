"""DuckDB reference queries for the jobs in ``deliveries``."""

from cinegrove.queries.common_sql import build_query
from cinegrove.sources.csv_format import MISSING_MARKERS

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'
_INTEGER_PATTERN = "-?[0-9]{1,18}"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(\.[0-9]+)?"

DELIVERY_CTES = rf"""
records AS (
    SELECT *, regexp_replace(line_text, '\r$', '') || ',' AS record FROM csv_lines
    WHERE line_no <> 1 AND NOT regexp_full_match(line_text, '[ \t]*\r?')
),
split_records AS (
    SELECT *, list_transform(
        list_transform(regexp_extract_all(record, '{_FIELD_PATTERN}', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)),
        lambda text: if(text IN {MISSING_MARKERS}, NULL, text)
    ) AS fields FROM records
),
checked AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(record, '({_FIELD_PATTERN})+') THEN 'bad_quote'
        WHEN len(fields) > if(file_name = 'movies.csv', 3, 4) THEN 'extra_fields'
        WHEN NOT regexp_full_match(fields[1], '{_INTEGER_PATTERN}')
            OR file_name <> 'movies.csv' AND NOT regexp_full_match(fields[2], '{_INTEGER_PATTERN}')
            OR file_name = 'ratings.csv' AND NOT regexp_full_match(fields[3], '{_NUMBER_PATTERN}')
            OR NOT regexp_full_match(fields[4], '{_INTEGER_PATTERN}') THEN 'bad_number'
    END AS reason FROM split_records
),
new_movies AS (
    SELECT line_id, delivery_id, try_cast(fields[1] AS BIGINT) AS movie_id,
           fields[2] AS title, fields[3] AS genres
    FROM checked WHERE reason IS NULL AND file_name = 'movies.csv'
),
new_events AS (
    SELECT line_id, delivery_id, try_cast(fields[1] AS BIGINT) AS user_id,
           try_cast(fields[2] AS BIGINT) AS movie_id, try_cast(fields[3] AS DOUBLE) AS rating,
           fields[3] AS tag, try_cast(fields[4] AS BIGINT) AS epoch_s, file_name
    FROM checked WHERE reason IS NULL AND file_name <> 'movies.csv'
),
new_ratings AS (SELECT * EXCLUDE (tag, file_name) FROM new_events WHERE file_name = 'ratings.csv'),
new_tags AS (SELECT * EXCLUDE (rating, file_name) FROM new_events WHERE file_name = 'tags.csv'),
latest_movies AS (
    SELECT movie_id, title, genres, line_id AS source_line_id FROM new_movies
    WHERE movie_id IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
)"""

MERGED_MOVIES = """
merged_movies AS (
    SELECT * FROM latest_movies
    UNION ALL SELECT *, NULL FROM movies ANTI JOIN latest_movies USING (movie_id)
)"""

LOAD_MOVIES_CSV = build_query(DELIVERY_CTES, select="SELECT * FROM new_movies")

LOAD_RATINGS_CSV = build_query(DELIVERY_CTES, select="SELECT * FROM new_ratings")

LOAD_TAGS_CSV = build_query(DELIVERY_CTES, select="SELECT * FROM new_tags")

LOAD_CSV_DROP_COLUMNS = build_query(
    DELIVERY_CTES, select="SELECT movie_id, rating FROM new_ratings"
)

CSV_QUARANTINE = build_query(
    DELIVERY_CTES,
    select="SELECT * EXCLUDE (record, fields) FROM checked WHERE reason IS NOT NULL",
)

CSV_COLUMN_TYPES = build_query(
    DELIVERY_CTES,
    """
cells AS (
    SELECT delivery_id, file_name, unnest(fields) AS text, unnest(CASE file_name
        WHEN 'movies.csv' THEN ['movieId', 'title', 'genres']
        WHEN 'ratings.csv' THEN ['userId', 'movieId', 'rating', 'timestamp']
        ELSE ['userId', 'movieId', 'tag', 'timestamp']
    END) AS column_name
    FROM checked WHERE reason IS NULL OR reason = 'bad_number'
)""",
    select=f"""
SELECT delivery_id, file_name, column_name, CASE
           WHEN bool_and(coalesce(regexp_full_match(text, '{_INTEGER_PATTERN}'), false)) THEN 'bigint'
           WHEN bool_and(coalesce(regexp_full_match(text, '{_NUMBER_PATTERN}'), true)) THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(*) AS record_count, count(*) - count(text) AS missing_count
FROM cells GROUP BY delivery_id, file_name, column_name""",
)

CATALOG_UPSERT = build_query(
    DELIVERY_CTES,
    MERGED_MOVIES,
    select="""
SELECT merged.*, CASE
    WHEN movies.movie_id IS NULL THEN 'inserted'
    WHEN merged.title IS DISTINCT FROM movies.title
        OR merged.genres IS DISTINCT FROM movies.genres THEN 'updated'
    ELSE 'unchanged'
END AS change_kind
FROM merged_movies merged LEFT JOIN movies ON merged.movie_id = movies.movie_id""",
)
