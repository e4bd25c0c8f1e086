"""Expected results of the exact (non-approximate) ``tags`` jobs, as DuckDB SQL queries."""

from cinegrove.queries.common_sql import (
    GENRE_TERMS,
    HASHED_TERMS,
    LABEL_CTES,
    RANKED_TAGS,
    TAG_ENTRY,
    kept_tags,
    build_query,
    share,
)

_SELECT_INDEXED_TERMS = """
SELECT movie_id, term, (dense_rank() OVER (ORDER BY term) - 1)::INT AS term_index, term_count
FROM term_counts"""

TOP_TAGS = build_query(
    RANKED_TAGS,
    select="SELECT * REPLACE (tag_rank::INT AS tag_rank) FROM ranked_tags WHERE tag_rank <= 10",
)

TAG_CUMULATIVE_SHARE = build_query(RANKED_TAGS, select="SELECT * FROM running_tags")

KEPT_TAG_EVENTS = build_query(kept_tags(10), select="SELECT * FROM kept_rows")

MOVIE_TAG_DOCUMENTS = build_query(
    kept_tags(10),
    select=f"""
SELECT movie_id, count(*) AS tag_count, string_agg(entry, ' ' ORDER BY entry) AS tag_document
FROM (SELECT movie_id, {TAG_ENTRY} AS entry FROM kept_rows)
WHERE movie_id IS NOT NULL GROUP BY movie_id""",
)

TAG_CUT_COVERAGE = build_query(
    LABEL_CTES,
    RANKED_TAGS,
    """
covered AS (
    SELECT top_n,
           (SELECT count(*) FROM ranked_tags WHERE tag_rank <= top_n) AS kept_tags,
           (SELECT count(movie_id) FROM tag_rows JOIN ranked_tags USING (tag)
            WHERE tag_rank <= top_n) AS kept_events,
           (SELECT count(DISTINCT movie_id)
            FROM tag_rows JOIN ranked_tags USING (tag) JOIN labelled USING (movie_id)
            WHERE tag_rank <= top_n) AS tagged_movies
    FROM unnest([10, 100, 1000, 10000]) AS cuts(top_n)
)""",
    select=f"""
SELECT top_n, kept_tags, kept_events,
       {share("100 * kept_events", "(SELECT count(*) FROM movie_tags)")} AS event_percent,
       tagged_movies,
       {share("100 * tagged_movies", "(SELECT count(*) FROM labelled)")} AS movie_percent
FROM covered""",
)

GENRE_VECTORS = build_query(
    LABEL_CTES,
    f"""
term_counts AS (
    SELECT movie_id, term, count(*) AS term_count
    FROM (SELECT movie_id, unnest({GENRE_TERMS}) AS term FROM labelled) GROUP BY ALL
)""",
    select=_SELECT_INDEXED_TERMS,
)


def build_tag_term_counts_query(top_n: int) -> str:
    """Build the query for each movie's indexed term counts from the ``top_n`` most frequent tags."""
    return build_query(kept_tags(top_n), select=_SELECT_INDEXED_TERMS)


TAG_COUNT_VECTORS = build_tag_term_counts_query(10)

TAG_HASH_VECTORS = build_query(
    kept_tags(1000), HASHED_TERMS, select="SELECT * FROM hashed_values"
)

TAG_HASH_COLLISIONS = build_query(
    kept_tags(1000),
    HASHED_TERMS,
    select="""
SELECT term, bucket_no, term_sign, sum(term_count)::BIGINT AS term_count,
       count(*) OVER (PARTITION BY bucket_no) AS bucket_terms
FROM term_counts JOIN term_hashes USING (term) GROUP BY term, bucket_no, term_sign""",
)
