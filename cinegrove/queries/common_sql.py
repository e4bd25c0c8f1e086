"""Shared expressions and CTEs for the DuckDB reference queries that define each job's output.

The SQL favors readability, runs on a single machine and shares no logic with the Spark jobs. It
reads from views named after the input tables.
"""


def normalize_text(expr: str) -> str:
    """Return SQL that normalizes text, mapping sharp s to "SS" (DuckDB's upper() does not)."""
    return f"coalesce(upper(replace(translate({expr}, ' -', '__'), 'ß', 'SS')), 'nan')"


def terms(expr: str) -> str:
    """Return SQL that tokenizes text, handling word-final sigma (DuckDB's lower() does not)."""
    lowercased = rf"lower(regexp_replace({expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"
    return rf"regexp_extract_all({lowercased}, '[\pL\pN_]{{2,}}')"


def share(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio that evaluates to 0 when the denominator is zero or null."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def build_query(*ctes: str, select: str) -> str:
    """Build a query from CTE definitions and a final SELECT statement."""
    return f"WITH RECURSIVE {','.join(ctes)}\n{select}"


GENRE_TERMS = f"list_sort({terms(normalize_text('genres'))})"
TAG_ENTRY = f"'__tag__' || {normalize_text('tag')}"

LABEL_CTES = """
means AS (
    SELECT movie_id,
           count(rating) FILTER (NOT isnan(rating)) AS rating_count,
           avg(rating) FILTER (NOT isnan(rating)) AS mean
    FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
),
labelled AS (
    SELECT movies.*, rating_count, coalesce(mean, 0) AS mean_rating,
           (SELECT avg(mean) FROM means) AS threshold,
           coalesce(mean > (SELECT avg(mean) FROM means), false)::INT AS label
    FROM movies JOIN means USING (movie_id)
)"""

RANKED_TAGS = f"""
tag_rows AS (SELECT * REPLACE ({TAG_ENTRY} AS tag) FROM movie_tags),
ranked_tags AS (
    SELECT tag, row_number() OVER (ORDER BY count(movie_id) DESC, tag) AS tag_rank,
           count(movie_id) AS tag_events
    FROM tag_rows GROUP BY tag
),
running_tags AS (
    SELECT *, (sum(tag_events) OVER (ORDER BY tag_rank))::BIGINT AS running_events,
           100 * running_events / (SELECT count(*) FROM tag_rows) AS running_percent
    FROM ranked_tags
)"""


def kept_tags(top_n: int) -> str:
    """Build the ``kept_rows`` and ``term_counts`` CTEs for the ``top_n`` most frequent tags."""
    return f"""{RANKED_TAGS},
kept_rows AS (
    SELECT * FROM tag_rows WHERE tag IN (SELECT tag FROM ranked_tags WHERE tag_rank <= {top_n})
),
term_counts AS (
    SELECT movie_id, term, count(*) AS term_count
    FROM (SELECT movie_id, unnest({terms(TAG_ENTRY)}) AS term FROM kept_rows)
    WHERE movie_id IS NOT NULL GROUP BY ALL
)"""


# Hash each term with MurmurHash3 (x86, 32-bit, seed 0). The last block holds the tail bytes.
# Multiplying by 2^32 + 1 duplicates a 32-bit word, so a right shift acts as a bit rotation.
HASHED_TERMS = """
term_bytes AS (
    SELECT DISTINCT term, hex(encode(term)) AS digits, strlen(term) AS n FROM term_counts
),
term_words AS (
    SELECT term, n, list_transform(range(0, n + 1, 4), lambda start: list_sum(list_transform(
        range(4), lambda i: ('0x0' || substr(digits, 2 * (start + i) + 1, 2))::BIGINT << (8 * i)
    ))) AS words FROM term_bytes
),
term_blocks AS (
    SELECT term, n, list_transform(words, lambda word:
        ((word * 3432918353 % 4294967296 * 4294967297) >> 17) * 461845907 % 4294967296
    ) AS blocks FROM term_words
),
term_states AS (
    SELECT term, xor(xor(blocks[-1], n), list_reduce(
        [0::HUGEINT] || blocks[:-2], lambda state, block:
        (((xor(state, block) * 4294967297) >> 19) * 5 + 3864292196) % 4294967296
    )) AS h0 FROM term_blocks
),
term_hashes AS (
    SELECT term,
           xor(h0, h0 >> 16) * 2246822507 % 4294967296 AS h1,
           xor(h1, h1 >> 13) * 3266489909 % 4294967296 AS h2,
           (xor(h2, h2 >> 16) + 2147483648) % 4294967296 - 2147483648 AS h,
           (abs(h) % 1024)::INT AS bucket_no,
           if(h < 0, -1, 1) AS term_sign
    FROM term_states
),
hashed_values AS (
    SELECT movie_id, bucket_no,
           signed / sum(abs(signed)) OVER (PARTITION BY movie_id) AS hashed_value
    FROM (
        SELECT movie_id, bucket_no, sum(term_sign * term_count) AS signed
        FROM term_counts JOIN term_hashes USING (term) GROUP BY ALL
    ) WHERE signed <> 0
)"""


def build_activity_ctes(tags_table: str = "movie_tags") -> str:
    """Build the ``days`` and ``statistics`` CTEs from the ratings and a table of tag events."""
    return f"""
days AS (
    SELECT movie_id, strftime(make_timestamp(epoch_s * 1000000), '%Y_%m_%d') AS day_key,
           count(*) FILTER (is_rating) AS rating_events,
           count(*) FILTER (NOT is_rating) AS tag_events,
           count(*) AS interact_count
    FROM (
        SELECT movie_id, epoch_s, true AS is_rating FROM ratings
        UNION ALL SELECT movie_id, epoch_s, false FROM {tags_table}
    ) WHERE movie_id IS NOT NULL AND epoch_s IS NOT NULL GROUP BY ALL
),
statistics AS (
    SELECT movie_id, max(interact_count) AS max_day_interacts,
           avg(interact_count) AS mean_day_interacts,
           coalesce(var_samp(interact_count), 0) AS var_day_interacts,
           sum(interact_count)::BIGINT AS total_interacts
    FROM days GROUP BY movie_id
)"""


def _build_uniform_bin_expr(column: str) -> str:
    low = f"min({column}) OVER ()"
    high = f"max({column}) OVER ()"
    edge_checks = (
        f"({low} + ({high} - {low}) * {k} / 3 <= {column} + 1e-8)::INT" for k in (1, 2)
    )
    return f"if({low} = {high}, 0, {' + '.join(edge_checks)})"


BIN_CTES = f"""
deciles AS (
    SELECT quantile_cont(total_interacts, {[k / 10 for k in range(11)]}) AS edges FROM statistics
),
quantile_bins AS (
    SELECT movie_id, total_interacts,
           len(list_filter(edges[2:-2], lambda e: e <= total_interacts + 1e-8))::INT AS bin_no,
           edges[bin_no + 1] AS lower_edge, coalesce(edges[bin_no + 2], edges[1]) AS upper_edge
    FROM (
        SELECT *, (
            SELECT list_filter(edges, lambda edge, i: i = 1 OR edge - edges[i - 1] > 1e-8)
            FROM deciles
        ) AS edges FROM statistics
    )
),
uniform_bins AS (
    SELECT movie_id, {_build_uniform_bin_expr("max_day_interacts")} AS max_bin,
           {_build_uniform_bin_expr("mean_day_interacts")} AS mean_bin,
           {_build_uniform_bin_expr("var_day_interacts")} AS var_bin
    FROM statistics
)"""

UNBINNED_FEATURE_ROWS = f"""
feature_rows AS (
    SELECT movie_id, title, {normalize_text("genres")} AS genres, {GENRE_TERMS} AS genre_terms,
           mean_rating, label, coalesce(COLUMNS('.*_interacts'), 0) AS '\\0'
    FROM labelled LEFT JOIN statistics USING (movie_id)
)"""

BINNED_FEATURE_ROWS = f"""{BIN_CTES},
feature_rows AS (
    SELECT movie_id, {GENRE_TERMS} AS genre_terms, mean_rating, label,
           coalesce(max_bin, 0)::BIGINT AS max_day_interacts,
           coalesce(bin_no, 0)::BIGINT AS total_interacts
    FROM labelled LEFT JOIN uniform_bins USING (movie_id) LEFT JOIN quantile_bins USING (movie_id)
)"""

COUNTED_TAG_VALUES = (
    "tag_values AS (SELECT movie_id, 'tag:' || term, term_count FROM term_counts)"
)
HASHED_TAG_VALUES = f"""{HASHED_TERMS},
tag_values AS (SELECT movie_id, 'hash:' || bucket_no, hashed_value FROM hashed_values)"""


def feature_values(tag_values_cte: str, feature_rows_cte: str, top_n: int = 10) -> str:
    """Build the ``feature_values`` CTE (one row per movie and feature) for a variant with tags."""
    return f"""{LABEL_CTES}, {kept_tags(top_n)}, {build_activity_ctes("kept_rows")}, {tag_values_cte}, {feature_rows_cte},
scalars AS (
    SELECT movie_id, COLUMNS('.*_interacts')::DOUBLE AS '\\0',
           (SELECT count(*) FROM kept_rows k WHERE k.movie_id = f.movie_id)::DOUBLE AS tag_count
    FROM feature_rows f
),
feature_values AS (
    SELECT movie_id, label, feature, feature_value
    FROM labelled JOIN (
        FROM (UNPIVOT scalars ON * EXCLUDE (movie_id) INTO NAME feature VALUE feature_value)
        UNION ALL FROM tag_values
        UNION ALL SELECT movie_id, 'genre:' || term, count(*)
            FROM (SELECT movie_id, unnest(genre_terms) AS term FROM feature_rows) GROUP BY ALL
    ) USING (movie_id)
)"""


def build_confusion_metrics_sql(label_col: str) -> str:
    """Build aggregate expressions for confusion matrix counts, accuracy, precision and recall."""
    return f"""
    count(*) FILTER (predicted = 1 AND {label_col} = 1) AS tp,
    count(*) FILTER (predicted = 1 AND {label_col} = 0) AS fp,
    count(*) FILTER (predicted = 0 AND {label_col} = 1) AS fn,
    count(*) FILTER (predicted = 0 AND {label_col} = 0) AS tn,
    {share("tp + tn", "tp + fp + fn + tn")} AS accuracy,
    {share("tp", "tp + fp")} AS precision_score,
    {share("tp", "tp + fn")} AS recall_score"""
