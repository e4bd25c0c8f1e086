"""DuckDB SQL reference implementations of selected corpus jobs."""

_LOWERCASE_TEXT_SQL = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
)"""

EXACT_DEDUP = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM contents
"""

NEAR_DEDUP = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', words[n], words[n + 1], words[n + 2])
        FOR n IN range(1, greatest(len(words) - 1, 2))
    ]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

# Covers only the license scan columns derived from phrase matching.
LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
numbered AS (
    SELECT doc_id, unnest(range(len(words))) AS word, unnest(words) AS spelling FROM split
),
places AS (
    SELECT doc_id, word,
        spelling || ' ' || lead(spelling) OVER doc || ' ' || lead(spelling, 2) OVER doc AS three,
        three || ' ' || lead(spelling, 3) OVER doc AS four,
        CASE
            WHEN four = 'under the mit license' THEN 'mit'
            WHEN four = 'apache license version 2' THEN 'apache-2'
            WHEN three = 'cc by nc' THEN 'cc-by-nc'
        END AS label
    FROM numbered WINDOW doc AS (PARTITION BY doc_id ORDER BY word)
),
found AS (
    SELECT doc_id, count(*) AS n_base, min(word) AS first_word, max(word) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
"""
