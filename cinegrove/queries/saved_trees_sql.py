"""Expected results of the ``saved_trees`` jobs, as DuckDB SQL queries."""

from cinegrove.queries.common_sql import (
    GENRE_TERMS,
    LABEL_CTES,
    build_activity_ctes,
    build_confusion_metrics_sql,
    build_query,
)

_NODE_CTES = """
tree_nodes AS (
    SELECT *, bad_rows + good_rows AS saved_rows, good_rows / saved_rows AS good_share,
           (good_share > 0.5)::INT AS predicted, 2 * bad_rows * good_rows / saved_rows AS impurity
    FROM (SELECT tree_id, model_name, unnest(nodes, recursive := true) FROM saved_trees)
)"""

LEAF_CTES = f"""{LABEL_CTES}, {build_activity_ctes()}, {_NODE_CTES},
described AS (
    SELECT movie_id, {GENRE_TERMS} AS genre_terms, statistics.* EXCLUDE (movie_id)
    FROM movies LEFT JOIN statistics USING (movie_id)
),
visits AS (
    SELECT unnest((SELECT list(tree_id) FROM saved_trees)) AS tree_id, movie_id, 0 AS node_no
    FROM movies
    UNION ALL
    SELECT tree_id, movie_id, if(coalesce(CASE feature
        WHEN 'max_day_interacts' THEN max_day_interacts
        WHEN 'mean_day_interacts' THEN mean_day_interacts
        WHEN 'var_day_interacts' THEN var_day_interacts
        WHEN 'total_interacts' THEN total_interacts
        ELSE len(list_filter(genre_terms, lambda term: 'genre:' || term = feature))
    END, 0) <= threshold, left_no, right_no)
    FROM visits JOIN tree_nodes USING (tree_id, node_no) JOIN described USING (movie_id)
    WHERE feature IS NOT NULL
),
leaves AS (FROM visits JOIN tree_nodes USING (tree_id, node_no) WHERE feature IS NULL),
votes AS (
    SELECT model_name, movie_id, sum(predicted)::INT AS good_votes,
           (avg(predicted) > 0.5)::INT AS predicted
    FROM leaves GROUP BY model_name, movie_id
)"""

SAVED_TREE_PREDICTIONS = build_query(
    LEAF_CTES,
    select="""
SELECT tree_id, movie_id, node_no AS leaf_no, good_share, predicted
FROM leaves SEMI JOIN labelled USING (movie_id)""",
)

SAVED_TREE_EVALUATION = build_query(
    LEAF_CTES,
    f"""
scores AS (
    SELECT tree_id, model_name, fold_no, {build_confusion_metrics_sql("label")}
    FROM saved_trees LEFT JOIN (
        SELECT tree_id, predicted, label FROM leaves JOIN labelled USING (movie_id)
    ) USING (tree_id) GROUP BY tree_id, model_name, fold_no
)""",
    select="""
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY accuracy DESC, fold_no) = 1 AS is_best
FROM scores""",
)

UNRATED_MOVIE_PREDICTIONS = build_query(
    LEAF_CTES, select="SELECT * FROM votes ANTI JOIN labelled USING (movie_id)"
)

SAVED_TREE_NODES = build_query(
    LEAF_CTES,
    """
paths AS (
    SELECT tree_id, 0 AS node_no, 'T' AS node_path FROM saved_trees
    UNION ALL
    SELECT tree_id, unnest([left_no, right_no]), node_path || unnest(['L', 'R'])
    FROM paths JOIN tree_nodes USING (tree_id, node_no) WHERE feature IS NOT NULL
),
passing AS (
    SELECT tree_id, node_no, count(*) AS movies, sum(label)::BIGINT AS good
    FROM visits JOIN labelled USING (movie_id) GROUP BY ALL
)""",
    select="""
SELECT tree_id, node_no, node_path, (len(node_path) - 1)::INT AS node_depth, feature, threshold,
       saved_rows, impurity / saved_rows AS gini, predicted,
       coalesce(movies, 0) AS current_rows, coalesce(good, 0) AS current_good
FROM paths JOIN tree_nodes USING (tree_id, node_no) LEFT JOIN passing USING (tree_id, node_no)""",
)

SAVED_TREE_IMPORTANCES = build_query(
    _NODE_CTES,
    """
decreases AS (
    SELECT node.tree_id, node.feature, sum(node.impurity - l.impurity - r.impurity) AS decrease
    FROM tree_nodes node
    JOIN tree_nodes l ON l.tree_id = node.tree_id AND l.node_no = node.left_no
    JOIN tree_nodes r ON r.tree_id = node.tree_id AND r.node_no = node.right_no
    GROUP BY ALL
)""",
    select="""
SELECT tree_id, feature, decrease / sum(decrease) OVER (PARTITION BY tree_id) AS importance
FROM decreases WHERE decrease > 1e-9""",
)
