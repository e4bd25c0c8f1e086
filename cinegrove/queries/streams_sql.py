"""Expected results of the ``streams`` jobs once all input is processed, as DuckDB SQL queries."""

from cinegrove.queries.common_sql import (
    RANKED_TAGS,
    build_activity_ctes,
    build_confusion_metrics_sql,
    build_query,
)
from cinegrove.queries.deliveries_sql import DELIVERY_CTES
from cinegrove.queries.features_sql import FEATURE_TABLE_COUNTED_TAGS
from cinegrove.queries.labels_sql import MOVIE_LABELS
from cinegrove.queries.saved_trees_sql import LEAF_CTES

STREAM_CSV_INGEST = build_query(
    DELIVERY_CTES,
    select="""
SELECT delivery_id, file_name, count(*) - count(reason) AS loaded_rows,
       count(reason) AS rejected_rows, count(DISTINCT movie_id) AS movie_ids
FROM checked LEFT JOIN (
    SELECT line_id, movie_id FROM new_movies UNION ALL SELECT line_id, movie_id FROM new_events
) USING (line_id) GROUP BY ALL""",
)

STREAM_DAILY_INTERACTIONS = build_query(
    build_activity_ctes(), select="SELECT * FROM days"
)

STREAM_MOVIE_LABELS = MOVIE_LABELS

STREAM_TOP_TAGS = build_query(
    RANKED_TAGS,
    select="""
SELECT tag, tag_rank::INT AS tag_rank, tag_events, running_percent
FROM running_tags WHERE tag_rank <= 10""",
)

STREAM_TAG_FEATURES = FEATURE_TABLE_COUNTED_TAGS

STREAM_RESCORING = build_query(
    LEAF_CTES,
    select="""
SELECT model_name, movie_id, total_interacts, good_votes, predicted
FROM votes JOIN statistics USING (movie_id)""",
)

STREAM_CLASSIFICATION_METRICS = f"""
SELECT * EXCLUDE (tp, fp, fn, tn) FROM (
    SELECT trial, split_name, count(predicted) AS scored_rows,
           count(*) - count(predicted) AS unscored_rows, {build_confusion_metrics_sql("actual")}
    FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY trial, split_name
)"""
