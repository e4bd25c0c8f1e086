"""DuckDB reference queries for the jobs in ``predictions``."""

from cinegrove.queries.common_sql import (
    GENRE_TERMS,
    build_confusion_metrics_sql,
    build_query,
    share,
)

_METRICS = {"acc": "accuracy", "precision": "precision_score", "recall": "recall_score"}

_FOLD_COLUMNS = ", ".join(
    f"coalesce(max({score_col}) FILTER (split_name = '{split}'), 0) AS {split}_{metric}"
    for split in ("train", "validation", "test")
    for metric, score_col in _METRICS.items()
)

_FOLD_LISTS = ", ".join(
    f"list(coalesce({split}_{metric}, 0) ORDER BY fold_no) AS {split}_{metric}"
    for split in ("train", "validation", "test")
    for metric in _METRICS
)

_FOLD_CTES = f"""
predictions AS (SELECT DISTINCT * FROM prediction_log),
scores AS (
    SELECT trial, round_no, fold_no, split_name, {build_confusion_metrics_sql("actual")},
           {share("-fp - fn", "tp + fp + fn + tn")} AS neg_mse
    FROM predictions GROUP BY trial, round_no, fold_no, split_name
),
folds AS (SELECT trial, round_no, fold_no, {_FOLD_COLUMNS} FROM scores GROUP BY ALL),
best_folds AS (
    SELECT * FROM folds QUALIFY
    row_number() OVER (PARTITION BY trial, round_no ORDER BY validation_acc DESC, fold_no) = 1
)"""

CLASSIFICATION_METRICS = build_query(_FOLD_CTES, select="SELECT * FROM scores")

BEST_FOLD_SELECTION = build_query(
    _FOLD_CTES,
    select="""
SELECT trial, round_no, best.fold_no AS best_fold,
       best.validation_acc AS best_validation_acc, best.test_acc AS best_test_acc,
       avg(folds.validation_acc) AS mean_validation_acc, avg(folds.test_acc) AS mean_test_acc
FROM best_folds best JOIN folds USING (trial, round_no) GROUP BY ALL""",
)

HOLDOUT_ERRORS_BY_GENRE = build_query(
    _FOLD_CTES,
    f"movie_terms AS (SELECT DISTINCT movie_id, unnest({GENRE_TERMS}) AS term FROM movies)",
    select="""
SELECT trial, term, count(*) AS test_rows,
       count(*) FILTER (predicted > actual) AS false_good,
       count(*) FILTER (predicted < actual) AS false_bad,
       avg((predicted = actual)::INT) AS accuracy
FROM predictions JOIN best_folds USING (trial, round_no, fold_no) JOIN movie_terms USING (movie_id)
WHERE split_name = 'test' AND predicted IS NOT NULL GROUP BY trial, term""",
)

ROUND_SUMMARY_LOG = build_query(
    _FOLD_CTES,
    f"""
lists AS (
    SELECT trial, round_no, {_FOLD_LISTS}
    FROM (SELECT DISTINCT trial, round_no, unnest(range(5)) AS fold_no FROM folds)
    LEFT JOIN folds USING (trial, round_no, fold_no) GROUP BY trial, round_no
)""",
    select="""
SELECT trial, round_no,
       (list_position(validation_acc, list_max(validation_acc)) - 1)::INT AS best_model_index,
       COLUMNS('^(train|validation)_'),
       test_acc[best_model_index + 1] AS test_acc,
       test_precision[best_model_index + 1] AS test_precision,
       test_recall[best_model_index + 1] AS test_recall
FROM lists""",
)
