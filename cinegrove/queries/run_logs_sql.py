"""Expected results of the ``run_logs`` jobs, as DuckDB SQL queries."""

from cinegrove.queries.common_sql import build_query
from cinegrove.sources.run_logs import FOLD_METRICS, TEST_METRICS


def _format_select_list(template: str, names: tuple[str, ...]) -> str:
    return ", ".join(f"{template.format(name)} AS {name}" for name in names)


_RECORD_CTES = f"""
logs AS (
    SELECT *, try_cast(arguments_json AS JSON) AS options,
           try_cast(summary_json AS JSON) AS summary,
           if(json_type(summary) = 'ARRAY', json_extract(summary, '$[*]'), NULL) AS elements
    FROM run_logs
),
records AS (
    SELECT experiment_id, round_no, (record ->> 'best_model_index')::INT AS best_model_index,
           {_format_select_list("(record ->> '{}')::DOUBLE[]", FOLD_METRICS)},
           {_format_select_list("(record ->> '{}')::DOUBLE", TEST_METRICS)},
           (record -> 'feature_importance')::MAP(VARCHAR, DOUBLE) AS importances
    FROM (
        SELECT experiment_id, unnest(elements) AS record,
               (generate_subscripts(elements, 1) - 1)::INT AS round_no
        FROM logs
    )
),
report AS (
    SELECT experiment_id, 'R' || (round_no + 1) AS round_label,
           {_format_select_list("if(best_model_index >= 0, {}[best_model_index + 1], NULL)", FOLD_METRICS)},
           {", ".join(TEST_METRICS)},
           avg(test_acc) OVER (PARTITION BY experiment_id) AS mean_test_acc
    FROM records
)"""

RUN_LOG_SCAN = build_query(
    _RECORD_CTES,
    select=f"""
SELECT experiment_id, round_no, fold_no, coalesce(best_model_index = fold_no, false) AS is_best,
       {_format_select_list("{}[fold_no + 1]", FOLD_METRICS)}
FROM (SELECT *, unnest(range(5))::INT AS fold_no FROM records)""",
)

EXPERIMENT_REPORT = build_query(_RECORD_CTES, select="SELECT * FROM report")

RUN_LOG_REPLACE = build_query(
    _RECORD_CTES,
    select=f"""
SELECT output_folder, round_no, experiment_id, best_model_index, {", ".join(TEST_METRICS)}
FROM records JOIN (
    SELECT DISTINCT ON (output_folder) output_folder, experiment_id
    FROM run_logs ORDER BY started_at DESC, experiment_id DESC
) USING (experiment_id)""",
)

RUN_LOG_AUDIT = build_query(
    _RECORD_CTES,
    """
faults AS (
    SELECT experiment_id, count(*) AS logged,
           count(*) FILTER (NOT coalesce(
               best_model_index + 1 = list_position(validation_acc, list_max(validation_acc)), false
           )) AS wrong_best,
           count(*) FILTER (train_recall = validation_recall) AS copied_recall
    FROM records GROUP BY experiment_id
)""",
    select="""
SELECT experiment_id, CASE
           WHEN summary_json IS NULL THEN 'missing'
           WHEN elements IS NULL THEN 'unreadable'
           WHEN len(elements) = (options ->> 'runs')::INT THEN 'complete'
           ELSE 'unfinished'
       END AS log_status,
       coalesce(logged, 0)::INT AS logged_rounds,
       coalesce(wrong_best, 0)::INT AS wrong_best_rounds,
       coalesce(copied_recall, 0)::INT AS copied_recall_rounds
FROM logs LEFT JOIN faults USING (experiment_id)""",
)

HOLDOUT_METRIC_BOX_STATS = build_query(
    _RECORD_CTES,
    f"""
checked AS (
    SELECT experiment_id, metric, value,
           quantile_cont(value, 0.25) OVER series AS q1,
           quantile_cont(value, 0.5) OVER series AS q2,
           quantile_cont(value, 0.75) OVER series AS q3,
           greatest(q1 - value, value - q3) > 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM (UNPIVOT records ON {", ".join(TEST_METRICS)} INTO NAME metric VALUE value)
    WINDOW series AS (PARTITION BY experiment_id, metric)
)""",
    select="""
SELECT experiment_id, metric, count(*)::INT AS round_count, q1, q2, q3,
       least(q1, min(value) FILTER (NOT is_outlier)) AS whisker_low,
       greatest(q3, max(value) FILTER (NOT is_outlier)) AS whisker_high,
       (count(*) FILTER (is_outlier))::INT AS outlier_count
FROM checked GROUP BY experiment_id, metric, q1, q2, q3""",
)

ACCURACY_BY_SPLIT = build_query(
    _RECORD_CTES,
    select="""
SELECT experiment_id, round_label, unnest(['train', 'validation', 'test']) AS split_name,
       unnest([train_acc, validation_acc, test_acc]) AS accuracy
FROM report""",
)

OPTIONS_LEADERBOARD = build_query(
    _RECORD_CTES,
    """
given AS (
    SELECT experiment_id, options ->> 'data_folder' AS data_folder,
           (options ->> 'depth')::INT AS max_depth,
           (options ->> 'min_leaf_samples')::INT AS min_leaf,
           (options ->> 'with_tags')::BOOLEAN AS with_tags,
           (options ->> 'tag_nums')::INT AS tag_nums,
           (options ->> 'hash_tags')::BOOLEAN AS hash_tags,
           (options ->> 'kbeans')::BOOLEAN AS binned
    FROM logs
)""",
    select="""
SELECT data_folder, max_depth, min_leaf,
       if(with_tags, if(hash_tags, 'hashed', 'counted'), 'none') AS tag_mode,
       if(with_tags, tag_nums, 0) AS top_n, binned,
       count(DISTINCT experiment_id) AS experiment_count, count(*) AS round_count,
       avg(test_acc) AS mean_test_acc, min(test_acc) AS min_test_acc, max(test_acc) AS max_test_acc
FROM (SELECT * FROM given WHERE COLUMNS(*) IS NOT NULL) JOIN records USING (experiment_id)
WHERE test_acc IS NOT NULL GROUP BY ALL""",
)

LOGGED_IMPORTANCE_STABILITY = build_query(
    _RECORD_CTES,
    """
entries AS (
    SELECT experiment_id, len(elements)::INT AS round_count,
           unnest(map_keys(importances)) AS feature, unnest(map_values(importances)) AS value
    FROM records JOIN logs USING (experiment_id)
)""",
    select="""
SELECT experiment_id, feature, round_count, count(*)::INT AS rounds_used,
       sum(value) / round_count AS mean_importance, max(value) AS max_importance
FROM entries WHERE value > 0 GROUP BY experiment_id, feature, round_count""",
)
