"""DuckDB equivalents of the `tracking` jobs that can be expressed in SQL."""


def _last_value_sql(column: str, *keys: str) -> str:
    """Build SQL for the value of the last matching entry in `column`, trying `keys` in priority order."""
    matches = " || ".join(
        f"[entry FOR entry IN {column} IF entry.key = '{key}']"
        for key in reversed(keys)
    )
    return f"({matches})[-1].value"


def _metric_sql(*keys: str) -> str:
    return f"if(isfinite({_last_value_sql('metrics', *keys)}), {_last_value_sql('metrics', *keys)}, NULL)"


RUN_COMPARISON = f"""
SELECT run_id, experiment_name, status, {_last_value_sql("tags", "model_type")} AS model_type,
       {_last_value_sql("params", "max_depth")} AS max_depth, {_last_value_sql("params", "n_estimators")} AS n_estimators,
       {_metric_sql("val_precision_at_100", "precision_at_100")} AS precision_at_100,
       {_metric_sql("val_auc", "auc_roc")} AS auc, {_metric_sql("val_f1", "f1_score")} AS f1_score,
       {_metric_sql("val_accuracy", "accuracy")} AS accuracy,
       {_metric_sql("train_auc")} - {_metric_sql("val_auc", "auc_roc")} AS overfit_gap
FROM experiment_runs
"""

BEST_RUN_PER_EXPERIMENT = f"""
SELECT experiment_name, count(*) AS n_candidates, first(run_id ORDER BY score DESC, started_at, run_id) AS best_run_id,
       max(score) AS best_score, best_score >= 0.40 AS beats_target,
       last(run_id ORDER BY started_at, run_id) AS latest_run_id,
       last(score ORDER BY started_at, run_id) AS latest_score
FROM (SELECT *, {_metric_sql("val_precision_at_100", "precision_at_100")} AS score FROM experiment_runs)
WHERE status = 'FINISHED' AND score IS NOT NULL GROUP BY experiment_name
"""

REGISTER_MODEL_VERSIONS = f"""
SELECT *, version_number = count(*) OVER (PARTITION BY registered_name) AS is_latest,
       precision_at_100 IS NOT NULL AND row_number() OVER (
           PARTITION BY registered_name ORDER BY precision_at_100 DESC NULLS LAST, version_number
       ) = 1 AS is_best
FROM (
    SELECT registered_name,
           row_number() OVER (PARTITION BY registered_name ORDER BY started_at, run_id) AS version_number,
           run_id, {_metric_sql("val_precision_at_100")} AS precision_at_100
    FROM (
        SELECT *, translate({_last_value_sql("tags", "model_type")}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz-')
                  AS registered_name
        FROM experiment_runs
    )
    WHERE status = 'FINISHED' AND registered_name IS NOT NULL
)
"""
