"""DuckDB equivalents of the `monitoring` jobs that can be expressed in SQL."""

from dealsieve.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from dealsieve.plans.inputs_sql import (
    LABELLED_STARTUPS,
    LOG_HALVES,
    LOGGED_PREDICTIONS,
    cells,
    explode_segments_sql,
)

_LOG_NUMERIC_COLUMNS = ("probability", "initial_funding", "team_size")
_LOG_CATEGORICAL_COLUMNS = ("sector", "location", "funding_stage")
_HALVES_CTE = f"halves AS MATERIALIZED {LOG_HALVES}"
_TRAIN_SCORE_CTE = f"""both_tables AS (
    SELECT true AS in_reference, {", ".join(FEATURES)} FROM {LABELLED_STARTUPS}
    UNION ALL SELECT false, {", ".join(FEATURES)} FROM applicants
)"""


def segment_precision_sql(predictions_table: str) -> str:
    """Build a query for the precision per sector and location in `predictions_table`."""
    return f"""
        SELECT dimension, segment, count(*) AS n_rows, count(*) FILTER (prediction = 1) AS n_predicted,
               count(*) FILTER (prediction = 1 AND high_traction = 1) AS n_hits, n_hits / n_predicted AS live_precision,
               10 * n_hits < 3 * n_predicted AS below_floor
        FROM {explode_segments_sql(predictions_table)} WHERE high_traction IN (0, 1)
        GROUP BY dimension, segment HAVING n_rows >= 5 AND n_predicted > 0
    """


def _value_shares_sql(table: str, columns: tuple[str, ...], sql_type: str) -> str:
    """Build a subquery for reference/current counts (`a`/`b`) and shares (`r`/`c`) per feature and valid value.

    Features with no valid values are still included.
    """
    valid_condition = "isfinite(value)" if sql_type == "DOUBLE" else "value IS NOT NULL"
    return f"""(
        SELECT *, a / nullif(sum(a) OVER (PARTITION BY feature), 0) AS r,
               b / nullif(sum(b) OVER (PARTITION BY feature), 0) AS c
        FROM (
            SELECT feature, value, count(*) FILTER (in_reference) AS a, count(*) FILTER (NOT in_reference) AS b
            FROM (SELECT unnest({list(columns)}) AS feature)
            LEFT JOIN (FROM {cells(table, columns, sql_type)} WHERE {valid_condition}) USING (feature)
            GROUP BY feature, value
        )
    )"""


def _numeric_drift_sql(table: str, columns: tuple[str, ...]) -> str:
    return f"""(
        FROM (
            SELECT feature, sum(a)::BIGINT AS n_reference, sum(b)::BIGINT AS n_current, max(gap) AS ks_statistic,
                   sum(gap * coalesce(next_value - value, 0)) AS distance
            FROM (
                SELECT *, abs(sum(r) OVER upward - sum(c) OVER upward) AS gap, lead(value) OVER upward AS next_value
                FROM {_value_shares_sql(table, columns, "DOUBLE")} WINDOW upward AS (PARTITION BY feature ORDER BY value)
            )
            GROUP BY feature
        ) LEFT JOIN (
            SELECT feature, stddev_pop(value) FILTER (in_reference) AS reference_std,
                   avg(value) FILTER (in_reference) AS reference_mean,
                   avg(value) FILTER (NOT in_reference) AS current_mean
            FROM {cells(table, columns, "DOUBLE")} WHERE isfinite(value) GROUP BY feature
        ) USING (feature)
    )"""


TEMPORAL_HALVES = f"SELECT log_id, ts, time_rank, if(in_reference, 'reference', 'current') AS half FROM {LOG_HALVES}"

_RATE_ALERT_CONDITION = (
    "if(n_a * n_b > 0, 10 * abs(sum_a * n_b - sum_b * n_a) > n_a * n_b, NULL)"
)

MONITOR_PREDICTIONS = f"WITH {_HALVES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS measure, reference_rows, current_rows, sum_a / n_a AS reference_mean,
               sum_b / n_b AS current_mean,
               100 * abs(current_mean - reference_mean) / if(measure = 'prediction', 1, abs(reference_mean) + 1e-9)
                   AS drift,
               if(measure = 'prediction', {_RATE_ALERT_CONDITION}, NULL) AS alert
        FROM (
            SELECT count(*) FILTER (in_reference) AS reference_rows, count(*) FILTER (NOT in_reference) AS current_rows,
                   count(x) FILTER (in_reference) AS n_a, sum(x) FILTER (in_reference) AS sum_a,
                   count(x) FILTER (NOT in_reference) AS n_b, sum(x) FILTER (NOT in_reference) AS sum_b
            FROM (SELECT in_reference, if(isfinite({name}::DOUBLE), {name}, NULL) AS x FROM halves)
        )"""
    for name in ("prediction", *_LOG_NUMERIC_COLUMNS)
)

KS_DRIFT = f"""
WITH {_HALVES_CTE}
SELECT feature, n_reference, n_current, ks_statistic,
       CASE WHEN z < 0.2 THEN 1 WHEN series < 1e-9 THEN 0 ELSE series END AS p_value
FROM (
    SELECT *, list_sum([2 * pow(-1, j - 1) * exp(-2 * j * j * z * z) FOR j IN range(1, 200)]) AS series
    FROM (
        SELECT *, ks_statistic * sqrt(n_reference * n_current / nullif(n_reference + n_current, 0)) AS z
        FROM {_numeric_drift_sql("halves", _LOG_NUMERIC_COLUMNS)}
    )
)
"""

WASSERSTEIN_DRIFT = f"""
WITH {_HALVES_CTE}
SELECT feature, n_reference, n_current, distance, distance / nullif(reference_std, 0) AS normed_distance
FROM {_numeric_drift_sql("halves", _LOG_NUMERIC_COLUMNS)}
"""

JS_DRIFT = f"""
WITH {_HALVES_CTE}
SELECT feature, sum(a)::BIGINT AS n_reference, sum(b)::BIGINT AS n_current,
       sqrt(abs(sum(if(r = 0, 0, r * ln(r / m)) + if(c = 0, 0, c * ln(c / m))) / 2)) AS js_distance
FROM (SELECT *, (r + c) / 2 AS m FROM {_value_shares_sql("halves", _LOG_CATEGORICAL_COLUMNS, "VARCHAR")}) GROUP BY feature
"""

PSI_DRIFT = f"""
WITH {_HALVES_CTE}, counts AS {_value_shares_sql("halves", _LOG_NUMERIC_COLUMNS, "DOUBLE")},
sorted_reference AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
           count(*) OVER (PARTITION BY feature) AS n
    FROM {cells("halves", _LOG_NUMERIC_COLUMNS, "DOUBLE")} WHERE in_reference AND isfinite(value)
), upper_edges AS (
    SELECT feature, value AS high FROM sorted_reference
    WHERE list_contains([(i * n + 9) // 10 FOR i IN range(1, 10)], place)
    UNION SELECT feature, 'inf'::DOUBLE FROM counts
), bins AS (
    SELECT e.feature, coalesce(sum(a), 0) AS a, coalesce(sum(b), 0) AS b
    FROM (SELECT *, lag(high, 1, '-inf'::DOUBLE) OVER (PARTITION BY feature ORDER BY high) AS low FROM upper_edges) e
    LEFT JOIN counts ON counts.feature = e.feature AND value > low AND value <= high
    GROUP BY e.feature, high
)
SELECT feature, sum(a)::BIGINT AS n_reference, sum(b)::BIGINT AS n_current,
       if(n_reference * n_current > 0, count(*)::INT, NULL) AS n_bins,
       if(n_reference * n_current > 0, sum((c - r) * ln(c / r)), NULL) AS psi
FROM (
    SELECT *, (2 * a + 1) / (2 * sum(a) OVER whole + count(*) OVER whole) AS r,
           (2 * b + 1) / (2 * sum(b) OVER whole + count(*) OVER whole) AS c
    FROM bins WINDOW whole AS (PARTITION BY feature)
)
GROUP BY feature
"""

DATASET_DRIFT_VERDICT = f"""
WITH {_HALVES_CTE}
SELECT *, coalesce(drift_score >= 0.1, false) AS drifted,
       (count(*) FILTER (drift_score >= 0.1) OVER ())::INT AS n_drifted, n_drifted >= 3 AS dataset_drift
FROM (
    SELECT feature, 'number' AS kind, distance / greatest(reference_std, 0.001) AS drift_score
    FROM {_numeric_drift_sql("halves", _LOG_NUMERIC_COLUMNS)}
    UNION ALL SELECT feature, 'category', js_distance FROM ({JS_DRIFT})
)
"""

SEGMENT_RATE_DRIFT = f"""
WITH {_HALVES_CTE}
SELECT dimension, segment, n_a AS n_reference, n_b AS n_current, sum_a / nullif(n_a, 0) AS reference_rate,
       sum_b / nullif(n_b, 0) AS current_rate, 100 * abs(current_rate - reference_rate) AS drift_pp,
       {_RATE_ALERT_CONDITION} AS alert
FROM (
    SELECT dimension, segment, count(*) FILTER (in_reference) AS n_a, count(*) FILTER (NOT in_reference) AS n_b,
           count(*) FILTER (in_reference AND prediction = 1) AS sum_a,
           count(*) FILTER (NOT in_reference AND prediction = 1) AS sum_b
    FROM {explode_segments_sql("halves")} GROUP BY dimension, segment
)
"""

LIVE_SEGMENT_PRECISION = segment_precision_sql(LOGGED_PREDICTIONS)

CONFIDENCE_BAND_REPORT = """
SELECT confidence, count(log_id) AS n_rows, count(log_id) / nullif(sum(count(log_id)) OVER (), 0) AS share,
       count(*) FILTER (flagged) AS n_flagged, count(*) FILTER (high_traction IN (0, 1)) AS n_known,
       avg(high_traction) FILTER (high_traction IN (0, 1)) AS success_rate
FROM (
    VALUES ('Very High', 0.70, 2), ('High', 0.50, 0.70), ('Medium', 0.30, 0.50), ('Low', 0.15, 0.30),
           ('Very Low', 0, 0.15)
) bands(confidence, low, high)
LEFT JOIN (FROM prediction_log WHERE isfinite(probability) AND probability <= 1)
    ON probability >= low AND probability < high
GROUP BY confidence
"""

TRAINING_FEATURE_DRIFT = f"""
WITH {_TRAIN_SCORE_CTE}
SELECT feature, n_reference AS n_train, n_current AS n_score, ks_statistic,
       100 * abs(current_mean - reference_mean) / (abs(reference_mean) + 1e-9) AS mean_drift_pct
FROM {_numeric_drift_sql("both_tables", NUMERIC_FEATURES)}
"""

_SKEW_MEASURES = " UNION ALL ".join(
    f"""SELECT '{name}', '{measure}', '', avg({expr}) FILTER (in_reference), avg({expr}) FILTER (NOT in_reference),
               NULL FROM both_tables"""
    for name, measure, expr in [
        *((name, "missing", f"({name} IS NULL)::INT") for name in CATEGORICAL_FEATURES),
        *(
            (name, "missing", f"if(isfinite({name}), 0, 1)")
            for name in NUMERIC_FEATURES
        ),
        *(
            (name, "mean", f"if(isfinite({name}), {name}, NULL)")
            for name in NUMERIC_FEATURES
        ),
    ]
)

TRAIN_SCORE_SKEW_AUDIT = f"""
WITH {_TRAIN_SCORE_CTE}
SELECT feature, measure, category, train_value, score_value, score_value - train_value AS difference, only_in
FROM (
    SELECT feature, 'level' AS measure, value AS category,
           count(*) FILTER (in_reference) / (SELECT nullif(count(*), 0) FROM {LABELLED_STARTUPS}) AS train_value,
           count(*) FILTER (NOT in_reference) / (SELECT nullif(count(*), 0) FROM applicants) AS score_value,
           CASE WHEN bool_and(in_reference) THEN 'train' WHEN NOT bool_or(in_reference) THEN 'score' END AS only_in
    FROM {cells("both_tables", CATEGORICAL_FEATURES, "VARCHAR")} WHERE value IS NOT NULL GROUP BY feature, value
    UNION ALL {_SKEW_MEASURES}
)
"""
