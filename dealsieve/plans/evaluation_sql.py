"""DuckDB reference queries for the `evaluation` jobs."""

from dealsieve.plans.inputs_sql import (
    EXPORTED_SCORES,
    LABELLED_SCORES,
    VALIDATION_SCORES,
    precision_at_k_sql,
)

GLOBAL_SCORE_RANK = f"""
SELECT model_name, startup_id, probability,
       row_number() OVER (PARTITION BY model_name ORDER BY probability DESC, startup_id) AS score_rank
FROM {EXPORTED_SCORES}
"""

PRECISION_AT_K = f"""
SELECT model_name, n_rows, n_hits, precision_at_100, n_hits / 100 AS strict_precision, base_rate,
       100 * (precision_at_100 - base_rate) / nullif(base_rate, 0) AS lift_pct
FROM {precision_at_k_sql(VALIDATION_SCORES, "model_name")}
"""

_CLASSIFICATION_METRICS = f"""(
    SELECT model_name, split,
           count(*) FILTER (probability < 0.5 AND true_label = 0) AS tn,
           count(*) FILTER (probability >= 0.5 AND true_label = 0) AS fp,
           count(*) FILTER (probability < 0.5 AND true_label = 1) AS fn,
           count(*) FILTER (probability >= 0.5 AND true_label = 1) AS tp,
           (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
    FROM {LABELLED_SCORES} GROUP BY model_name, split
)"""

_RANK_SUM_AUC = f"""(
    SELECT model_name, split, count(*) FILTER (true_label = 1) AS n_positive,
           count(*) FILTER (true_label = 0) AS n_negative,
           (sum(mean_rank * true_label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY model_name, split ORDER BY probability)
                  + (count(*) OVER (PARTITION BY model_name, split, probability) - 1) / 2 AS mean_rank
        FROM {LABELLED_SCORES}
    )
    GROUP BY model_name, split
)"""

CONFUSION_MATRIX = (
    f"SELECT * EXCLUDE (split) FROM {_CLASSIFICATION_METRICS} WHERE split = 'val'"
)

ROC_AUC = f"SELECT * EXCLUDE (split) FROM {_RANK_SUM_AUC} WHERE split = 'val'"

ROC_CURVE = f"""
WITH steps AS (
    SELECT model_name, probability AS threshold, sum(true_label) AS positives, sum(1 - true_label) AS negatives
    FROM {VALIDATION_SCORES} GROUP BY model_name, probability
    UNION ALL
    SELECT DISTINCT model_name, NULL, 0, 0 FROM {VALIDATION_SCORES}
)
SELECT model_name, row_number() OVER downward - 1 AS point_number, threshold,
       (sum(positives) OVER downward)::BIGINT AS tp, (sum(negatives) OVER downward)::BIGINT AS fp,
       tp / nullif(sum(positives) OVER (PARTITION BY model_name), 0) AS tpr,
       fp / nullif(sum(negatives) OVER (PARTITION BY model_name), 0) AS fpr
FROM steps WINDOW downward AS (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST)
"""

THRESHOLD_SWEEP = f"""
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, threshold_pct) = 1 AS is_best
FROM (
    SELECT model_name, threshold_pct, count(*) FILTER (probability >= threshold_pct / 100) AS n_picked,
           count(*) FILTER (probability >= threshold_pct / 100 AND true_label = 1) AS n_hits,
           coalesce(n_hits / nullif(n_picked, 0), 0) AS precision_score,
           coalesce(n_hits / nullif(sum(true_label), 0), 0) AS recall_score,
           coalesce(2 * n_hits / nullif(n_picked + sum(true_label), 0), 0) AS f1_score
    FROM (SELECT *, unnest(range(10, 90))::INT AS threshold_pct FROM {VALIDATION_SCORES})
    GROUP BY model_name, threshold_pct
)
"""

EVALUATE_SPLITS = f"""
SELECT model_name, split, n_rows, accuracy, precision_score, recall_score, f1_score, auc, precision_at_100
FROM {_CLASSIFICATION_METRICS} JOIN {_RANK_SUM_AUC} USING (model_name, split)
JOIN {precision_at_k_sql(LABELLED_SCORES, "model_name, split")} USING (model_name, split)
"""

COMPARISON_MATRIX = (
    f"WITH metrics AS (SELECT * FROM ({EVALUATE_SPLITS}) WHERE split = 'val') "
    + " UNION ALL ".join(
        f"""SELECT '{title}' AS metric,
               round(max({metric}) FILTER (model_name = 'logistic_regression'), 4) AS logistic_regression,
               round(max({metric}) FILTER (model_name = 'decision_tree'), 4) AS decision_tree,
               round(max({metric}) FILTER (model_name = 'random_forest'), 4) AS random_forest
        FROM metrics"""
        for title, metric in [
            ("Accuracy", "accuracy"),
            ("Precision", "precision_score"),
            ("Recall", "recall_score"),
            ("F1-Score", "f1_score"),
            ("AUC-ROC", "auc"),
            ("Precision@100", "precision_at_100"),
        ]
    )
)

MODEL_SELECTION = f"""
SELECT model_name, p AS precision_at_100,
       row_number() OVER (ORDER BY p DESC, CASE model_name WHEN 'logistic_regression' THEN 1 WHEN 'decision_tree' THEN 2
                          WHEN 'random_forest' THEN 3 ELSE 4 END, model_name)::INT AS model_rank,
       lift_pct AS vs_random_pct, 100 * (p - 0.30) / 0.30 AS vs_heuristic_pct, 0.40 - p AS gap_to_target,
       CASE WHEN p >= 0.40 THEN 'target_met' WHEN p >= 0.35 THEN 'close' WHEN p > 0.30 THEN 'above_baseline'
            ELSE 'not_above_baseline' END AS status,
       p >= 0.315 AS meets_minimum
FROM (SELECT model_name, precision_at_100 AS p, lift_pct FROM ({PRECISION_AT_K}))
"""

WIDE_PREDICTIONS = f"""
WITH best AS (
    SELECT model_name, list_position(['random_forest', 'logistic_regression', 'decision_tree'], model_name) AS liking
    FROM ({PRECISION_AT_K}) WHERE liking > 0 ORDER BY precision_at_100 DESC, liking LIMIT 1
)
SELECT startup_id, max(true_label) AS true_label,
       max(probability) FILTER (model_name = 'logistic_regression') AS lr_probability,
       max(probability) FILTER (model_name = 'decision_tree') AS dt_probability,
       max(probability) FILTER (model_name = 'random_forest') AS rf_probability,
       max(probability) FILTER (model_name = (SELECT best.model_name FROM best)) AS best_model_probability
FROM {VALIDATION_SCORES} WHERE model_name IN ('logistic_regression', 'decision_tree', 'random_forest')
GROUP BY startup_id
"""
