"""DuckDB reference queries for the `ingestion` jobs that can be expressed in SQL."""

from dealsieve.plans.inputs_sql import COMPANY_LABELS

OUTCOME_LABELS = f"""
SELECT company_id, report_id, n_reports,
       if(team_size_at_pitch >= 1, team_size_now::DOUBLE / team_size_at_pitch - 1, NULL) AS team_growth,
       label AS high_traction
FROM {COMPANY_LABELS}
"""

MERGE_OUTCOMES_INTO_LOG = f"""
SELECT log_id, l.company_id, ts, prediction, coalesce(o.label, l.high_traction) AS high_traction,
       CASE WHEN o.label IS NULL OR o.label = l.high_traction THEN 'kept'
            WHEN l.high_traction IN (0, 1) THEN 'corrected' ELSE 'filled' END AS label_change
FROM prediction_log l LEFT JOIN {COMPANY_LABELS} o ON o.company_id = l.company_id AND o.label <> -1
"""
